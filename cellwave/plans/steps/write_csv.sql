-- Empty text reads back from CSV as null.
-- uses: cell_summary
SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END FROM cell_summary
