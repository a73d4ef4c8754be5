SELECT *, regexp_replace(written, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS header
FROM (SELECT sheet_id, unnest(range(len(cells)))::INT AS position, unnest(cells) AS written
      FROM sheet_rows
      WHERE row_no = 1)
