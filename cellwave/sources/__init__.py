"""Readers for stored tables, CSV files, workbooks and text grids."""
