SELECT row_no, std_cell, regexp_replace(std_cell, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS stripped
FROM cell_history
