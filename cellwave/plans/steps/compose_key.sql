SELECT row_no, std_cell, std_mbd || ' ' || urbanity || ' ' || oulet_type_name AS composed
FROM cell_history
