SELECT row_no, std_cell, std_mbd, urbanity, oulet_type_name, is_chain,
       COLUMNS('_channel$|_reported$')
FROM cell_history
