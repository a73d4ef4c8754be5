SELECT row_no, std_cell, std_mbd, urbanity, oulet_type_name, is_chain,
       COLUMNS('_channel$|_reported$'),
       CASE WHEN isfinite(COLUMNS('_ue_all$|_w[0-9]+$|^cba_'))
            THEN COLUMNS('_ue_all$|_w[0-9]+$|^cba_') END
FROM cell_history
