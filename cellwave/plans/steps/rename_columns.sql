-- uses: null_non_finite
SELECT *
FROM null_non_finite sheet (
    row_no, "Std_Cell", "STD_MBD", "Urbanity", "Oulet_Type_Name", "CHAIN", "FMCG_Channel",
    "Beverage_Channel", "Tobacco_Channel", "FMCG_reported", "BEV_reported", "Tob_reported",
    "Food_reported", "Drug_reported", "Liquor_reported", "Client_reported", w91011_ue_all,
    w12_ue_all, w234_ue_all, bev_w234, w456_ue_all, bev_w456, tob_w456, w678_ue_all, bev_w678,
    tob_w678, food_w678, "CBA_PREV_COUNTS", "CBA_CURR_YR")
