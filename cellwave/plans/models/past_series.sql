-- Each history row's five past totals at times 1 to 5.
-- uses: null_non_finite
SELECT row_no, std_cell AS cellname, unnest([1, 2, 3, 4, 5]) AS t,
       unnest(['w91011_ue_all', 'w12_ue_all', 'w234_ue_all', 'w456_ue_all', 'w678_ue_all'])
           AS measure_name,
       unnest([w91011_ue_all, w12_ue_all, w234_ue_all, w456_ue_all, w678_ue_all]) AS y
FROM null_non_finite
