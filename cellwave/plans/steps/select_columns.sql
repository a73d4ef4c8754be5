-- uses: map_codes
SELECT psu, cellname, outlettype, governerate, universe, bev_hand, cig_hand, wave FROM map_codes
