-- uses: drop_columns
SELECT * FROM drop_columns WHERE bev_hand = 1
