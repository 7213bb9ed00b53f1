-- The checkout steps that count, with their second look-ahead and buy flag.
-- uses: checkout_steps
SELECT *,
       lead(next_type, 2, '') OVER (PARTITION BY click_id ORDER BY rnk) AS next_type_in_filt_2,
       [next_type_in_filt, next_type_in_filt_2] AS ahead,
       CASE WHEN NOT is_product OR list_contains(ahead, '') THEN 0
            WHEN ahead = ['payment', 'confirmation'] THEN 1
            ELSE 2 END AS fl_buy
FROM checkout_steps
WHERE NOT abandoned
