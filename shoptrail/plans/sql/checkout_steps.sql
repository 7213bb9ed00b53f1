-- The checkout steps of converted sessions, before abandoned ones are dropped.
-- uses: ordered_moves, converted_sessions
SELECT *,
       lead(next_type, 1, '') OVER (PARTITION BY click_id ORDER BY rnk) AS next_type_in_filt,
       cur_type = 'cart' AND next_type_in_filt IN ('payment', 'cart') AS abandoned
FROM ordered_moves SEMI JOIN converted_sessions USING (click_id)
WHERE folded = '/confirmation'
   OR (is_product AND next_step = '/cart')
   OR (folded, next_step) IN (('/cart', '/payment'), ('/payment', '/confirmation'))
