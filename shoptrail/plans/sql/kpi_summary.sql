-- The headline totals.
-- uses: purchases_mart
SELECT count(*) AS items,
       count(DISTINCT (click_id, confirmation_time)) AS orders,
       count(DISTINCT nullif(user_custom_id, '')) AS buyers,
       count(DISTINCT click_id) AS sessions
FROM purchases_mart
