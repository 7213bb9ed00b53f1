-- The different known pages of every order.
-- uses: purchases_mart
SELECT DISTINCT dense_rank() OVER (ORDER BY click_id, confirmation_time) AS basket, page_url
FROM purchases_mart
WHERE page_url <> ''
