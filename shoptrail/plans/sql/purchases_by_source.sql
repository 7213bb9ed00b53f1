-- Items and orders per source.
-- uses: purchases_mart
SELECT utm_source, count(*) AS items, count(DISTINCT (click_id, confirmation_time)) AS orders
FROM purchases_mart
GROUP BY ALL
