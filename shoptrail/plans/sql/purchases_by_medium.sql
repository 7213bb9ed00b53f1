-- Items and orders per traffic type.
-- uses: purchases_mart
SELECT utm_medium, count(*) AS items, count(DISTINCT (click_id, confirmation_time)) AS orders
FROM purchases_mart
GROUP BY ALL
