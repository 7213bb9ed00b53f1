-- Items and orders per ad content.
-- uses: purchases_mart
SELECT utm_content, count(*) AS items, count(DISTINCT (click_id, confirmation_time)) AS orders
FROM purchases_mart
GROUP BY ALL
