-- Items per calendar hour.
-- uses: purchases_mart
SELECT date_trunc('hour', confirmation_time) AS hr, count(*) AS items
FROM purchases_mart
GROUP BY ALL
