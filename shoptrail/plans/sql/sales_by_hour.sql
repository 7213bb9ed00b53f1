-- Orders per calendar hour.
-- uses: order_baskets
SELECT date_trunc('hour', confirmation_time) AS hr, count(*) AS orders
FROM order_baskets
GROUP BY ALL
