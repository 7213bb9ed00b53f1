-- Buyers scored by their rank in recency and in frequency.
-- uses: purchases_mart
SELECT *,
       ((SELECT max(confirmation_time)::DATE FROM purchases_mart) - last_order_at::DATE)::INT
           AS recency_days,
       (1 + 5 * (rank() OVER (ORDER BY last_order_at) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score
FROM (SELECT user_custom_id, count(DISTINCT (click_id, confirmation_time)) AS orders,
             count(*) AS items, max(confirmation_time) AS last_order_at
      FROM purchases_mart
      WHERE user_custom_id <> ''
      GROUP BY ALL)
