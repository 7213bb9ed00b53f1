-- Every order paired with its buyer's sessions of the week before.
-- uses: order_baskets, session_summary
WITH touches AS (
    SELECT coalesce(utm_source, '') AS utm_source,
           row_number() OVER (of_order ORDER BY started_at, s.click_id) AS rnk,
           count(*) OVER of_order AS touch_count
    FROM order_baskets o
    LEFT JOIN session_summary s
      ON s.user_custom_id = nullif(o.user_custom_id, '')
     AND started_at BETWEEN confirmation_time - INTERVAL 168 HOUR AND confirmation_time
    WINDOW of_order AS (PARTITION BY o.click_id, confirmation_time)
)
SELECT utm_source, count(*) FILTER (rnk = 1) AS first_touch,
       count(*) FILTER (rnk = touch_count) AS last_touch, sum(1 / touch_count) AS equal_credit
FROM touches
GROUP BY ALL
