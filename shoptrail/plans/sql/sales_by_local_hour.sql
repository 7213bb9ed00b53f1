-- Orders by the hour of day in their session's zone.
-- uses: order_baskets, clean_trail
WITH zones AS (
    SELECT click_id, geo_timezone
    FROM clean_trail
    WHERE rnk = 1 AND geo_timezone IN (SELECT name FROM pg_timezone_names())
)
SELECT coalesce(hour(timezone(geo_timezone, timezone('UTC', confirmation_time))), -1)::INT
           AS local_hour,
       count(*) AS orders, sum(items)::BIGINT AS items
FROM order_baskets LEFT JOIN zones USING (click_id)
GROUP BY ALL
