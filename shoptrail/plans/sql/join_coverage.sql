-- When, if ever, each browser row got its side rows.
-- uses: location_rows, geo_dedup, device_dedup
WITH asked AS (
    SELECT row_number() OVER () AS id, *
    FROM (SELECT file_key_date, unnest(['location', 'geo', 'device']) AS feed,
                 unnest([event_id, click_id, click_id]) AS join_key
          FROM raw_browser_events)
), offered AS (
    SELECT 'location' AS feed, event_id AS join_key, file_key_date AS batch FROM location_rows
    UNION ALL SELECT 'geo', click_id, file_key_date FROM geo_dedup
    UNION ALL SELECT 'device', click_id, file_key_date FROM device_dedup
), matched AS (
    SELECT id, file_key_date, feed, min(batch) AS first_batch, count(batch) AS matches
    FROM asked LEFT JOIN offered USING (feed, join_key)
    GROUP BY ALL
)
SELECT file_key_date, feed, count(*) AS browser_rows,
       count(*) FILTER (first_batch <= file_key_date) AS on_time,
       count(*) FILTER (first_batch > file_key_date) AS late,
       count(*) FILTER (matches = 0) AS missing,
       count(*) FILTER (matches > 1) AS multiplied
FROM matched
GROUP BY ALL
