-- The five most viewed products of every six-hour window.
-- uses: path_kinds
WITH views AS (
    SELECT event_id, page_url_path,
           date_trunc('hour', event_timestamp) - to_hours(unnest(range(6))) AS window_start
    FROM raw_browser_events
    JOIN raw_location_events USING (event_id)
    JOIN path_kinds USING (page_url_path)
    WHERE is_product AND event_id <> '' AND event_timestamp IS NOT NULL
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY page_views DESC, page_url_path))::INT
           AS rnk,
       page_url_path, page_views
FROM (SELECT window_start, page_url_path, count(DISTINCT event_id) AS page_views
      FROM views
      GROUP BY ALL)
QUALIFY rnk <= 5
