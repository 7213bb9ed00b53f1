-- Sessions cut at pauses of over thirty minutes.
WITH paused AS (
    SELECT click_id, event_timestamp,
           event_timestamp - INTERVAL 30 MINUTE > lag(event_timestamp)
               OVER (PARTITION BY click_id ORDER BY event_timestamp) AS after_pause
    FROM raw_browser_events
    WHERE click_id <> '' AND event_timestamp IS NOT NULL
)
SELECT click_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       count(*) AS events
FROM (SELECT *, count(*) FILTER (after_pause)
                    OVER (PARTITION BY click_id ORDER BY event_timestamp) AS visit
      FROM paused)
GROUP BY click_id, visit
