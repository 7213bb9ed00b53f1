-- Payments that no confirmation follows within thirty minutes.
WITH steps AS (
    SELECT DISTINCT event_id, click_id, event_timestamp, page_url_path,
           event_timestamp + INTERVAL 30 MINUTE AS deadline
    FROM raw_browser_events JOIN raw_location_events USING (event_id)
    WHERE event_id <> '' AND click_id <> '' AND event_timestamp IS NOT NULL
)
SELECT * EXCLUDE page_url_path
FROM steps p
WHERE page_url_path = '/payment' AND NOT EXISTS (
    FROM steps c
    WHERE c.click_id = p.click_id AND c.page_url_path = '/confirmation'
      AND c.event_timestamp > p.event_timestamp AND c.event_timestamp <= p.deadline
)
