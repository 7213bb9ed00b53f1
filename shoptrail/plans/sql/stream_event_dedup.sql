-- The first copy of every browser event.
SELECT *, count(*) OVER copy AS copies
FROM raw_browser_events
WHERE event_id <> ''
WINDOW copy AS (PARTITION BY event_id)
QUALIFY row_number() OVER (copy ORDER BY file_key_date, event_timestamp, event_type, click_id,
                                         browser_name, browser_user_agent, browser_language) = 1
