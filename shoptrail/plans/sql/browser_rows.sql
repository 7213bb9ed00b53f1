-- Browser rows with defaults in place of nulls.
SELECT coalesce(event_id, '') AS event_id,
       coalesce(event_timestamp, TIMESTAMP '1970-01-01') AS event_timestamp,
       coalesce(COLUMNS('^(event_type|click_id|browser_.*)$'), ''),
       file_key_date
FROM raw_browser_events
