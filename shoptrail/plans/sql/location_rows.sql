-- The location rows that events can match, with defaults in place of nulls.
SELECT coalesce(COLUMNS(* EXCLUDE file_key_date), ''), file_key_date
FROM raw_location_events
WHERE event_id <> ''
