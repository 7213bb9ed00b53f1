-- Browser rows with the pages that came within two batch hours.
SELECT b.event_id, click_id, event_timestamp, b.file_key_date, page_url_path, utm_source,
       l.file_key_date AS page_batch
FROM raw_browser_events b
LEFT JOIN raw_location_events l
  ON l.event_id = nullif(b.event_id, '')
 AND abs(date_diff('hour', b.file_key_date, l.file_key_date)) <= 2
