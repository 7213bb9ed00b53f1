-- Side rows whose key no browser row has.
-- uses: all_raw_rows
SELECT table_name, coalesce(event_id, click_id, '') AS join_key, count(*) AS cnt,
       min(file_key_date) AS first_batch, max(file_key_date) AS last_batch
FROM all_raw_rows side
WHERE table_name <> 'raw_browser_events'
  AND NOT EXISTS (FROM raw_browser_events b WHERE b.event_id = nullif(side.event_id, ''))
  AND NOT EXISTS (FROM raw_browser_events b WHERE b.click_id = nullif(side.click_id, ''))
GROUP BY ALL
