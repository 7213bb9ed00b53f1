-- The one core row that stands for each event.
-- uses: core_events, path_kinds
SELECT whole_row.*, stage
FROM core_events whole_row JOIN path_kinds USING (page_url_path)
WHERE event_id <> '' AND click_id <> '' AND event_timestamp <> TIMESTAMP '1970-01-01'
QUALIFY row_number() OVER (PARTITION BY event_id
                           ORDER BY file_key_date, event_timestamp, whole_row DESC) = 1
