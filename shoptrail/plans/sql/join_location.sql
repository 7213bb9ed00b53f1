-- Browser rows with their pages.
-- uses: browser_rows, location_rows
SELECT b.* EXCLUDE file_key_date, coalesce(COLUMNS('^(page|referer|utm)_'), ''), b.file_key_date
FROM browser_rows b
LEFT JOIN location_rows USING (event_id)
