-- Browser rows with their devices and users.
-- uses: browser_rows, device_dedup
SELECT b.* EXCLUDE file_key_date,
       coalesce(COLUMNS('^(os|device_type)'), ''),
       coalesce(device_is_mobile, 0) AS device_is_mobile,
       coalesce(COLUMNS('^user_'), ''),
       b.file_key_date
FROM browser_rows b
LEFT JOIN device_dedup USING (click_id)
