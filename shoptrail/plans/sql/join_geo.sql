-- Browser rows with their places.
-- uses: browser_rows, geo_dedup
SELECT b.* EXCLUDE file_key_date,
       coalesce(COLUMNS('^geo_(country|timezone|region_name)$'), ''),
       coalesce(ip_address, '0.0.0.0') AS ip_address,
       coalesce(COLUMNS('^geo_(latitude|longitude)$'), 0),
       b.file_key_date
FROM browser_rows b
LEFT JOIN geo_dedup USING (click_id)
