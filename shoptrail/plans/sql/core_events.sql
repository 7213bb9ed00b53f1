-- Every browser row with all its matches in the side feeds.
-- uses: browser_rows, location_rows, geo_dedup, device_dedup
SELECT b.* EXCLUDE file_key_date,
       coalesce(COLUMNS('^(page_|referer_|utm_|geo_country|geo_timezone|geo_region_name)'), ''),
       coalesce(ip_address, '0.0.0.0') AS ip_address,
       coalesce(COLUMNS('^geo_(latitude|longitude)$'), 0),
       coalesce(COLUMNS('^(os|device_type)'), ''),
       coalesce(device_is_mobile, 0) AS device_is_mobile,
       coalesce(COLUMNS('^user_'), ''),
       b.file_key_date
FROM browser_rows b
LEFT JOIN location_rows USING (event_id)
LEFT JOIN geo_dedup USING (click_id)
LEFT JOIN device_dedup USING (click_id)
