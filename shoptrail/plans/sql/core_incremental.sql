-- Every browser row with the side rows that had been loaded by its own batch hour.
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
LEFT JOIN location_rows l ON l.event_id = b.event_id AND l.file_key_date <= b.file_key_date
LEFT JOIN geo_dedup g ON g.click_id = b.click_id AND g.file_key_date <= b.file_key_date
LEFT JOIN device_dedup d ON d.click_id = b.click_id AND d.file_key_date <= b.file_key_date
