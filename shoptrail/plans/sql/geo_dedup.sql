-- Each different geo row of a session, under the batch hour that first brought it.
SELECT * EXCLUDE file_key_date, min(file_key_date) AS file_key_date
FROM (
    SELECT click_id,
           coalesce(COLUMNS(['geo_country', 'geo_timezone', 'geo_region_name']), ''),
           coalesce(ip_address, '0.0.0.0') AS ip_address,
           coalesce(COLUMNS(['geo_latitude', 'geo_longitude']), 0),
           file_key_date
    FROM raw_geo_events
    WHERE click_id <> ''
)
GROUP BY ALL
