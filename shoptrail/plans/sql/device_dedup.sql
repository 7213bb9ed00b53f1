-- Each different device row of a session, under the batch hour that first brought it.
SELECT * EXCLUDE file_key_date, min(file_key_date) AS file_key_date
FROM (
    SELECT click_id,
           coalesce(COLUMNS(['os', 'os_name', 'os_timezone', 'device_type']), ''),
           coalesce(device_is_mobile, 0) AS device_is_mobile,
           coalesce(COLUMNS(['user_custom_id', 'user_domain_id']), ''),
           file_key_date
    FROM raw_device_events
    WHERE click_id <> ''
)
GROUP BY ALL
