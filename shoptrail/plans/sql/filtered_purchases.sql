-- The purchases that pass each saved setting.
-- uses: purchases_mart
SELECT filter_id, p.*
FROM dashboard_filters
JOIN purchases_mart p
  ON coalesce(confirmation_time >= start_time, true)
 AND coalesce(confirmation_time < end_time, true)
 AND (coalesce(len(browsers), 0) = 0 OR list_contains(browsers, browser_name))
 AND (coalesce(len(devices), 0) = 0 OR list_contains(devices, device_type))
 AND (coalesce(len(sources), 0) = 0 OR list_contains(sources, utm_source))
