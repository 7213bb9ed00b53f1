-- The rows of the four raw tables, one below the other.
SELECT 'raw_browser_events' AS table_name, * FROM raw_browser_events
UNION ALL BY NAME SELECT 'raw_device_events' AS table_name, * FROM raw_device_events
UNION ALL BY NAME SELECT 'raw_geo_events' AS table_name, * FROM raw_geo_events
UNION ALL BY NAME SELECT 'raw_location_events' AS table_name, * FROM raw_location_events
