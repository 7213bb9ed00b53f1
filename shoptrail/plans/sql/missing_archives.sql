-- The archives that every root owes for every hour, less those that landed.
-- uses: archive_paths, archive_names
WITH owed_hours AS (
    SELECT root, unnest((
        SELECT generate_series(min(file_key_date), max(file_key_date), INTERVAL 1 HOUR)
        FROM archive_paths)) AS file_key_date
    FROM (SELECT DISTINCT root FROM archive_paths WHERE valid)
)
SELECT *, unnest((SELECT list(file_name) FROM archive_names)) AS file_name FROM owed_hours
EXCEPT
SELECT root, file_key_date, file_name FROM archive_paths
