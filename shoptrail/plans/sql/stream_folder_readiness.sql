-- When each hourly folder was complete.
-- uses: archive_paths, archive_names
SELECT root, file_key_date, count(*)::INT AS archives,
       if(archives = 4, max(modified_at), NULL) AS ready_at,
       date_diff('microsecond', file_key_date + INTERVAL 1 HOUR, ready_at) / 1e6 AS wait_seconds
FROM archive_paths JOIN archive_names USING (file_name) JOIN feed_archives USING (path)
GROUP BY root, file_key_date
