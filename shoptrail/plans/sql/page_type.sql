-- Each path of core with its type and its number of events.
-- uses: core_events, path_kinds
SELECT page_url_path, page_type, count(*) AS events
FROM core_events JOIN path_kinds USING (page_url_path)
GROUP BY ALL
