-- Views, entries, exits, bounces and dwell per path.
-- uses: clean_trail
SELECT page_url_path, count(*) AS page_views,
       count(*) FILTER (rnk = 1) AS entries,
       count(*) FILTER (to_path IS NULL) AS exits,
       count(*) FILTER (rnk = 1 AND to_path IS NULL) AS bounces,
       avg(dwell) AS mean_dwell_seconds
FROM clean_trail
GROUP BY ALL
