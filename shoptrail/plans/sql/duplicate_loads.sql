-- Repeats per raw table and batch hour.
-- uses: all_raw_rows
WITH histories AS (
    SELECT * EXCLUDE file_key_date, histogram(file_key_date) AS copies, min(file_key_date) AS debut
    FROM all_raw_rows
    GROUP BY ALL
)
SELECT table_name, file_key_date,
       sum(copies[file_key_date])::BIGINT AS cnt,
       count(*) AS distinct_rows,
       count(*) FILTER (debut < file_key_date) AS seen_earlier,
       bool_and(copies[file_key_date] % 2 = 0) AS doubled
FROM (SELECT *, unnest(map_keys(copies)) AS file_key_date FROM histories)
GROUP BY ALL
