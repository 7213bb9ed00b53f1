-- The batch hours in which core as loaded and a full recomputation differ.
-- uses: core_incremental, core_events
SELECT file_key_date,
       count(*) FILTER (part = 'before') AS rows_before,
       count(*) FILTER (part = 'removed') AS rows_removed,
       count(*) FILTER (part = 'added') AS rows_added,
       count(*) FILTER (part = 'after') AS rows_after
FROM (
    SELECT file_key_date, 'before' AS part FROM core_incremental
    UNION ALL
    SELECT file_key_date, 'after' FROM core_events
    UNION ALL
    SELECT file_key_date, 'removed' FROM (FROM core_incremental EXCEPT ALL FROM core_events)
    UNION ALL
    SELECT file_key_date, 'added' FROM (FROM core_events EXCEPT ALL FROM core_incremental)
)
GROUP BY ALL
HAVING rows_removed + rows_added > 0
