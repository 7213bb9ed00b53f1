-- The keys on which the upserted mart and a full recomputation differ.
-- uses: purchases_incremental, purchases_mart
WITH differing AS (
    SELECT DISTINCT click_id, event_timestamp
    FROM ((FROM purchases_incremental EXCEPT FROM purchases_mart)
          UNION (FROM purchases_mart EXCEPT FROM purchases_incremental))
), counted AS (
    SELECT click_id, event_timestamp,
           count(*) FILTER (is_stored) AS rows_before, count(*) FILTER (NOT is_stored) AS rows_after
    FROM (SELECT *, true AS is_stored FROM purchases_incremental
          UNION ALL SELECT *, false FROM purchases_mart)
    JOIN differing USING (click_id, event_timestamp)
    GROUP BY ALL
)
SELECT click_id, event_timestamp,
       CASE WHEN rows_after = 0 THEN 'delete'
            WHEN rows_before = 0 THEN 'insert'
            ELSE 'update' END AS action,
       rows_before, rows_after
FROM counted
