-- The rows of core as loaded, per hour of event time.
-- uses: core_incremental
SELECT date_trunc('hour', event_timestamp) AS hr, count(*) AS cnt FROM core_incremental GROUP BY ALL
