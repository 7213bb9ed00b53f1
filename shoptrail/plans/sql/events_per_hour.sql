-- Core rows per hour of event time.
-- uses: core_events
SELECT date_trunc('hour', event_timestamp) AS hr, count(*) AS cnt FROM core_events GROUP BY ALL
