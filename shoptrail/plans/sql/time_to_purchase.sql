-- The wait from view to confirmation, per device type.
-- uses: purchases_mart
SELECT device_type, count(*) AS items, avg(wait) AS mean_seconds,
       quantile_cont(wait, 0.5) AS median_seconds, quantile_cont(wait, 0.9) AS p90_seconds,
       max(wait) AS max_seconds
FROM (SELECT *, date_diff('microsecond', event_timestamp, confirmation_time) / 1e6 AS wait
      FROM purchases_mart)
GROUP BY ALL
