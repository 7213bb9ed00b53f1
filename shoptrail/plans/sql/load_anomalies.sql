-- Hourly volumes against their median at that time on the seven days before.
-- uses: raw_monitoring
WITH calendar AS (
    SELECT unnest(generate_series(min(file_key_date), max(file_key_date), INTERVAL 1 HOUR))
               AS file_key_date
    FROM raw_monitoring
), filled AS (
    SELECT table_name, file_key_date, coalesce(cnt, 0) AS cnt
    FROM (SELECT *, 'raw_' || unnest(['browser', 'device', 'geo', 'location']) || '_events'
                        AS table_name
          FROM calendar)
    LEFT JOIN raw_monitoring USING (table_name, file_key_date)
)
SELECT *,
       median(cnt::DOUBLE) OVER (PARTITION BY table_name, hour(file_key_date) ORDER BY file_key_date
                                 ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual,
       CASE WHEN cnt = 0 THEN 'missing'
            WHEN usual IS NULL THEN 'unknown'
            WHEN cnt < usual / 2 THEN 'low'
            WHEN cnt > usual * 1.5 THEN 'high'
            ELSE 'ok' END AS status
FROM filled
