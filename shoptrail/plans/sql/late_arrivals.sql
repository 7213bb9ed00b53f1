-- Events by the hours between their time and their load.
SELECT *, sum(cnt) OVER (ORDER BY delay_hours) / sum(cnt) OVER () AS cumulative_share
FROM (
    SELECT date_diff('hour', date_trunc('hour', event_timestamp), file_key_date) AS delay_hours,
           count(*) AS cnt
    FROM raw_browser_events
    WHERE event_timestamp IS NOT NULL
    GROUP BY ALL
)
