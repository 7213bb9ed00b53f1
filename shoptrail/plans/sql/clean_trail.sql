-- Clean events in session order, each with what follows it.
-- uses: clean_events
SELECT *,
       row_number() OVER in_session AS rnk,
       lead(page_url_path) OVER in_session AS to_path,
       lead(stage) OVER in_session AS next_stage,
       date_diff('microsecond', event_timestamp, lead(event_timestamp) OVER in_session) AS pause,
       if(pause <= 1800e6, pause / 1e6, NULL) AS dwell,
       count(*) FILTER (stage = 'confirmation') OVER (
           in_session ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_confirmations
FROM clean_events
WINDOW in_session AS (PARTITION BY click_id ORDER BY event_timestamp, event_id)
