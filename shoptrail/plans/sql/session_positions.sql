-- The numbered rows of sessions with at least five.
-- uses: ordered_moves
SELECT click_id, rnk, count(*) OVER (PARTITION BY click_id) AS row_cnt,
       event_id, event_timestamp, page_url_path
FROM ordered_moves
QUALIFY row_cnt >= 5
