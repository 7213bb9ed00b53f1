-- Every event with the next page of its session.
-- uses: ordered_moves
SELECT click_id, event_id, event_timestamp, page_url, page_url_path, next_step, cur_type, next_type
FROM ordered_moves
