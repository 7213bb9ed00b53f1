-- The checkout steps that explain each purchase.
-- uses: flagged_steps
SELECT click_id, event_id, event_timestamp, page_url, cur_type, COLUMNS('^next_type'), fl_buy
FROM flagged_steps
