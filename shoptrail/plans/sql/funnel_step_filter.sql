-- All checkout steps, with the abandoned ones marked.
-- uses: checkout_steps
SELECT click_id, event_id, event_timestamp, page_url, cur_type, next_type, next_type_in_filt,
       abandoned
FROM checkout_steps
