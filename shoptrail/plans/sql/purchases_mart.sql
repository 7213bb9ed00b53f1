-- Flagged product views with the first confirmation strictly after them.
-- uses: flagged_steps, confirmation_times
SELECT DISTINCT v.click_id, confirmation_time, page_url, event_timestamp, COLUMNS('^device_'),
       browser_name, COLUMNS('^utm_'), user_custom_id
FROM flagged_steps v
ASOF JOIN confirmation_times c ON c.click_id = v.click_id AND confirmation_time > event_timestamp
WHERE fl_buy > 0
