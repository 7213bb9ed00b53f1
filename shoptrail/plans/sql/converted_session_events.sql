-- The events of converted sessions, with the columns that the purchase rule needs.
-- uses: core_events, converted_sessions
SELECT click_id, event_timestamp, COLUMNS('^(page|device)_'), browser_name, COLUMNS('^utm_'),
       user_custom_id
FROM core_events SEMI JOIN converted_sessions USING (click_id)
