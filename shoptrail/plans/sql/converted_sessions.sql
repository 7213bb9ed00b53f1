-- The sessions that reached the confirmation page.
-- uses: core_events
SELECT click_id FROM core_events GROUP BY ALL HAVING bool_or(page_url_path = '/confirmation')
