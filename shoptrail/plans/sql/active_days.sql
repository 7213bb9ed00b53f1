-- The days on which each user was active, with their first one.
-- uses: clean_events
SELECT DISTINCT user_custom_id, event_timestamp::DATE AS event_date,
       min(event_date) OVER (PARTITION BY user_custom_id) AS cohort_date
FROM clean_events
WHERE user_custom_id <> ''
