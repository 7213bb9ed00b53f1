-- One row per session.
-- uses: clean_trail
SELECT click_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       count(*) AS events,
       arg_min(page_url_path, rnk) AS landing_path, arg_max(page_url_path, rnk) AS exit_path,
       arg_min(utm_source, rnk) AS utm_source, arg_min(utm_medium, rnk) AS utm_medium,
       arg_min(utm_campaign, rnk) AS utm_campaign, arg_min(device_type, rnk) AS device_type,
       arg_min(user_custom_id, rnk) AS user_custom_id,
       bool_or(page_url_path = '/confirmation') AS converted
FROM clean_trail
GROUP BY click_id
