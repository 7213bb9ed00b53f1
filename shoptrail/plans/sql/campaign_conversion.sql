-- Sessions and sales per campaign.
-- uses: session_sales
SELECT utm_source, utm_medium, utm_campaign, count(*) AS sessions,
       count(*) FILTER (to_path IS NULL) AS bounces,
       count(*) FILTER (s.orders > 0) AS buying_sessions,
       sum(s.orders)::BIGINT AS orders, sum(items)::BIGINT AS items,
       buying_sessions / sessions AS conversion_rate
FROM session_sales s
GROUP BY utm_source, utm_medium, utm_campaign
