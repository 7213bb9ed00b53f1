-- The headline block and every chart under every saved setting.
-- uses: filtered_purchases
WITH placed AS (
    SELECT *,
           unnest(['kpi', 'hour', 'page_url', 'utm_source', 'utm_campaign', 'utm_content',
                   'utm_medium', 'browser_name']) AS chart,
           unnest(['', strftime(confirmation_time, '%Y-%m-%d %H:00'), page_url, utm_source,
                   utm_campaign, utm_content, utm_medium, browser_name]) AS label
    FROM filtered_purchases
), figures AS (
    SELECT filter_id, chart, label, count(*) AS items,
           count(DISTINCT (click_id, confirmation_time)) AS orders,
           count(DISTINCT nullif(user_custom_id, '')) AS buyers,
           count(DISTINCT click_id) AS sessions
    FROM placed
    GROUP BY ALL
)
FROM figures
QUALIFY chart <> 'page_url'
     OR row_number() OVER (PARTITION BY filter_id, chart ORDER BY items DESC, label) <= 10
UNION ALL
SELECT filter_id, 'kpi', '', 0, 0, 0, 0 FROM dashboard_filters ANTI JOIN figures USING (filter_id)
