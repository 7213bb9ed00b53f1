-- Totals for every combination of day, browser, device and source.
-- uses: purchases_mart
SELECT confirmation_time::DATE AS sale_date, browser_name, device_type, utm_source,
       count(*) AS items,
       count(DISTINCT (click_id, confirmation_time)) AS orders,
       count(DISTINCT nullif(user_custom_id, '')) AS buyers
FROM purchases_mart
GROUP BY CUBE (sale_date, browser_name, device_type, utm_source)
HAVING items > 0
