-- Items gathered into orders.
-- uses: purchases_mart
SELECT click_id, confirmation_time,
       row_number() OVER (PARTITION BY click_id ORDER BY confirmation_time) AS order_no,
       count(*) AS items,
       list(page_url ORDER BY event_timestamp, page_url) AS pages,
       min(event_timestamp) AS first_viewed_at,
       max(user_custom_id) AS user_custom_id
FROM purchases_mart
GROUP BY click_id, confirmation_time
