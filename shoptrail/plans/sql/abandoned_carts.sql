-- Products that a session did not buy after last carting them.
-- uses: purchases_mart, ordered_moves
WITH carted AS (
    SELECT click_id, page_url, count(DISTINCT event_timestamp) AS adds,
           max(event_timestamp) AS last_added_at
    FROM ordered_moves
    WHERE is_product AND next_step = '/cart'
    GROUP BY ALL
)
SELECT click_id, page_url,
       (SELECT max(user_custom_id) FROM ordered_moves m WHERE m.click_id = c.click_id)
           AS user_custom_id,
       adds, last_added_at
FROM carted c
WHERE NOT EXISTS (
    FROM purchases_mart p
    WHERE p.click_id = c.click_id AND p.page_url = c.page_url AND confirmation_time > last_added_at
)
