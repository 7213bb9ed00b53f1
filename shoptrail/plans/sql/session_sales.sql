-- Every clean session's first event, with what the session bought.
-- uses: clean_trail, order_baskets
SELECT first_event.*, coalesce(sold.orders, 0) AS orders, coalesce(sold.items, 0) AS items
FROM (FROM clean_trail WHERE rnk = 1) first_event
LEFT JOIN (SELECT click_id, count(*) AS orders, sum(items) AS items
           FROM order_baskets
           GROUP BY ALL) sold USING (click_id)
