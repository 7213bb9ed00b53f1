-- Sessions that viewed, carted and bought each product.
-- uses: purchases_mart, ordered_moves
SELECT page_url, viewed, carted, coalesce(buying, 0) AS bought,
       carted / viewed AS cart_rate, bought / nullif(carted, 0) AS buy_rate
FROM (SELECT page_url, count(DISTINCT click_id) AS viewed,
             count(DISTINCT click_id) FILTER (next_step = '/cart') AS carted
      FROM ordered_moves
      WHERE is_product
      GROUP BY ALL)
LEFT JOIN (SELECT page_url, count(DISTINCT click_id) AS buying FROM purchases_mart GROUP BY ALL)
    USING (page_url)
