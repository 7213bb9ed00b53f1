-- Pages that share at least two orders.
-- uses: basket_pages
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY page_url) AS holders FROM basket_pages)
SELECT *, together * (SELECT count(DISTINCT basket) FROM counted) / (orders_a * orders_b) AS lift
FROM (SELECT a.page_url AS page_a, b.page_url AS page_b, count(*) AS together,
             a.holders AS orders_a, b.holders AS orders_b
      FROM counted a JOIN counted b ON a.basket = b.basket AND a.page_url < b.page_url
      GROUP BY ALL)
WHERE together >= 2
