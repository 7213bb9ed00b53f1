-- Every subset of every basket, counted.
-- uses: basket_pages
WITH RECURSIVE common AS (
    FROM basket_pages QUALIFY count(*) OVER (PARTITION BY page_url) >= 3
), subsets AS (
    SELECT basket, [page_url] AS pages FROM common
    UNION ALL
    SELECT basket, list_append(pages, page_url) AS pages
    FROM (FROM subsets QUALIFY count(*) OVER (PARTITION BY pages) >= 3)
    JOIN common USING (basket)
    WHERE page_url > pages[-1]
)
SELECT pages, len(pages)::INT AS set_size, count(*) AS orders
FROM subsets
GROUP BY ALL
HAVING count(*) >= 3 AND count(*) * 1000 >= (SELECT count(DISTINCT basket) FROM basket_pages)
