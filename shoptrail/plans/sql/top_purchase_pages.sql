-- The ten most bought pages.
-- uses: purchases_mart
SELECT page_url, count(*) AS items
FROM purchases_mart
GROUP BY ALL
ORDER BY items DESC, page_url
LIMIT 10
