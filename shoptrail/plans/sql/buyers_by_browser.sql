-- Buyers per browser, with their share.
-- uses: purchases_mart
SELECT *, buyers / nullif(sum(buyers) OVER (), 0) AS share
FROM (SELECT browser_name, count(DISTINCT nullif(user_custom_id, '')) AS buyers
      FROM purchases_mart
      GROUP BY ALL)
