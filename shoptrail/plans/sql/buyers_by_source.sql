-- Buyers per source.
-- uses: purchases_mart
SELECT utm_source, count(DISTINCT nullif(user_custom_id, '')) AS buyers
FROM purchases_mart
GROUP BY ALL
