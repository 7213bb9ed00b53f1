-- Items and orders per campaign.
-- uses: purchases_mart
SELECT utm_campaign, count(*) AS items, count(DISTINCT (click_id, confirmation_time)) AS orders
FROM purchases_mart
GROUP BY ALL
