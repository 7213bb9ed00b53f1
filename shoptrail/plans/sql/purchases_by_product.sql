-- Repeat buys within a session, counted once.
-- uses: purchases_mart
SELECT click_id, min(confirmation_time) AS confirmation_time,
       * EXCLUDE (click_id, confirmation_time, event_timestamp)
FROM purchases_mart
GROUP BY ALL
