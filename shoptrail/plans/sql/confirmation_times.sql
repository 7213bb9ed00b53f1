-- The moments at which converted sessions confirmed.
-- uses: flagged_steps
SELECT DISTINCT click_id, event_timestamp AS confirmation_time
FROM flagged_steps
WHERE folded = '/confirmation'
