-- The purchase rule on every hourly state of every session; the last state to yield a key wins.
-- uses: core_incremental, path_kinds
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY click_id, event_timestamp, whole_row) AS rnk
    FROM core_incremental whole_row
), moves AS (
    SELECT n.click_id, refresh, rnk, event_timestamp, folded, is_product,
           bool_or(page_url_path = '/confirmation')
               OVER (PARTITION BY n.click_id, refresh) AS converted,
           lead(page_url_path, 1, '') OVER in_state AS next_step,
           lead(page_type, 1, '') OVER in_state AS next_type
    FROM (SELECT DISTINCT click_id, file_key_date AS refresh FROM numbered) r
    JOIN numbered n ON n.click_id = r.click_id AND file_key_date <= refresh
    JOIN path_kinds USING (page_url_path)
    WINDOW in_state AS (PARTITION BY n.click_id, refresh ORDER BY rnk)
), steps AS (
    SELECT *, lead(next_type, 1, '') OVER (PARTITION BY click_id, refresh ORDER BY rnk) AS ahead
    FROM moves
    WHERE converted
      AND (folded = '/confirmation'
           OR (is_product AND next_step = '/cart')
           OR (folded, next_step) IN (('/cart', '/payment'), ('/payment', '/confirmation')))
    QUALIFY NOT (folded = '/cart' AND ahead IN ('payment', 'cart'))
), flagged AS (
    FROM steps
    QUALIFY is_product AND ahead <> ''
        AND lead(next_type, 2, '') OVER (PARTITION BY click_id, refresh ORDER BY rnk) <> ''
), latest AS (
    SELECT v.rnk, c.event_timestamp AS confirmation_time
    FROM flagged v
    ASOF JOIN (FROM steps WHERE folded = '/confirmation') c
      ON c.click_id = v.click_id AND c.refresh = v.refresh AND c.event_timestamp > v.event_timestamp
    QUALIFY v.refresh = max(v.refresh) OVER (PARTITION BY v.click_id, v.event_timestamp)
)
SELECT DISTINCT click_id, confirmation_time, page_url, event_timestamp, COLUMNS('^device_'),
       browser_name, COLUMNS('^utm_'), user_custom_id
FROM latest JOIN numbered USING (rnk)
