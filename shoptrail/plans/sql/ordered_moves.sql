-- Core rows numbered in session order, each with the move that it starts.
-- uses: core_events, path_kinds
WITH numbered AS (
    SELECT *,
           row_number() OVER in_session AS rnk,
           lead(page_url_path, 1, '') OVER in_session AS next_step
    FROM core_events whole_row
    WINDOW in_session AS (PARTITION BY click_id ORDER BY event_timestamp, whole_row)
)
SELECT numbered.*, here.folded, here.is_product,
       here.page_type AS cur_type, there.page_type AS next_type
FROM numbered
JOIN path_kinds here USING (page_url_path)
JOIN path_kinds there ON there.page_url_path = next_step
