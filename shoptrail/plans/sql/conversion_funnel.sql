-- Sessions whose stages hold the funnel's as a subsequence.
-- uses: clean_trail, session_summary
SELECT utm_source, device_type, count(*) AS sessions,
       count(*) FILTER (stages LIKE '%product%') AS reached_product,
       count(*) FILTER (stages LIKE '%product%cart%') AS reached_cart,
       count(*) FILTER (stages LIKE '%product%cart%payment%') AS reached_payment,
       count(*) FILTER (stages LIKE '%product%cart%payment%confirmation%') AS reached_confirmation
FROM (SELECT click_id, string_agg(stage ORDER BY rnk) AS stages FROM clean_trail GROUP BY ALL)
JOIN session_summary USING (click_id)
GROUP BY ALL
