-- Users by first day and days since.
-- uses: active_days
SELECT *, users / cohort_size AS retention
FROM (SELECT cohort_date, (event_date - cohort_date)::INT AS day_offset, count(*) AS users
      FROM active_days
      GROUP BY ALL)
JOIN (SELECT cohort_date, count(DISTINCT user_custom_id) AS cohort_size
      FROM active_days
      GROUP BY ALL) USING (cohort_date)
