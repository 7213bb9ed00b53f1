-- Daily, new and seven-day users.
-- uses: active_days
SELECT event_date, count(*) AS daily_users, count(*) FILTER (event_date = cohort_date) AS new_users,
       (SELECT count(DISTINCT user_custom_id)
        FROM active_days week
        WHERE today.event_date - week.event_date BETWEEN 0 AND 6) AS weekly_users
FROM active_days today
GROUP BY event_date
