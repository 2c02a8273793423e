WITH active AS (
    SELECT user_id, date_trunc('month', rating_date)::DATE AS active_month FROM clean_ratings
    UNION SELECT user_id, date_trunc('month', tag_time)::DATE FROM clean_tags
), cohorts AS (
    SELECT user_id, min(active_month) AS cohort_month, count(*) OVER (PARTITION BY min(active_month)) AS cohort_size
    FROM active
    GROUP BY user_id
)
SELECT cohort_month, date_diff('month', cohort_month, active_month)::INTEGER AS months_since, count(*) AS n_users,
       count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (user_id)
GROUP BY cohort_month, months_since, cohort_size
