WITH marked AS (
    SELECT *, coalesce(epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s) > 1800, true) AS opens
    FROM clean_ratings
), counted AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY epoch_s) AS session_no FROM marked
)
SELECT user_id, min(epoch_s) AS start_s, max(epoch_s) AS end_s, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM counted
GROUP BY user_id, session_no
