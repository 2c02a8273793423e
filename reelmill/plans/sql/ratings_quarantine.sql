WITH judged AS (
    SELECT *, CASE WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR epoch_s IS NULL THEN 'missing_value'
                   WHEN rating NOT BETWEEN 0.5 AND 5 THEN 'out_of_range' END AS reason
    FROM ratings
    UNION ALL
    SELECT *, CASE WHEN rating < max(rating) OVER same_key THEN 'conflict'
                   WHEN row_number() OVER same_key > 1 THEN 'duplicate' END
    FROM valid_ratings
    WINDOW same_key AS (PARTITION BY user_id, movie_id, epoch_s ORDER BY rating DESC)
)
SELECT user_id, movie_id, rating, epoch_s, reason FROM judged WHERE reason IS NOT NULL
