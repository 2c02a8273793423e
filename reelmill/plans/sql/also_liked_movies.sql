WITH likes AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS n_fans FROM latest_ratings WHERE rating >= 4
), pairs AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_both, count(*) / a.n_fans AS fan_share
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.n_fans
    HAVING count(*) >= 2
)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY n_both DESC, other_movie_id)::INTEGER AS rank_no,
       other_movie_id, n_both, fan_share
FROM pairs
QUALIFY rank_no <= 10
