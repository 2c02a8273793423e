WITH pairs AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_common, corr(a.rating, b.rating) AS correlation
    FROM latest_ratings a JOIN latest_ratings b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id
    HAVING count(*) >= 10 AND min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)
), agreeing AS (
    SELECT *, round(TRY_CAST(correlation AS DECIMAL(18, 12)), 6) AS agreement FROM pairs WHERE agreement > 0
)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY agreement DESC, n_common DESC, other_movie_id)::INTEGER
           AS rank_no,
       other_movie_id, n_common, correlation
FROM agreeing
QUALIFY rank_no <= 10
