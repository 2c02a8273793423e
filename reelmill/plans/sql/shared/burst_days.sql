WITH days AS (
    SELECT movie_id, rating_date, count(*) AS n_votes, sum(rating) AS stars FROM clean_ratings GROUP BY ALL
)
SELECT d.movie_id, d.rating_date, d.n_votes,
       coalesce(sum(e.n_votes) FILTER (e.rating_date >= d.rating_date - 7), 0)::BIGINT AS n_week_before,
       d.stars / d.n_votes AS day_mean, sum(e.stars) / sum(e.n_votes) AS earlier_mean
FROM days d LEFT JOIN days e ON e.movie_id = d.movie_id AND e.rating_date < d.rating_date
WHERE d.n_votes >= 10
GROUP BY d.movie_id, d.rating_date, d.n_votes, d.stars
HAVING d.n_votes > n_week_before
