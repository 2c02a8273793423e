WITH scored AS (
    SELECT movie_id, count(*) AS n_votes,
           (sum(rating) + 50 * (SELECT avg(rating) FROM clean_ratings)) / (count(*) + 50) AS score
    FROM clean_ratings
    GROUP BY movie_id
)
SELECT *, row_number() OVER (ORDER BY round(score, 6) DESC, n_votes DESC, movie_id) AS rank_no FROM scored
