WITH counted AS (
    SELECT user_id, genre, count(*) FILTER (rating >= 4) AS n_positive, count(*) AS n_ratings
    FROM clean_ratings JOIN movie_genres USING (movie_id)
    GROUP BY user_id, genre
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY n_positive DESC, n_ratings, genre)::INTEGER AS rank_no,
       genre, n_positive, n_ratings
FROM counted
WHERE n_positive > 0
QUALIFY rank_no <= 3
