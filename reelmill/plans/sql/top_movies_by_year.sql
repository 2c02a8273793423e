WITH votes AS (
    SELECT rating_year, movie_id, count(*) AS n_votes,
           floor((200 * sum(rating) + count(*)) / (2 * count(*))) / 100 AS mean_rating
    FROM clean_ratings
    GROUP BY rating_year, movie_id
    HAVING count(*) >= 50
)
SELECT rating_year,
       row_number() OVER (PARTITION BY rating_year ORDER BY mean_rating DESC, n_votes DESC, movie_id)::INTEGER
           AS rank_no,
       movie_id, title, n_votes, mean_rating
FROM votes LEFT JOIN clean_movies USING (movie_id)
QUALIFY rank_no <= 3
