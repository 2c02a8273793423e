-- A user's first three unseen movies lie within three places beyond the number of movies they rated.
WITH places AS (SELECT *, row_number() OVER (ORDER BY mean_rating DESC, n_votes DESC, movie_id) AS place
                FROM ranked_movies),
     reach AS (SELECT user_id, unnest(generate_series(1, count(*) + 3)) AS place FROM clean_ratings GROUP BY user_id)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place)::INTEGER AS rank_no,
       movie_id, n_votes, mean_rating
FROM reach JOIN places USING (place) ANTI JOIN clean_ratings USING (user_id, movie_id)
QUALIFY rank_no <= 3
