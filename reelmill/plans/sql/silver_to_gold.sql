SELECT 'top_rated' AS output_name, row_number() OVER (ORDER BY mean_rating DESC, n_votes DESC, movie_id) AS line_no,
       movie_id, n_votes, mean_rating
FROM ranked_movies
UNION ALL
SELECT 'top_rated_titled', row_number() OVER (ORDER BY mean_rating DESC, n_votes DESC, movie_id),
       movie_id, n_votes, mean_rating
FROM titled_movies
UNION ALL
SELECT 'top_by_genre', row_number() OVER (ORDER BY genre, rank_no), movie_id, n_votes, mean_rating
FROM genre_podiums
