SELECT movie_id, title, genres, imdb_id, tmdb_id, coalesce(n_votes, 0) AS n_votes, mean_rating,
       coalesce(n_tags, 0) AS n_tags
FROM clean_movies
LEFT JOIN clean_links USING (movie_id)
LEFT JOIN movie_votes USING (movie_id)
LEFT JOIN (SELECT movie_id, count(*) AS n_tags FROM movie_taggers GROUP BY movie_id) USING (movie_id)
