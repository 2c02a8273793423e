SELECT * FROM movie_votes WHERE n_votes >= 50
