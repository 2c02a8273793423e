SELECT genre, rank_no, movie_id, title, n_votes, mean_rating FROM genre_podiums
