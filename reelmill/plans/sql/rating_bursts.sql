SELECT movie_id, rating_date, n_votes, n_week_before, day_mean, earlier_mean FROM burst_days
