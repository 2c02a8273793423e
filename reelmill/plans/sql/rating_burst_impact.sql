SELECT movie_id, count(DISTINCT rating_date) FILTER (day_mean IS NOT NULL) AS n_bursts, count(*) AS n_votes,
       count(day_mean) AS n_burst_votes, avg(rating) AS mean_rating,
       avg(rating) FILTER (day_mean IS NULL) AS quiet_mean
FROM clean_ratings LEFT JOIN burst_days USING (movie_id, rating_date)
GROUP BY movie_id
HAVING n_bursts > 0
