-- The mean rounded half up to two decimals, without a rounding error before the half.
SELECT movie_id, count(*) AS n_votes, floor((200 * sum(rating) + count(*)) / (2 * count(*))) / 100 AS mean_rating
FROM clean_ratings
GROUP BY movie_id
