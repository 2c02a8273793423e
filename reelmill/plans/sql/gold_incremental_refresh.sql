WITH states AS (
    SELECT upto, movie_id, rating
    FROM (SELECT 0 AS upto UNION SELECT delivery_no FROM rating_updates) JOIN delivered_ratings ON delivery_no <= upto
    QUALIFY row_number() OVER (PARTITION BY upto, user_id, movie_id, epoch_s ORDER BY delivery_no DESC, rating DESC) = 1
)
SELECT upto AS delivery_no, movie_id, count(*) AS n_votes,
       floor((200 * sum(rating) + count(*)) / (2 * count(*))) / 100 AS mean_rating
FROM states
GROUP BY upto, movie_id
HAVING count(*) >= 50
