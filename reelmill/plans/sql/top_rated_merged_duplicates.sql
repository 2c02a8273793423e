SELECT coalesce(group_id, movie_id) AS movie_id, count(DISTINCT movie_id) AS n_ids, count(*) AS n_votes,
       floor((200 * sum(rating) + count(*)) / (2 * count(*))) / 100 AS mean_rating
FROM clean_ratings LEFT JOIN movie_groups USING (movie_id)
GROUP BY 1
HAVING count(*) >= 50
