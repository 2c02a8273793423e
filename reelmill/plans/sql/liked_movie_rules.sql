WITH RECURSIVE likes AS (
    SELECT user_id, movie_id FROM latest_ratings WHERE rating >= 4
), likers AS (
    SELECT count(DISTINCT user_id) AS n_likers, greatest(10, n_likers / 1000) AS support FROM likes
), holders (items, user_id, n_users) AS (
    SELECT [movie_id], user_id, count(*) OVER (PARTITION BY movie_id) AS n
    FROM likes
    QUALIFY n >= (SELECT support FROM likers)
    UNION ALL
    SELECT list_append(items, movie_id), likes.user_id, count(*) OVER (PARTITION BY items, movie_id) AS n
    FROM holders JOIN likes ON likes.user_id = holders.user_id AND movie_id > items[-1]
    QUALIFY n >= (SELECT support FROM likers)
), frequent AS (
    SELECT DISTINCT items, n_users FROM holders
), rules AS (
    SELECT [item FOR item IN items IF item <> movie_id] AS given_movie_ids, movie_id, n_users
    FROM (SELECT items, unnest(items) AS movie_id, n_users FROM frequent WHERE len(items) > 1)
)
SELECT rules.*, rules.n_users / given.n_users AS confidence,
       confidence * (SELECT n_likers FROM likers) / alone.n_users AS lift
FROM rules JOIN frequent given ON given.items = given_movie_ids JOIN frequent alone ON alone.items = [movie_id]
