WITH votes AS (
    SELECT movie_id, count(*) AS n_votes, floor((200 * sum(rating) + count(*)) / (2 * count(*))) AS hundredths
    FROM merged_ratings
    GROUP BY movie_id
    HAVING count(*) >= 50
), later AS (
    SELECT genre, movie_id,
           row_number() OVER (PARTITION BY genre ORDER BY hundredths DESC, n_votes DESC, movie_id)::INTEGER
               AS rank_after
    FROM (SELECT movie_id, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM merged_movies)
    JOIN votes USING (movie_id)
    QUALIFY rank_after <= 3
)
SELECT genre, movie_id, rank_no AS rank_before, rank_after,
       CASE WHEN rank_no IS NULL THEN 'entered' WHEN rank_after IS NULL THEN 'left'
            WHEN rank_after < rank_no THEN 'up' WHEN rank_after > rank_no THEN 'down' ELSE 'same' END AS movement
FROM genre_podiums FULL JOIN later USING (genre, movie_id)
