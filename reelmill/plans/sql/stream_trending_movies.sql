WITH votes AS (
    SELECT rating_date - ((isodow(rating_date) + 3) % 7 + days_back)::INTEGER AS window_start, movie_id,
           count(*) AS n_votes, avg(rating) AS mean_rating
    FROM (SELECT *, unnest([0, 7, 14, 21]) AS days_back FROM clean_ratings)
    GROUP BY window_start, movie_id
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY n_votes DESC, movie_id)::INTEGER AS rank_no,
       movie_id, n_votes, mean_rating
FROM votes
QUALIFY rank_no <= 5
