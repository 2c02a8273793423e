WITH dated AS (
    SELECT *, TRY_CAST(regexp_extract(title, '\(([0-9]{4})\) *$', 1) AS INTEGER) AS release_year,
           release_year // 10 * 10 AS decade
    FROM titled_movies
)
SELECT decade,
       row_number() OVER (PARTITION BY decade ORDER BY mean_rating DESC, n_votes DESC, movie_id)::INTEGER AS rank_no,
       movie_id, title, release_year, n_votes, mean_rating
FROM dated
WHERE release_year IS NOT NULL
QUALIFY rank_no <= 3
