WITH stored AS (
    SELECT rating_year, rating, false AS is_after FROM clean_ratings
    UNION ALL SELECT rating_year, rating, true FROM clean_ratings WHERE rating_year <> 2018
    UNION ALL SELECT rating_year, rating, true FROM merged_ratings WHERE rating_year = 2018
)
SELECT rating_year, count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
       coalesce(sum(rating) FILTER (NOT is_after), 0) AS sum_before,
       coalesce(sum(rating) FILTER (is_after), 0) AS sum_after
FROM stored
GROUP BY rating_year
