WITH judged AS (
    SELECT delivery_no,
           CASE WHEN list_count([user_id, movie_id, epoch_s]) = 3 AND rating BETWEEN 0.5 AND 5 THEN rating END AS stars
    FROM rating_updates
), shares AS (
    SELECT delivery_no, (count(*) FILTER (ceil(stars) = star) + 0.5) / (count(stars) + 2.5) AS found,
           (SELECT (count(*) FILTER (ceil(rating) = star) + 0.5) / (count(*) + 2.5) FROM valid_ratings) AS usual
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS star FROM judged)
    GROUP BY delivery_no, star
), drifts AS (
    SELECT delivery_no, sum((found - usual) * ln(found / usual)) AS drift FROM shares GROUP BY delivery_no
)
SELECT delivery_no, count(*) AS n_rows, count(stars) AS n_valid, avg(stars) AS mean_rating,
       avg((stars >= 4)::INTEGER) AS positive_share, drift
FROM judged JOIN drifts USING (delivery_no)
GROUP BY delivery_no, drift
