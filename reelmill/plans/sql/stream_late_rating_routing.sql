WITH judged AS (
    SELECT delivery_no,
           CASE WHEN list_count([user_id, movie_id]) = 2 AND rating BETWEEN 0.5 AND 5 THEN epoch_s END AS valid_s
    FROM rating_updates
), cutoffs AS (
    SELECT delivery_no,
           max(max(valid_s)) OVER (ORDER BY delivery_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - 86400 AS cutoff_s
    FROM judged
    GROUP BY delivery_no
)
SELECT delivery_no, cutoff_s, count(valid_s) - count(*) FILTER (valid_s < cutoff_s) AS n_on_time,
       count(*) FILTER (valid_s < cutoff_s) AS n_late, count(*) - count(valid_s) AS n_invalid
FROM judged JOIN cutoffs USING (delivery_no)
GROUP BY delivery_no, cutoff_s
