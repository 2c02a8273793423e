SELECT count(*) AS n_rows, count(*) - count(rating) AS n_null, count(rating) - count(finite) AS n_not_finite,
       count(finite) AS n_values, avg(finite) AS mean_rating, stddev_samp(finite) AS stddev_rating,
       min(finite) AS min_rating, max(finite) AS max_rating
FROM (SELECT rating, CASE WHEN isfinite(rating) THEN rating END AS finite FROM ratings)
