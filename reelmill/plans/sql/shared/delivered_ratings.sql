SELECT *, CAST(year(DATE '1970-01-01' + CAST(floor(epoch_s / 86400) AS INTEGER)) AS INTEGER) AS rating_year
FROM (SELECT *, 0 AS delivery_no FROM ratings UNION ALL BY NAME SELECT * FROM rating_updates)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND epoch_s IS NOT NULL AND rating BETWEEN 0.5 AND 5
