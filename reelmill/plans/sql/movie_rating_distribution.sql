SELECT movie_id, count(*) AS n_votes,
       count(*) FILTER (ceil(rating) = 1) AS n_star1, count(*) FILTER (ceil(rating) = 2) AS n_star2,
       count(*) FILTER (ceil(rating) = 3) AS n_star3, count(*) FILTER (ceil(rating) = 4) AS n_star4,
       count(*) FILTER (ceil(rating) = 5) AS n_star5,
       median(rating) AS median_rating, stddev_samp(rating) AS stddev_rating
FROM clean_ratings
GROUP BY movie_id
