SELECT CASE WHEN rating IS NULL THEN 'unknown'
            WHEN rating >= 4 AND NOT isnan(rating) THEN 'positive'
            ELSE 'other' END AS rating_category,
       count(*) AS n_ratings
FROM ratings
GROUP BY rating_category
