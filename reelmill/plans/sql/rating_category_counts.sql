SELECT CASE WHEN rating >= 4 THEN 'positive' ELSE 'other' END AS rating_category, count(*) AS n_ratings
FROM clean_ratings
GROUP BY rating_category
