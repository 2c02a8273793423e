SELECT tag_clean, count(*) AS n_uses, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       first(tag ORDER BY n_spelt DESC, tag) AS top_spelling, min(tag_year) AS first_year, max(tag_year) AS last_year
FROM (SELECT *, count(*) OVER (PARTITION BY tag) AS n_spelt FROM clean_tags)
GROUP BY tag_clean
