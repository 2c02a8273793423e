SELECT 'silver_movies' AS output_name, count(*) AS n_rows, CAST(NULL AS INTEGER) AS n_years FROM clean_movies
UNION ALL SELECT 'silver_ratings', count(*), CAST(count(DISTINCT rating_year) AS INTEGER) FROM clean_ratings
UNION ALL SELECT 'silver_tags', count(*), CAST(count(DISTINCT tag_year) AS INTEGER) FROM clean_tags
UNION ALL SELECT 'silver_links', count(*), NULL FROM clean_links
UNION ALL SELECT 'gold_top_rated', count(*), NULL FROM ranked_movies
UNION ALL SELECT 'gold_top_rated_titled', count(*), NULL FROM titled_movies
UNION ALL SELECT 'gold_top_by_genre', count(*), NULL FROM genre_podiums
