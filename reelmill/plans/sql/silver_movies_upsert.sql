SELECT m.movie_id, m.title, m.genres, m.delivery_no,
       CASE WHEN c.movie_id IS NULL THEN 'inserted'
            WHEN m.title <> c.title OR m.genres <> c.genres THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM merged_movies m LEFT JOIN clean_movies c ON c.movie_id = m.movie_id
