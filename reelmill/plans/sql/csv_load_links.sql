SELECT file_name, line_no,
       CASE WHEN regexp_full_match(fields[1], '-?[0-9]+') THEN TRY_CAST(fields[1] AS BIGINT) END AS movie_id,
       CASE WHEN regexp_full_match(fields[2], '-?[0-9]+') THEN TRY_CAST(fields[2] AS BIGINT) END AS imdb_id,
       CASE WHEN regexp_full_match(fields[3], '-?[0-9]+') THEN TRY_CAST(fields[3] AS BIGINT) END AS tmdb_id,
       CASE WHEN fields IS NULL THEN 'bad_quotes'
            WHEN len(fields) <> 3 THEN 'field_count'
            WHEN list_count(fields) > list_count([movie_id, imdb_id, tmdb_id]) THEN 'bad_value'
            ELSE 'ok' END AS status
FROM line_fields
WHERE feed = 'links'
