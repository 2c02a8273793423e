SELECT file_name, line_no,
       CASE WHEN regexp_full_match(fields[1], '-?[0-9]+') THEN TRY_CAST(fields[1] AS BIGINT) END AS movie_id,
       fields[2] AS title, fields[3] AS genres,
       CASE WHEN fields IS NULL THEN 'bad_quotes'
            WHEN len(fields) <> 3 THEN 'field_count'
            WHEN fields[1] IS NOT NULL AND movie_id IS NULL THEN 'bad_value'
            ELSE 'ok' END AS status
FROM line_fields
WHERE feed = 'movies'
