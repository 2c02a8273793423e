SELECT file_name, line_no,
       CASE WHEN regexp_full_match(fields[1], '-?[0-9]+') THEN TRY_CAST(fields[1] AS BIGINT) END AS user_id,
       CASE WHEN regexp_full_match(fields[2], '-?[0-9]+') THEN TRY_CAST(fields[2] AS BIGINT) END AS movie_id,
       CASE WHEN regexp_full_match(fields[3], '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fields[3] AS DOUBLE) END AS rating,
       CASE WHEN regexp_full_match(fields[4], '-?[0-9]+') THEN TRY_CAST(fields[4] AS BIGINT) END AS epoch_s,
       CASE WHEN fields IS NULL THEN 'bad_quotes'
            WHEN len(fields) <> 4 THEN 'field_count'
            WHEN list_count(fields) > list_count([user_id, movie_id, rating, epoch_s]) THEN 'bad_value'
            ELSE 'ok' END AS status
FROM line_fields
WHERE feed = 'ratings'
