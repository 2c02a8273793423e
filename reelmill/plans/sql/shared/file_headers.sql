SELECT feed, file_name,
       translate(CASE WHEN starts_with(line_text, chr(65279)) THEN substr(line_text, 2) ELSE line_text END,
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS found,
       CASE feed
           WHEN 'ratings' THEN 'user_id,movie_id,rating,epoch_s'
           WHEN 'tags' THEN 'user_id,movie_id,tag,epoch_s'
           WHEN 'movies' THEN 'movie_id,title,genres'
           WHEN 'links' THEN 'movie_id,imdb_id,tmdb_id'
       END AS expected
FROM csv_lines
WHERE line_no = 1
