SELECT DISTINCT user_id, movie_id, tag, epoch_s, lower(trim(tag, ' ')) AS tag_clean,
       make_timestamp(epoch_s * 1000000) AS tag_time, CAST(year(tag_time) AS INTEGER) AS tag_year
FROM valid_tags
