SELECT movie_id, group_id, group_size FROM movie_groups
