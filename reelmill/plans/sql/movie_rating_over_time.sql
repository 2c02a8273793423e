SELECT movie_id, month_start, count(*) AS n_votes, avg(rating) AS month_mean,
       (sum(count(*)) OVER so_far)::BIGINT AS total_votes,
       sum(sum(rating)) OVER so_far / sum(count(*)) OVER so_far AS running_mean
FROM (SELECT *, date_trunc('month', rating_date)::DATE AS month_start FROM clean_ratings)
GROUP BY movie_id, month_start
WINDOW so_far AS (PARTITION BY movie_id ORDER BY month_start)
