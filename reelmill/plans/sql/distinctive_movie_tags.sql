WITH weighted AS (
    SELECT *, n_taggers * ln((SELECT count(DISTINCT movie_id) FROM clean_tags) / count(*) OVER same_tag) AS weight
    FROM movie_taggers
    WINDOW same_tag AS (PARTITION BY tag_clean)
)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY round(weight, 6) DESC, tag_clean)::INTEGER AS rank_no,
       tag_clean, n_taggers, weight
FROM weighted
QUALIFY rank_no <= 5
