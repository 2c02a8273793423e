"""Reporting queries for data quality, movies, tags and users."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.analytics import (
    movies,
    networks,
    quality,
    rankings,
    similarity,
    sketches,
    tags,
    users,
)
from reelmill.functions.ratings import RatingRule, standard_rule
from reelmill.plans import open_input_tables, open_output_lake
from reelmill.sources.schemas import LINKS, MOVIES, RATINGS


def rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw ratings: count, mean, spread and range.

    Runs before cleaning to expose an incorrect scale or a high null rate. Null and non-finite values are counted
    separately.
    """
    return quality.rating_profile(open_input_tables(spark, data_dir).raw(RATINGS))


def rating_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the positive and non-positive cleaned ratings.

    Positive means four stars or more, which other jobs call a like.
    """
    return quality.count_by_category(open_input_tables(spark, data_dir).clean_ratings())


def rating_category_custom_rule(
    spark: SparkSession, data_dir: str, rule: RatingRule = standard_rule
) -> DataFrame:
    """Count raw ratings by the label that a custom Python rule assigns.

    Use this for logic that built-in expressions do not support. ``rule`` takes one rating, which may be None or NaN.
    """
    return quality.count_by_category_rule(
        open_input_tables(spark, data_dir).raw(RATINGS), rule
    )


def key_conflict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose valid raw rows have conflicting values.

    Cleaning silently deduplicates these rows, so use this audit to report them upstream. Returns one row per table
    and key, with its row count and number of distinct versions.
    """
    tables = open_input_tables(spark, data_dir)
    return quality.find_key_conflicts(
        tables.raw(MOVIES), tables.raw(RATINGS), tables.raw(LINKS)
    )


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies that are rated, tagged or linked but missing from the cleaned catalogue.

    Queries that join in titles drop these movies. ``cause`` is 'dropped' if cleaning removed their rows and 'absent'
    if they are missing from the source.
    """
    tables = open_input_tables(spark, data_dir)
    return quality.find_orphan_movies(
        tables.raw(MOVIES),
        tables.clean_ratings(),
        tables.clean_tags(),
        tables.raw(LINKS),
    )


def movie_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per catalogue movie with its external ids, vote count, mean rating and tag count.

    Denormalised so that a movie page needs only one lookup. An unrated movie has 0 votes and a null mean.
    """
    tables = open_input_tables(spark, data_dir)
    return movies.build_movie_overview(
        tables.clean_movies(),
        tables.clean_ratings(),
        tables.clean_tags(),
        tables.clean_links(),
    )


def genre_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating volume, audience size and approval by genre and year.

    Shows which genres are growing or declining. A rating counts towards every genre of its movie, and
    ``previous_mean`` is null after a year without ratings.
    """
    tables = open_input_tables(spark, data_dir)
    return movies.genre_year_trends(tables.clean_ratings(), tables.clean_movies())


def movie_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's rating histogram, median and spread.

    Distinguishes consensus from polarised ratings with the same mean. Ratings are bucketed by rounding up to a whole
    star, and the median is exact.
    """
    return movies.compute_rating_distribution(
        open_input_tables(spark, data_dir).clean_ratings()
    )


def movie_rating_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's monthly and cumulative vote count and mean rating.

    Shows whether a movie's rating is stable over time. Months without votes are omitted.
    """
    return movies.compute_monthly_rating_trends(
        open_input_tables(spark, data_dir).clean_ratings()
    )


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a movie's vote count spiked.

    A burst has at least ten votes and more than the previous seven days combined, which may indicate coordinated
    voting. Each row includes the day's mean and the mean of all earlier votes to show the direction of the shift.
    """
    return movies.detect_rating_bursts(
        open_input_tables(spark, data_dir).clean_ratings()
    )


def rating_burst_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much rating bursts have shifted each movie's mean.

    Separates harmless bursts from those that changed a rank. Returns one row per movie in ``rating_bursts``, with
    its mean including and excluding burst days.
    """
    return movies.compute_burst_impact(
        open_input_tables(spark, data_dir).clean_ratings()
    )


def top_rated_merged_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated movies after merging the votes of movie ids that share an external id.

    Previews ``gold_top_rated`` as it would be if the groups in ``duplicate_movie_groups`` were merged.
    """
    tables = open_input_tables(spark, data_dir)
    return rankings.top_rated_merged(
        tables.clean_ratings(), networks.find_duplicate_movie_groups(tables.raw(LINKS))
    )


def top_movies_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three movies for each rating year.

    Intended for yearly charts: only that year's votes count towards the ranking and the 50-vote minimum.
    """
    tables = open_input_tables(spark, data_dir)
    return rankings.top_by_year(tables.clean_ratings(), tables.clean_movies())


def top_movies_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three movies for each release decade.

    The catalogue has no release year column, so the year is parsed from titles of the form 'Name (1997)'.
    """
    tables = open_input_tables(spark, data_dir)
    top_movies = rankings.with_titles(
        rankings.top_rated(tables.clean_ratings()), tables.clean_movies()
    )
    return rankings.top_by_decade(top_movies)


def top_movies_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three movies for each tag.

    Supports browsing by user-generated tags. ``n_taggers`` is the number of users who applied the tag to the movie.
    """
    tables = open_input_tables(spark, data_dir)
    return rankings.top_by_tag(tables.clean_ratings(), tables.clean_tags())


def weighted_movie_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated movies by Bayesian average, shrinking means based on few votes towards the global mean.

    A minimum vote count would exclude most of the catalogue, so each movie instead gets a prior of 50 votes at the
    global mean.
    """
    return rankings.rank_by_bayesian_average(
        open_input_tables(spark, data_dir).clean_ratings()
    )


def top_rated_unseen_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-ranked movies that each user has not rated.

    A fallback for when no model is available. Uses the same ordering as ``gold_top_rated``.
    """
    return rankings.top_rated_unseen(open_input_tables(spark, data_dir).clean_ratings())


def tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each tag's usage and most common spellings.

    Intended for tag suggestions and tag clouds. Returns one row per normalised tag, with its usage, user and movie
    counts and the first and last year it was used.
    """
    return tags.usage(open_input_tables(spark, data_dir).clean_tags())


def distinctive_movie_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's top five tags by TF-IDF.

    Common tags say little about a movie, so tags that appear on fewer movies get a higher weight.
    """
    return tags.distinctive_tags(open_input_tables(spark, data_dir).clean_tags())


def tags_with_rating_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each tag to the user's rating of the movie as of the tag's timestamp.

    Indicates tag sentiment without leaking future data. Tags that predate any rating are kept, with nulls.
    """
    tables = open_input_tables(spark, data_dir)
    return tags.with_rating_at_the_time(tables.clean_tags(), tables.clean_ratings())


def rating_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each time a user re-rated a movie.

    Shows how opinions change. Each row includes the previous rating and the seconds elapsed since it, and
    ``is_current`` flags the latest revision.
    """
    return users.find_rating_revisions(
        open_input_tables(spark, data_dir).clean_ratings()
    )


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's activity and compare their mean rating with that of all users.

    ``crowd_mean`` is the mean across all users for the movies this user rated, which distinguishes a harsh rater
    from one who watches poorly rated movies.
    """
    return users.build_user_profiles(open_input_tables(spark, data_dir).clean_ratings())


def user_favourite_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three genres by positive rating count.

    Intended for ordering a user's home page. Users with no positive ratings are omitted.
    """
    tables = open_input_tables(spark, data_dir)
    return users.favourite_genres(tables.clean_ratings(), tables.clean_movies())


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for user cohorts defined by first active month.

    Shows whether newer cohorts stay active longer than older ones. Both rating and tagging count as activity.
    """
    tables = open_input_tables(spark, data_dir)
    return users.compute_cohort_retention(tables.clean_ratings(), tables.clean_tags())


def also_liked_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently co-liked movies for each movie.

    Intended for 'fans also liked' recommendations. A fan is a user whose latest rating is positive. A pair needs at
    least two shared fans, and ``fan_share`` is the fraction of the first movie's fans who like both.
    """
    return similarity.find_co_liked_movies(
        open_input_tables(spark, data_dir).latest_ratings()
    )


def movie_rating_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten nearest neighbours by Pearson correlation of the latest ratings.

    Unlike ``also_liked_movies``, this does not favour popular movies. A pair needs at least ten shared raters and a
    positive correlation.
    """
    return similarity.find_correlated_movies(
        open_input_tables(spark, data_dir).latest_ratings()
    )


def liked_movie_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from the movies that each user likes.

    An itemset needs support from at least ten users and at least 0.1% of users. ``confidence`` is how often a rule
    holds, and ``lift`` is how much more often than expected by chance.
    """
    return similarity.mine_association_rules(
        open_input_tables(spark, data_dir).latest_ratings()
    )


def approx_lookalike_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that rated nearly the same set of movies.

    This is rare for real users but typical of vote-rigging bots. Both accounts must have at least 20 movies, with a
    Jaccard similarity of at least 0.8. There are no false positives, and the false negative rate is about 0.1%.
    """
    return similarity.find_lookalike_users(
        open_input_tables(spark, data_dir).clean_ratings()
    ).pairs()


def approx_account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group lookalike accounts into rings, so that each ring can be investigated as one case.

    Returns one row per account in ``approx_lookalike_users``, with its ring's smallest account id and size.
    """
    return similarity.find_account_rings(
        similarity.find_lookalike_users(
            open_input_tables(spark, data_dir).clean_ratings()
        )
    )


def approx_tag_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five approximate nearest neighbours for each movie by tag similarity.

    Works for movies with no ratings yet, but only considers those with five or more tags. The TF-IDF cosine
    similarities are exact, and an audit checks that their sum is at least 90% of the optimum.
    """
    return similarity.find_similar_movies_by_tags(
        open_input_tables(spark, data_dir).clean_tags()
    )


def duplicate_movie_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group movie ids that are connected by shared external ids.

    Such ids are probably duplicates of one movie, with its votes split between them. Returns one row per linked
    movie; each group is identified by its smallest movie id.
    """
    return networks.find_duplicate_movie_groups(
        open_input_tables(spark, data_dir).raw(LINKS)
    )


def movie_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the graph of users' transitions from one rated movie to the next.

    Finds the movies that viewing sequences lead to, which are not necessarily the highest rated. Scores sum to 1,
    and each is within 0.1% of its converged value.
    """
    return networks.compute_movie_pagerank(
        open_input_tables(spark, data_dir).clean_ratings()
    )


def approx_distinct_raters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each genre's distinct raters, per year and overall, from stored sketches.

    Yearly distinct counts are not additive, but their sketches can be merged, so querying a new period does not
    require rescanning the ratings.
    """
    tables = open_input_tables(spark, data_dir)
    path = open_output_lake(spark, output).gold_path("audience_sketches")
    yearly_sketches = sketches.build_audience_sketches(
        tables.clean_ratings(), tables.clean_movies()
    )
    yearly_sketches.write.mode("overwrite").parquet(path)
    return sketches.estimate_audience_sizes(
        spark.read.schema(yearly_sketches.schema).parquet(path)
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly percentiles of the vote count per movie and per user.

    Shows how many movies a minimum vote count would exclude.
    """
    return sketches.estimate_activity_quantiles(
        open_input_tables(spark, data_dir).clean_ratings()
    )


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's most frequent tags with their estimated counts.

    Includes every tag with at least 1% of a year's uses, without counting each tag in the long tail.
    """
    return sketches.find_frequent_tags(open_input_tables(spark, data_dir).clean_tags())
