"""Detect each file's licence from its own notices, falling back to the nearest licence file at or above its folder.

Passages are matched to templates by the cosine similarity of sparse TF-IDF vectors, computed as a join on terms.
Inheritance is resolved by joining each folder's ancestors to the folders that contain a licence file. Only built-in
Spark functions are used.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from reelmill.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from reelmill.operators.joins import lookup_join
from reelmill.operators.ranking import first_per_key
from reelmill.sources.workspace import materialize, create_local_df

UNKNOWN_LICENSE = "NOASSERTION"

LICENSE_FILE_PATTERN = r"(?i)^(?:(?:un)?licen[cs]e|copying)(?:[-_](?:[\w-]|\.\d){1,60})?(?:\.(?:txt|md|rst|lesser))?$"
TERM_PATTERN = r"[a-z]+|[0-9]+(?:\.[0-9]+)?"
LINE_BREAK_PATTERN = r"\r\n?"
PARAGRAPH_BREAK_PATTERN = r"\n[^a-z0-9\n]*+\n"
COMMENT_BLOCK_PATTERN = r"(?md)(?:^[ \t]*+(?:[#*;%!]|//|/\*|--).*+\n?)++"
ROUNDING_MARGIN = 1e-6


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0)


def _extract_terms(words: Column) -> Column:
    """Return the unigrams and bigrams of ``words``."""
    bigrams = F.transform(
        F.slice(words, 2, F.size(words)),
        lambda word, i: F.concat(F.get(words, i), F.lit(" "), word),
    )
    return F.concat(words, bigrams)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is referenced multiple times."""
    return F.transform(F.array(value), func)[0]


def _extract_notices(lines: Column, vocabulary: list[str]) -> Column:
    """Merge consecutive ``lines`` that each have at least half their words in ``vocabulary`` into one line per run.

    This isolates line-wrapped notices not delimited by blank lines or comment markers, and joins their paragraphs.
    """

    def update_score(acc: Column, word: Column) -> Column:
        return acc + F.when(word.isin(vocabulary), 1).otherwise(-1)

    def mask_unrelated_line(line: Column) -> Column:
        return F.when(
            F.aggregate(_words(line), F.lit(0), update_score) >= 0, line
        ).otherwise("\n")

    return F.array_join(F.transform(lines, mask_unrelated_line), " ")


def _extract_passages(
    text: Column,
    is_license_file: Column,
    vocabulary: list[str],
    may_match: Callable[[Column], Column],
) -> Column:
    """Extract the distinct passages of lowercase ``text`` that satisfy ``may_match``.

    Passages are lines, paragraphs, comment blocks, individual notices, all notices combined and, for licence files,
    the full text. A notice can appear anywhere, so the whole text is scanned.
    """
    normalised = F.regexp_replace(text, LINE_BREAK_PATTERN, "\n")
    lines = F.split(normalised, "\n")
    passages = F.concat(
        lines,
        F.split(normalised, PARAGRAPH_BREAK_PATTERN),
        F.regexp_extract_all(normalised, F.lit(COMMENT_BLOCK_PATTERN), 0),
        _evaluate_once(
            _extract_notices(lines, vocabulary),
            lambda notices: F.array_append(F.split(notices, "\n"), notices),
        ),
        F.when(is_license_file, F.array(normalised)).otherwise(F.array()),
    )
    return F.filter(F.array_distinct(passages), may_match)


def _compute_term_frequencies(passages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return (keys, term, tf) rows for the unigrams and bigrams of ``passage``, with log-scaled term frequencies."""
    terms = passages.select(
        *keys,
        F.explode(_evaluate_once(_words(F.col("passage")), _extract_terms)).alias(
            "term"
        )
    )
    return terms.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _l2_normalise(weight: Column, keys: Sequence[str]) -> Column:
    return weight / F.sqrt(F.sum(weight * weight).over(Window.partitionBy(*keys)))


def _build_inverted_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Index ``templates`` as (term, idf, postings) rows. Terms used by fewer licences get a higher IDF."""
    rows = [
        (template_no, name, text.lower())
        for template_no, (name, text) in enumerate(templates)
    ]
    templates_df = create_local_df(
        spark, rows, "template_no int, license string, passage string"
    )
    terms = _compute_term_frequencies(
        templates_df.coalesce(1), ["template_no", "license"]
    )
    doc_frequency = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    weighted = terms.withColumn("idf", 1 + F.log(len(dict(templates)) / doc_frequency))
    weighted = weighted.withColumn(
        "template_weight", _l2_normalise(F.col("tf") * F.col("idf"), ["template_no"])
    )
    postings = F.collect_list(F.struct("template_no", "license", "template_weight"))
    return weighted.groupBy("term", "idf").agg(postings.alias("postings"))


def _select_prefilter_keywords(index: Sequence[Row], threshold: float) -> list[str]:
    """Select keywords such that a passage needs at least one to reach ``threshold`` similarity with any template.

    A passage with no keywords shares only a template's remaining terms, so by Cauchy-Schwarz its cosine similarity
    is at most the norm of that residual vector. Words are dropped greedily as long as every residual norm stays
    below the threshold. Short words are tried first because they tend to be common.
    """
    entries_by_word = defaultdict(list)
    for entry in index:
        for word in set(entry.term.split()):
            entries_by_word[word].append(entry)
    posting_counts = {entry.term: len(entry.postings) for entry in index}
    keywords = set(entries_by_word)
    residual_norms = {}
    for word in sorted(
        entries_by_word, key=lambda word: (len(word), -posting_counts[word], word)
    ):
        candidate_norms = dict(residual_norms)
        for entry in entries_by_word[word]:
            if keywords.intersection(entry.term.split()) == {word}:
                for template_no, _, weight in entry.postings:
                    candidate_norms[template_no] = math.hypot(
                        candidate_norms.get(template_no, 0), weight
                    )
        if max(candidate_norms.values()) < threshold:
            keywords = keywords - {word}
            residual_norms = candidate_norms
    return sorted(keywords)


def _cosine_upper_bound(terms: Column, index: Sequence[Row]) -> Column:
    """Compute an upper bound on cosine similarity to any template, using each term's maximum template weight."""
    by_term = {
        entry.term: [
            entry.idf,
            max(posting.template_weight for posting in entry.postings),
        ]
        for entry in index
    }
    weights = F.from_json(F.lit(json.dumps(by_term)), "map<string, array<double>>")

    def compute_bound(known_terms: Column) -> Column:
        def compute_weights(term: Column) -> Column:
            tf = 1 + F.log(
                F.size(known_terms) - F.size(F.array_remove(known_terms, term))
            )
            return _evaluate_once(
                weights[term],
                lambda pair: F.struct(
                    (tf * pair[0]).alias("own"), pair[1].alias("highest")
                ),
            )

        def compute_cosine(term_weights: Column) -> Column:
            n_unknown = (F.size(F.array_distinct(terms)) - F.size(term_weights)).cast(
                "double"
            )
            dot_product = F.aggregate(
                term_weights,
                F.lit(0.0),
                lambda acc, term: acc + term.own * term.highest,
            )
            squared_norm = F.aggregate(
                term_weights, n_unknown, lambda acc, term: acc + term.own * term.own
            )
            return F.try_divide(dot_product, F.sqrt(squared_norm))

        return _evaluate_once(
            F.transform(F.array_distinct(known_terms), compute_weights), compute_cosine
        )

    return _evaluate_once(
        F.filter(terms, lambda term: term.isin(list(by_term))), compute_bound
    )


def _candidates(
    text: Column, is_license_file: Column, index: Sequence[Row], min_similarity: float
) -> Column:
    """Extract candidate passages from ``text``, pruning those that cannot reach ``min_similarity`` for any template."""
    threshold = min_similarity - ROUNDING_MARGIN
    vocabulary = [entry.term for entry in index if " " not in entry.term]
    keywords = _select_prefilter_keywords(index, threshold)

    def has_keyword(words: Column) -> Column:
        return F.exists(words, lambda word: word.isin(keywords))

    def may_match(words: Column) -> Column:
        return has_keyword(words) & (
            _evaluate_once(
                _extract_terms(words), lambda terms: _cosine_upper_bound(terms, index)
            )
            >= threshold
        )

    passages = _extract_passages(
        text,
        is_license_file,
        vocabulary,
        lambda passage: _evaluate_once(_words(passage), may_match),
    )
    return F.when(has_keyword(_words(text)), passages).otherwise(F.array())


def _find_best_matches(
    files: DataFrame, index: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best (file_no, license, similarity) match for each file with a passage reaching ``min_similarity``.

    Out-of-vocabulary terms get the minimum IDF, so a copyright holder's name barely lowers the similarity.
    Single-word matches are rejected unless the word is the whole template: "mit" is also German for "with".
    """
    passage_keys = ["file_no", "passage_no"]
    passages = files.select(
        "file_no", F.posexplode("passages").alias("passage_no", "passage")
    )
    terms = _compute_term_frequencies(
        passages.repartition("file_no"), passage_keys
    ).join(F.broadcast(index), "term", "left")
    terms = terms.withColumn(
        "weight",
        _l2_normalise(F.col("tf") * F.coalesce("idf", F.lit(1.0)), passage_keys),
    )
    matches = (
        terms.select(*passage_keys, "weight", F.inline("postings"))
        .groupBy(*passage_keys, "template_no", "license")
        .agg(
            F.round(F.sum(F.col("weight") * F.col("template_weight")), 9).alias(
                "similarity"
            ),
            (
                (F.count("*") == 1) & (F.max("template_weight") < 1 - ROUNDING_MARGIN)
            ).alias("is_stray_word"),
        )
        .filter((F.col("similarity") >= min_similarity) & ~F.col("is_stray_word"))
    )
    return first_per_key(matches, ["file_no"], _match_sort_order()).select(
        "file_no", "license", "similarity"
    )


def _match_sort_order() -> list[Column]:
    return [
        F.asc_nulls_last(F.col("license") == ALL_RIGHTS_RESERVED),
        F.desc("similarity"),
        F.asc("license"),
    ]


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return (folder, inherited) rows from the nearest licence file at or above each folder that has one."""
    license_info = F.struct(
        F.coalesce("license", F.lit(UNKNOWN_LICENSE)).alias("license"),
        "similarity",
        "path",
    )
    folder_licenses = first_per_key(
        files.filter("is_license_file"), ["folder"], [*_match_sort_order(), "path"]
    )
    folder_licenses = folder_licenses.select(
        F.col("folder").alias("ancestor"), license_info.alias("inherited")
    )
    ancestors = F.transform(
        F.sequence(F.lit(0), F.size("folder")),
        lambda depth: F.slice("folder", 1, depth),
    )
    folders = (
        files.select("folder")
        .dropna()
        .distinct()
        .withColumn("ancestor", F.explode(ancestors))
    )
    ancestor_licenses = lookup_join(
        materialize(folders), materialize(folder_licenses), "ancestor"
    )
    return first_per_key(
        ancestor_licenses, ["folder"], [F.desc(F.size("ancestor"))]
    ).drop("ancestor")


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Return (doc_id, path, license, origin, similarity, stated_in) for each row of ``files`` (doc_id, path, text).

    ``origin`` is "header" or "license_file" if the file declares its own licence, and "inherited" if it comes from
    the nearest licence file in the same or an ancestor folder. ``stated_in`` is the path of the declaring file.
    A licence file that matches no template yields NOASSERTION and still overrides those in ancestor folders. If no
    licence is found, the last four columns are null.

    The most similar match is selected, with ties broken by licence name. A null text declares no licence, a null
    path inherits none, and duplicate rows get identical results. ``templates`` holds (licence name, text) pairs.
    """
    index = _build_inverted_index(files.sparkSession, templates)
    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    normalised = files.select(
        "doc_id", "path", path_parts.alias("parts"), F.lower("text").alias("text")
    )
    is_license_file = F.coalesce(
        F.try_element_at("parts", F.lit(-1)).rlike(LICENSE_FILE_PATTERN), F.lit(False)
    )
    scanned = materialize(
        normalised.select(
            F.monotonically_increasing_id().alias("file_no"),
            "doc_id",
            "path",
            F.slice("parts", 1, F.greatest(F.size("parts") - 1, F.lit(0))).alias(
                "folder"
            ),
            is_license_file.alias("is_license_file"),
            _candidates(
                F.col("text"), is_license_file, index.collect(), min_similarity
            ).alias("passages"),
        )
    )
    matches = _find_best_matches(scanned, index, min_similarity)
    matched = materialize(scanned.drop("passages").join(matches, "file_no", "left"))

    has_own_license = F.col("license").isNotNull()
    license_info = F.when(
        has_own_license, F.struct("license", "similarity", "path")
    ).otherwise(F.col("inherited"))
    origin = F.when(
        has_own_license,
        F.when(F.col("is_license_file"), "license_file").otherwise("header"),
    )
    return lookup_join(
        matched,
        _resolve_inherited_licenses(matched),
        "folder",
        "left",
        spread_by=["file_no"],
    ).select(
        "doc_id",
        "path",
        license_info["license"].alias("license"),
        origin.when(F.col("inherited").isNotNull(), "inherited").alias("origin"),
        license_info["similarity"].alias("similarity"),
        license_info["path"].alias("stated_in"),
    )
