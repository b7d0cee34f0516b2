"""Cluster failure messages that describe the same error into families.

Uses leader clustering over TF-IDF vectors, so the number of families is determined by the data. Messages
are normalized to templates (the ``shape`` column). Each unigram and bigram has two leaders: the most
frequent and the shortest template containing it. A template is linked to those leaders of its terms that
meet the similarity threshold, and each connected component forms a family. This avoids an all-pairs
comparison of messages that share a word.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.functions.text import (
    NO_ERROR_TEXT,
    extract_error_text,
    normalize_error_text,
)
from panelworks.operators.graphs import connected_components
from panelworks.operators.joins import skew_aware_join
from panelworks.operators.latest import greatest_per_key
from panelworks.statuses import FAILED
from panelworks.workspace import materialize, save

MIN_SIMILARITY = 0.5

# Down-weight lines after the first, such as stack frames, because unrelated errors share them.
_DETAIL_WEIGHT = 0.25
# A token is two or more letters, or a single Han character, since that script has no spaces.
_WORD_PATTERN = r"\p{IsHan}|[\p{L}&&\P{IsHan}]{2,}"


def _tokenize(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _compute_tfidf_vectors(templates: DataFrame, template_count: int) -> DataFrame:
    """Compute the L2-normalized TF-IDF ``weight`` for each template and word."""
    headline = F.array_distinct(_tokenize(F.substring_index("shape", "\n", 1)))
    details = F.array_except(_tokenize("shape"), headline)
    sections = F.stack(
        F.lit(2), headline, F.lit(1.0), details, F.lit(_DETAIL_WEIGHT)
    ).alias("words", "emphasis")
    terms = templates.select("shape_id", sections).withColumn(
        "word", F.explode("words")
    )
    idf = terms.groupBy("word").agg(
        F.log1p(template_count / F.count("*")).alias("rarity")
    )
    tfidf = skew_aware_join(terms, idf, "word", "inner").selectExpr(
        "shape_id", "word", "emphasis * rarity AS weight"
    )
    return tfidf.withColumn(
        "weight",
        F.expr("weight / sqrt(sum(weight * weight) OVER (PARTITION BY shape_id))"),
    )


def _find_candidate_pairs(templates: DataFrame) -> DataFrame:
    """Pair each template with every ``leader`` of its unigrams and bigrams, excluding self-pairs."""
    bigrams = F.transform(
        "words", lambda word, i: F.concat_ws(" ", word, F.get("words", i + 1))
    )
    terms = templates.withColumn("words", _tokenize("shape")).select(
        "shape_id",
        "runs",
        F.size("words").alias("length"),
        F.explode(F.array_union("words", bigrams)).alias("term"),
    )
    most_common = F.max_by("shape_id", F.struct("runs", "shape_id"))
    shortest = F.min_by("shape_id", F.struct("length", "shape_id"))
    leaders = terms.groupBy("term").agg(F.array(most_common, shortest).alias("leaders"))
    pairs = skew_aware_join(terms, leaders, "term", "inner").select(
        "shape_id", F.explode("leaders").alias("leader")
    )
    return pairs.filter("leader != shape_id").distinct()


def _build_similarity_edges(
    candidates: DataFrame, vectors: DataFrame, min_similarity: float
) -> DataFrame:
    """Return an edge for each candidate pair with a cosine similarity of at least ``min_similarity``."""
    candidate_weights = skew_aware_join(candidates, vectors, "shape_id", "inner")
    leader_weights = vectors.toDF("leader", "word", "leader_weight")
    return (
        skew_aware_join(candidate_weights, leader_weights, ["leader", "word"], "inner")
        .groupBy(F.col("shape_id").alias("src"), F.col("leader").alias("dst"))
        .agg(F.sum(F.col("weight") * F.col("leader_weight")).alias("similarity"))
        .filter(F.col("similarity") >= min_similarity)
    )


def error_families(
    run_log: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return each distinct failure message with its ``runs`` count and its family's id, label and total runs.

    A family is labelled with the first line of its most frequent template. Messages with no error text,
    such as those left by a crash, form a single family.
    """
    template = normalize_error_text(extract_error_text(F.col("message")))
    message_counts = (
        run_log.filter(F.col("status") == FAILED)
        .groupBy("message")
        .agg(F.count("*").alias("runs"))
    )
    messages = materialize(
        message_counts.withColumn("shape", template).withColumn(
            "shape_id", F.coalesce(F.md5("shape"), F.lit("none"))
        )
    )
    templates = save(
        messages.groupBy("shape_id", "shape").agg(F.sum("runs").alias("runs"))
    )
    with save(_compute_tfidf_vectors(templates.frame, templates.rows)) as vectors:
        components = connected_components(
            _build_similarity_edges(
                _find_candidate_pairs(templates.frame), vectors.frame, min_similarity
            )
        )
    members = templates.frame.join(
        components.toDF("shape_id", "component"), "shape_id", "left"
    ).select(
        "shape_id",
        "runs",
        F.coalesce("component", "shape_id").alias("component"),
        F.coalesce(F.substring_index("shape", "\n", 1), F.lit(NO_ERROR_TEXT)).alias(
            "headline"
        ),
    )
    families = greatest_per_key(
        members, ["component"], ["runs"], family_runs=F.sum("runs")
    ).selectExpr(
        "component", "shape_id AS family_id", "headline AS family", "family_runs"
    )
    assignments = skew_aware_join(
        members.select("shape_id", "component"), families, "component", "inner"
    )
    labelled = skew_aware_join(messages, assignments, "shape_id", "inner")
    return labelled.select("message", "runs", "family_id", "family", "family_runs")
