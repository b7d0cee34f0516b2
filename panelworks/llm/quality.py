"""Quality filtering with adaptive limits per language and source.

A global threshold would apply English word lengths to German, or a newspaper's symbol ratio to a code
forum. Instead, each signal is summarized in a quantile sketch per language and source, and a document
is rejected if it is an outlier within its group.

A sketch counts documents in geometrically growing buckets (DDSketch; Masson, Rim and Lee, 2019).
Sketches merge by summing their counts, so the limits don't depend on how the corpus was partitioned,
and sketches from multiple crawls can be combined with ``unionByName``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelworks.llm.executors import with_text_columns
from panelworks.llm.frames import (
    broadcast_or_shuffle_join,
    pack_passthrough_columns,
    unpack_passthrough_columns,
)
from panelworks.llm.ragged import (
    WordSequences,
    run_start_mask,
    flat_bytes,
    segment_ids,
    split_words,
    segment_sums,
)
from panelworks.operators.joins import skew_aware_join
from panelworks.workspace import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

# Characters that are common in markup, tables and spam but rare in prose.
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_WINDOW_WORDS = 3
# Growth factor between consecutive buckets; keeps the relative error of a quantile within 1%.
_BUCKET_GROWTH = 1.02


@dataclass(frozen=True)
class QualityRule:
    """An adaptive limit on ``signal``, a non-negative SQL expression over the count columns.

    The limit lies beyond the ``tail`` quantile by ``stretch`` times that quantile's distance from
    the median, plus ``slack``. Unlike a plain percentile cutoff, it rejects nothing in a group without
    outliers. The slack matters when nearly all documents in a group have the same value.
    """

    name: str
    signal: str
    tail: float
    stretch: float
    slack: float
    two_sided: bool = False


RULES = (
    QualityRule(
        "word_length",
        "try_divide(word_chars, n_words)",
        tail=0.75,
        stretch=5,
        slack=1.0,
        two_sided=True,
    ),
    QualityRule(
        "symbols", "try_divide(n_symbols, n_words)", tail=0.75, stretch=5, slack=0.1
    ),
    QualityRule(
        "repeated_lines",
        "try_divide(n_dup_lines, n_lines)",
        tail=0.95,
        stretch=2,
        slack=0.25,
    ),
    QualityRule(
        "repeated_words",
        "try_divide(n_repeat_words, n_words)",
        tail=0.95,
        stretch=2,
        slack=0.25,
    ),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_group_docs: int = 100,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (default: all) plus ``COUNT_COLUMNS``, ``base_failed``, ``broken_rules`` and ``kept``.

    A document fails the base rules if it has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of its words are in repeated windows. The remaining documents determine the
    limits for their ``lang`` and ``source`` and are kept unless they violate one. Limits are inclusive.

    All counts are 0 for null or empty text. Long texts are not truncated. A null language or source
    forms its own group. Duplicate rows are each counted and get the same result regardless of id.
    Empty input gives empty output. Output columns replace input columns of the same name.
    """
    passthrough_columns = keep or docs.columns
    doc_counts = with_text_counts(
        docs.select(
            pack_passthrough_columns(passthrough_columns), "lang", "source", "text"
        )
    ).drop("text")
    base_failed = F.expr(
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    doc_metrics = doc_counts.withColumn("base_failed", base_failed)
    # The counts are used twice. If the text is passed through, recompute them to avoid materializing the corpus.
    if "text" not in passthrough_columns:
        doc_metrics = materialize(doc_metrics)
    sketches = materialize(sketch_signals(doc_metrics.filter("NOT base_failed"), rules))
    limits = compute_adaptive_limits(sketches, rules, min_group_docs)

    def flag_violation(rule: QualityRule) -> Column:
        bounds = F.col("limits")[rule.name]
        return F.when(
            ~F.expr(rule.signal).between(bounds["low"], bounds["high"]), rule.name
        )

    # Wrap the columns in a struct to make the join key null-safe.
    join_key = F.struct("lang", "source").alias("origin")
    evaluated = broadcast_or_shuffle_join(
        doc_metrics.select("*", join_key), limits.select(join_key, "limits"), "origin"
    )
    evaluated = evaluated.withColumn(
        "broken_rules", F.array_compact(F.array(*map(flag_violation, rules)))
    )
    evaluated = evaluated.withColumn(
        "kept", F.expr("NOT base_failed AND array_size(broken_rules) = 0")
    )
    return unpack_passthrough_columns(
        evaluated, *COUNT_COLUMNS, "base_failed", "broken_rules", "kept"
    )


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, computed from ``text``.

    In order, they count words, code points in words, symbols, non-blank lines that duplicate an
    earlier line, words in three-word windows that occur more than once, and non-blank lines.
    """
    return with_text_columns(
        docs,
        _compute_text_counts,
        ", ".join(f"{name} BIGINT" for name in COUNT_COLUMNS),
    )


def sketch_signals(
    doc_metrics: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build a sketch per ``lang``, ``source`` and ``rule``, counting the ``docs`` in the bucket around each ``value``."""
    signals = F.create_map(
        *(
            column
            for rule in rules
            for column in (F.lit(rule.name), F.expr(f"double({rule.signal})"))
        )
    )
    upper_edge = F.pow(_BUCKET_GROWTH, F.ceil(F.log(_BUCKET_GROWTH, "signal")))
    bucket_value = F.when(
        F.col("signal") > 0, upper_edge * 2 / (1 + _BUCKET_GROWTH)
    ).otherwise(0.0)
    signal_values = doc_metrics.select(
        "lang", "source", F.explode(signals).alias("rule", "signal")
    ).filter("signal IS NOT NULL")
    return signal_values.groupBy(
        "lang", "source", "rule", bucket_value.alias("value")
    ).agg(F.count("*").alias("docs"))


def compute_adaptive_limits(
    sketches: DataFrame, rules: Sequence[QualityRule] = RULES, min_group_docs: int = 100
) -> DataFrame:
    """Compute ``limits`` per ``lang`` and ``source``, as a map from rule name to ``low`` and ``high`` bounds.

    A group with fewer than ``min_group_docs`` documents falls back to the merged sketch for its language,
    or to the corpus-wide sketch if that also has too few documents.
    """
    scopes = F.explode(
        F.array(
            F.expr("struct(0 AS width, lang, source)"),
            F.expr("struct(1 AS width, lang, NULL AS source)"),
            F.expr("struct(2 AS width, NULL AS lang, NULL AS source)"),
        )
    )
    merged = (
        sketches.withColumn("scope", scopes)
        .groupBy("scope", "rule", "value")
        .agg(F.sum("docs").alias("docs"))
    )
    # Window partitions stay small: a sketch has at most a few thousand buckets, regardless of document count.
    sketch_window = Window.partitionBy("scope", "rule")
    ranked = merged.repartition("scope").withColumns(
        {
            "total": F.sum("docs").over(sketch_window),
            "rank": F.sum("docs").over(sketch_window.orderBy("value")),
        }
    )
    limits = F.create_map(
        *(column for rule in rules for column in (F.lit(rule.name), _rule_bounds(rule)))
    )
    limits_by_scope = ranked.groupBy("scope").agg(
        F.max("total").alias("total"), limits.alias("limits")
    )
    eligible_limits = limits_by_scope.filter(
        f"total >= {min_group_docs} OR scope.width = 2"
    )
    groups = sketches.select("lang", "source").distinct()
    candidates = skew_aware_join(
        groups.withColumn("scope", scopes), eligible_limits, "scope", "inner"
    )
    return candidates.groupBy("lang", "source").agg(
        F.min_by("limits", "scope.width").alias("limits")
    )


def _rule_bounds(rule: QualityRule) -> Column:
    def estimate_quantile(q: float) -> Column:
        return F.min(
            F.when(
                (F.col("rule") == rule.name) & (F.col("rank") >= q * F.col("total")),
                F.col("value"),
            )
        )

    def compute_bound(q: float) -> Column:
        return estimate_quantile(q) + rule.stretch * (
            estimate_quantile(q) - estimate_quantile(0.5)
        )

    lower_bound = (
        compute_bound(1 - rule.tail) - rule.slack if rule.two_sided else F.lit(0.0)
    )
    return F.struct(
        lower_bound.alias("low"), (compute_bound(rule.tail) + rule.slack).alias("high")
    )


def _compute_text_counts(texts: pa.StringArray) -> list[np.ndarray]:
    words = split_words(texts)
    vocab_bytes, vocab_offsets = flat_bytes(words.vocabulary)
    n_lines, n_dup_lines = _count_lines(texts)
    return [
        np.diff(words.offsets),
        segment_sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids], words.offsets
        ),
        segment_sums(
            segment_sums(_IS_SYMBOL[vocab_bytes], vocab_offsets)[words.ids],
            words.offsets,
        ),
        n_dup_lines,
        segment_sums(_in_repeated_window(words), words.offsets),
        n_lines,
    ]


def _count_lines(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    line_ids = encoded.indices.to_numpy()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy()[
            line_ids
        ]
        > 0
    )
    keys = np.sort((segment_ids(lines.offsets.to_numpy()) << 32 | line_ids)[has_word])
    doc_idx = keys >> 32
    return np.bincount(doc_idx, minlength=len(texts)), np.bincount(
        doc_idx[~run_start_mask(keys)], minlength=len(texts)
    )


def _in_repeated_window(words: WordSequences) -> np.ndarray:
    doc_idx = segment_ids(words.offsets).astype(np.int32)
    starts = np.flatnonzero(
        doc_idx[: 1 - _WINDOW_WORDS] == doc_idx[_WINDOW_WORDS - 1 :]
    )
    windows = np.column_stack(
        [
            doc_idx[starts],
            *(words.ids[starts + offset] for offset in range(_WINDOW_WORDS)),
        ]
    )
    window_type = pa.binary(windows.itemsize * windows.shape[1])
    encoded = pa.Array.from_buffers(
        window_type, len(starts), [None, pa.py_buffer(windows)]
    ).dictionary_encode()
    window_ids = encoded.indices.to_numpy()
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_repeated = np.zeros(len(doc_idx), bool)
    for offset in range(_WINDOW_WORDS):
        is_repeated[repeated_starts + offset] = True
    return is_repeated
