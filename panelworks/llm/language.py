"""Compression-based language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a byte-level context tree. A text is assigned to the language whose static tree encodes
it in the fewest bits. Escape probabilities use method C (Moffat, 1990) with full exclusion.

A byte string is packed into one integer, prefixed with a sentinel 1 bit. Shifting out the last byte
gives its context, and masking off the first gives its parent in the tree.

Small models are sent to every task. Large models are stored as tables and give the same code lengths:
tasks receive the costs of the frequent n-grams, and the rest are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.llm.context_tables import (
    ALPHABET_SIZE,
    compute_cost_terms,
    compute_ngram_costs,
    explode_suffixes,
)
from panelworks.llm.executors import map_batches, with_text_columns
from panelworks.llm.frames import (
    broadcast_or_shuffle_join,
    pack_passthrough_columns,
    unpack_passthrough_columns,
)
from panelworks.llm.ragged import (
    flat_bytes,
    list_array,
    sizes_to_offsets,
    segment_sums,
    iter_text_chunks,
)
from panelworks.operators.joins import skew_aware_join
from panelworks.workspace import save

UNDETERMINED = "und"

_MAX_ORDER = 6


class ContextTree:
    """Next-byte counts for each context in one language. The input must include all suffixes of every n-gram."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        sort_idx = np.argsort(ngrams)
        self.ngrams = ngrams[sort_idx]
        self.counts = counts[sort_idx]
        self._contexts, starts, self._distinct = np.unique(
            self.ngrams >> 8, return_index=True, return_counts=True
        )
        self._totals = np.add.reduceat(self.counts, starts)
        # Sum the parent's counts for the bytes seen in each context; these are excluded after an escape.
        has_parent, parent_idx = _search_sorted(
            self.ngrams, _ngram_suffixes(self.ngrams, _ngram_lengths(self.ngrams) - 1)
        )
        self._ruled_out = np.add.reduceat(self.counts[parent_idx] * has_parent, starts)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        lengths = _ngram_lengths(ngrams)
        probability = np.ones(len(ngrams))
        pending = np.ones(len(ngrams), bool)
        excluded_count, excluded_bytes = np.zeros((2, len(ngrams)), np.int64)
        for length in range(lengths.max(initial=0), 0, -1):
            active_idx = np.flatnonzero(pending & (lengths >= length))
            context_found, context_idx = _search_sorted(
                self._contexts, _ngram_suffixes(ngrams[active_idx], length) >> 8
            )
            active_idx = active_idx[context_found]
            context_idx = context_idx[context_found]
            ngram_found, ngram_idx = _search_sorted(
                self.ngrams, _ngram_suffixes(ngrams[active_idx], length)
            )
            escape_counts = self._distinct[context_idx]
            denominator = (
                self._totals[context_idx] - excluded_count[active_idx] + escape_counts
            )
            probability[active_idx] *= (
                np.where(ngram_found, self.counts[ngram_idx], escape_counts)
                / denominator
            )
            pending[active_idx] = ~ngram_found
            excluded_count[active_idx], excluded_bytes[active_idx] = (
                self._ruled_out[context_idx],
                escape_counts,
            )
        probability[pending] /= ALPHABET_SIZE - excluded_bytes[pending]
        return -np.log2(probability)


@dataclass(frozen=True)
class LanguageModel:
    """In-memory model with one tree per language, sorted by name, and contexts of up to ``order`` bytes."""

    order: int
    trees: dict[str, ContextTree]

    @property
    def languages(self) -> list[str]:
        return list(self.trees)

    def code_lengths(self, texts: pa.StringArray) -> np.ndarray:
        """Return the total code length in bits of each text (row) in each language (column)."""
        distinct_ngrams, inverse_idx, offsets = _extract_distinct_ngrams(
            texts, self.order
        )
        return np.column_stack(
            [
                segment_sums(tree.code_lengths(distinct_ngrams)[inverse_idx], offsets)
                for tree in self.trees.values()
            ]
        )

    def predict(self, texts: pa.StringArray) -> list[pa.Array]:
        bits = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
        is_undetermined = ~_has_letter(texts) | (not self.trees)
        min_bits = bits.min(axis=1)
        posterior = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        return [
            pa.array([*self.trees, UNDETERMINED]).take(
                np.where(is_undetermined, len(self.trees), bits.argmin(axis=1))
            ),
            pa.array(np.where(is_undetermined, 0.0, posterior)),
            pa.array(
                min_bits / np.maximum(pc.binary_length(texts).to_numpy(), 1),
                mask=is_undetermined,
            ),
        ]

    def identify(self, docs: DataFrame) -> DataFrame:
        return with_text_columns(
            docs, self.predict, "lang_pred STRING, score DOUBLE, bits_per_byte DOUBLE"
        )


@dataclass(frozen=True)
class NgramCostTable:
    """Lookup table of costs in ``bits``, with a row per language and a column per entry of the sorted ``ngrams``."""

    order: int
    ngrams: np.ndarray
    bits: np.ndarray

    def price(self, texts: pa.StringArray) -> list[pa.Array | np.ndarray]:
        """Return each text's has-letter flag, per-language cost of matched n-grams, and unmatched n-grams."""
        distinct_ngrams, inverse_idx, offsets = _extract_distinct_ngrams(
            texts, self.order
        )
        matched, table_idx = _search_sorted(self.ngrams, distinct_ngrams)
        bits = np.column_stack(
            [
                segment_sums((costs[table_idx] * matched)[inverse_idx], offsets)
                for costs in self.bits
            ]
        )
        unmatched = ~matched[inverse_idx]
        return [
            _has_letter(texts),
            list_array(bits.ravel(), np.arange(len(texts) + 1) * len(self.bits)),
            list_array(
                distinct_ngrams[inverse_idx[unmatched]],
                sizes_to_offsets(segment_sums(unmatched, offsets)),
            ),
        ]


@dataclass(frozen=True)
class StoredLanguageModel:
    """Model backed by a ``compute_cost_terms`` table, with the costs of the ``common`` n-grams held in memory."""

    languages: list[str]
    terms: DataFrame
    common: NgramCostTable

    def identify(self, docs: DataFrame) -> DataFrame:
        digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")
        texts = docs.select(digest, F.octet_length("text").alias("bytes"), "text")
        text_costs = with_text_columns(
            texts,
            self.common.price,
            "known BOOLEAN, bits ARRAY<DOUBLE>, rare ARRAY<BIGINT>",
        )
        with save(text_costs.drop("text").dropDuplicates(["digest"])) as deduplicated:
            predictions = self._verdicts(self._with_rare_bits(deduplicated.frame))
            joined = broadcast_or_shuffle_join(
                docs.select(pack_passthrough_columns(docs.columns), digest),
                predictions,
                "digest",
            )
        return unpack_passthrough_columns(joined, "lang_pred", "score", "bits_per_byte")

    def _with_rare_bits(self, texts: DataFrame) -> DataFrame:
        rare_ngrams = texts.select("digest", F.explode("rare").alias("ngram"))
        costs = compute_ngram_costs(
            rare_ngrams.select("ngram").distinct(), self.terms, self.common.order
        )
        rare_costs = (
            skew_aware_join(rare_ngrams, costs, "ngram", "inner")
            .groupBy("digest", "lang")
            .agg(F.sum("bits").alias("bits"))
        )
        rare_costs = rare_costs.groupBy("digest").agg(
            F.sort_array(F.collect_list(F.struct("lang", "bits")))["bits"].alias("owed")
        )
        total_bits = F.zip_with(
            "bits", "owed", lambda common_bits, rare_bits: common_bits + rare_bits
        )
        return texts.join(rare_costs, "digest", "left").withColumn(
            "bits", F.coalesce(total_bits, "bits")
        )

    def _verdicts(self, texts: DataFrame) -> DataFrame:
        has_letter = F.col("known")
        min_bits = F.col("fewest")
        best_language = F.lit(self.languages)[
            F.array_position("bits", min_bits).cast("int") - 1
        ]
        normalizer = F.aggregate(
            "bits", F.lit(0.0), lambda acc, bits: acc + F.pow(2.0, min_bits - bits)
        )
        return texts.withColumn("fewest", F.array_min("bits")).select(
            "digest",
            F.when(has_letter, best_language)
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            F.when(has_letter, 1 / normalizer).otherwise(0.0).alias("score"),
            F.when(has_letter, min_bits / F.col("bytes")).alias("bits_per_byte"),
        )


def fit_languages(
    labelled_docs: DataFrame, order: int = 3, max_ngrams: int = 2_000_000
) -> LanguageModel | StoredLanguageModel:
    """Fit a model by counting the byte n-grams of ``text`` per ``lang``, ignoring rows where either is null.

    Each task receives at most ``max_ngrams`` counts or costs, but at least one per language. Larger models
    are stored in the shared folder. No counts are pruned, so the limit does not affect predictions.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"the order must lie between 0 and {_MAX_ORDER}")
    examples = labelled_docs.selectExpr("string(lang) AS lang", "text AS text").dropna()
    longest_ngram_counts = map_batches(
        examples, partial(_count_ngrams, order), "lang STRING, ngram BIGINT, n BIGINT"
    )
    counts = (
        explode_suffixes(longest_ngram_counts, order)
        .groupBy("lang", F.col("suffix").alias("ngram"))
        .agg(F.sum("n").alias("n"))
    )
    with save(counts) as saved:
        if saved.rows > max_ngrams:
            return _build_stored_model(saved.frame, order, max_ngrams)
        table = saved.frame.toArrow()
    trees = {}
    for language in sorted(table["lang"].unique().to_pylist()):
        language_counts = table.filter(pc.field("lang") == language)
        trees[language] = ContextTree(
            language_counts["ngram"].to_numpy(), language_counts["n"].to_numpy()
        )
    return LanguageModel(order, trees)


def identify_languages(
    docs: DataFrame, model: LanguageModel | StoredLanguageModel
) -> DataFrame:
    """Add ``lang_pred``, its posterior ``score`` under a uniform prior, and its code length in ``bits_per_byte``.

    Only ``text`` is read, without truncation, and only a stored model requires a shuffle. The result is
    ``und`` with score 0 if the text is null or has no letters, or if the model has no languages. Ties go to
    the first language by name. Every row gets a prediction, including duplicates and null ids, and empty
    input gives empty output. Other columns pass through unless an output column has the same name.
    """
    return model.identify(docs)


def _build_stored_model(
    counts: DataFrame, order: int, max_entries: int
) -> StoredLanguageModel:
    languages = sorted(row.lang for row in counts.select("lang").distinct().collect())
    terms = compute_cost_terms(counts)
    by_frequency = (
        counts.groupBy("ngram").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "ngram")
    )
    common_ngrams = (
        by_frequency.limit(max(1, max_entries // len(languages)))
        .select("ngram")
        .repartition("ngram")
    )
    costs = (
        compute_ngram_costs(common_ngrams, terms, order)
        .selectExpr("lang", "ngram", "double(bits) AS bits")
        .toArrow()
    )
    costs = costs.sort_by([("lang", "ascending"), ("ngram", "ascending")])
    ngrams, bits = (
        costs[name].to_numpy().reshape(len(languages), -1) for name in ("ngram", "bits")
    )
    return StoredLanguageModel(languages, terms, NgramCostTable(order, ngrams[0], bits))


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            chunks = iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            chunk_counts = pa.concat_arrays(
                [pc.value_counts(_extract_ngrams(chunk, order)[0]) for chunk in chunks]
            )
            grouped = pa.Table.from_struct_array(chunk_counts).group_by(
                "values", use_threads=False
            )
            for count_batch in grouped.aggregate([("counts", "sum")]).to_batches():
                languages = pa.repeat(language, count_batch.num_rows)
                yield pa.record_batch(
                    {
                        "lang": languages,
                        "ngram": count_batch["values"],
                        "n": count_batch["counts_sum"],
                    }
                )


def _extract_ngrams(texts: pa.StringArray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per byte, with up to ``order`` preceding bytes from the same text, and the text offsets."""
    data, offsets = flat_bytes(texts)
    padded = np.concatenate([np.zeros(7, np.uint8), data, np.zeros(1, np.uint8)])
    byte_windows = np.ndarray(len(data), ">i8", padded, strides=1)
    ngrams = _ngram_suffixes(byte_windows, order + 1)
    for length in range(1, order + 1):
        prefix_idx = offsets[:-1][np.diff(offsets) >= length] + length - 1
        ngrams[prefix_idx] = _ngram_suffixes(ngrams[prefix_idx], length)
    return ngrams, offsets


def _extract_distinct_ngrams(
    texts: pa.StringArray, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams from ``_extract_ngrams``, each byte's index into them, and the text offsets."""
    ngrams, offsets = _extract_ngrams(texts, order)
    encoded = pa.array(ngrams).dictionary_encode()
    return (
        encoded.dictionary.to_numpy(),
        encoded.indices.to_numpy().astype(np.intp),
        offsets,
    )


def _has_letter(texts: pa.StringArray) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _ngram_suffixes(ngrams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    sentinel_bit = 1 << 8 * length
    return ngrams & (sentinel_bit - 1) | sentinel_bit


def _ngram_lengths(ngrams: np.ndarray) -> np.ndarray:
    return np.searchsorted(1 << 8 * np.arange(1, _MAX_ORDER + 2), ngrams, "right")


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    idx = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return sorted_values[idx] == keys, idx
