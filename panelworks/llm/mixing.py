"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only DataFrame operations.

A source with a sampling rate of 1.4 contributes one guaranteed copy of each document, plus a sample for
the remaining 0.4. Each document has its own inclusion probability. Documents are ranked by the odds of
a uniform random number divided by the odds of that probability, and a fixed-size sample is selected.

Sample sizes are fixed per stratum (source and length band), so that a few very long documents cannot
push a source far from its target word count.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.llm.frames import (
    broadcast_or_shuffle_join,
    pack_passthrough_columns,
    unpack_passthrough_columns,
    get_slice_count,
    with_exclusive_prefix_sum,
)
from panelworks.operators.joins import skew_aware_join
from panelworks.operators.ordered import with_running_aggregates, total
from panelworks.workspace import materialize, save

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size`` in words.
Weighting = Callable[[DataFrame], DataFrame]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BANDS_PER_DOUBLING = 4
# Word count at which the default, length-based preference is 0.5.
_REFERENCE_WORD_COUNT = 200
_RANDOM_BITS = 52
_STRATUM_KEYS = ["origin", "band"]


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default_weight`` for unlisted and null sources."""
    weight_map = F.map_from_arrays(
        F.lit(list(weights)).cast("array<string>"),
        F.lit([*map(float, weights.values())]),
    )
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(weight_map[F.col("source")], F.lit(default_weight))
    )


def cyclic_weights(*weights: float) -> Weighting:
    """Assign ``weights`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        keyed = sources.selectExpr("*", "0 AS corpus", "source IS NULL AS unnamed")
        ranked = with_running_aggregates(
            keyed, ["corpus"], ["unnamed", "source"], before={"place": total(F.lit(1))}
        )
        weight = F.lit([*map(float, weights)])[
            (F.col("place") % len(weights)).cast("int")
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    volume: float = 1.0,
    max_copies: int = 2,
    preference: Column | None = None,
    seed: int = 0,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (default: all) plus ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    A budget of ``volume`` times the corpus word count is split across sources by weight. Each source is
    capped at ``max_copies`` times its own word count, and the excess is redistributed to the others.
    Within a source, a higher ``preference`` (0 to 1, null treated as 0.5) raises a document's inclusion
    probability. The default preference down-weights short documents.

    Sampling depends on ``seed``, ``doc_id`` and ``text``, not on partitioning. Duplicate rows are separate
    documents that tie in rank, and the cutoff may fall between them. Null sources and ids are treated as
    ordinary values. A text with no words has size 0 and no copies; long texts are never truncated.
    Empty input gives empty output. Output columns replace input columns of the same name.
    """
    if volume < 0 or max_copies < 1:
        raise ValueError(
            "the volume can't be negative, and at least one copy must be allowed"
        )
    sized_docs = save(
        _with_size_and_preference(docs, keep or docs.columns, preference, seed),
        words=F.zeroifnull(F.sum("size")),
    )
    strata = materialize(
        sized_docs.frame.groupBy(*_STRATUM_KEYS).agg(
            F.count("*").alias("docs"),
            F.sum("size").alias("words"),
            F.expr("sum(size * preference)").alias("liked"),
        )
    )
    sources = strata.groupBy("origin").agg(
        F.sum("words").alias("source_size"), F.sum("liked").alias("liked")
    )
    weighted_sources = weighting(sources.withColumn("source", F.col("origin.source")))
    rates = _allocate_targets(
        weighted_sources, volume * sized_docs.metrics["words"], max_copies
    ).selectExpr(
        "origin",
        "source_size",
        "target",
        "zeroifnull(try_divide(target, source_size)) AS rate",
        "zeroifnull(try_divide(liked, source_size)) AS usual_preference",
    )
    with_sample_sizes = broadcast_or_shuffle_join(
        sized_docs.frame, _allocate_sample_sizes(strata, rates), _STRATUM_KEYS, "inner"
    )
    ranked = with_sample_sizes.withColumn(
        "rank", F.struct(_pareto_rank().alias("odds_ratio"), "row")
    )
    mixed = broadcast_or_shuffle_join(
        ranked,
        _find_cutoff_ranks(ranked, get_slice_count(docs) / max(sized_docs.rows, 1)),
        _STRATUM_KEYS,
    )
    copies = F.expr("if(size = 0, 0, int(floor(rate)) + if(rank <= last_drawn, 1, 0))")
    mixed = mixed.withColumns({"copies": copies, "taken": copies * F.col("size")})
    return unpack_passthrough_columns(
        mixed, "size", "source_size", "target", "copies", "taken"
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row of a mix ``copies`` times."""
    repeated = mixed.select(
        pack_passthrough_columns(mixed.columns),
        F.explode(F.array_repeat(F.lit(0), "copies")),
    )
    return unpack_passthrough_columns(repeated)


def _with_size_and_preference(
    docs: DataFrame, keep: Sequence[str], preference: Column | None, seed: int
) -> DataFrame:
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _RANDOM_BITS
    )
    sized_docs = docs.select(
        pack_passthrough_columns(keep),
        # Wrap the source in a struct to make the join key null-safe.
        F.struct("source").alias("origin"),
        F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN)))
        .cast("bigint")
        .alias("size"),
        ((random_bits + 0.5) / 2**_RANDOM_BITS).alias("random"),
        F.lit(preference).cast("double").alias("preference"),
        F.monotonically_increasing_id().alias("row"),
    )
    default_preference = f"size / (size + {_REFERENCE_WORD_COUNT})"
    clamped_preference = "least(1, greatest(0, coalesce(nanvl(preference, NULL), 0.5)))"
    band = F.expr(f"coalesce(int(floor({_BANDS_PER_DOUBLING} * log2(size))), -1)")
    return sized_docs.withColumns(
        {
            "preference": F.expr(
                default_preference if preference is None else clamped_preference
            ),
            "band": band,
        }
    )


def _allocate_targets(
    weighted_sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling: its weight times a shared level, capped at its ceiling.

    Sources saturate in order of ceiling / weight. Each source gives a candidate level by assuming that
    all earlier sources are saturated and splitting the remaining budget by weight. No candidate exceeds
    the true level and one equals it, so the maximum is used.
    """
    sources = materialize(
        weighted_sources.withColumns(
            {
                "weight": F.expr("greatest(double(weight), 0)"),
                "ceiling": F.col("source_size") * max_copies,
            }
        )
    )
    active_sources = sources.filter("weight > 0").selectExpr(
        "*", "0 AS corpus", "ceiling / weight AS full_at"
    )
    running_totals = with_running_aggregates(
        active_sources,
        ["corpus"],
        ["full_at", "origin"],
        {"capped": total("ceiling")},
        {"later": total("weight")},
        reread=True,
    )
    level = running_totals.agg(
        F.max((budget - F.col("capped")) / (F.col("weight") + F.col("later")))
    ).first()[0]
    return sources.withColumn(
        "target",
        F.least(F.col("ceiling").cast("double"), F.col("weight") * (level or 0.0)),
    )


def _inclusion_probability(preference: Column) -> Column:
    """Adjust the source's fractional rate by preference, staying in [0, 1] and preserving the word-weighted mean."""
    fraction = F.col("rate") % 1
    return fraction + F.least(fraction, 1 - fraction) * (
        preference - F.col("usual_preference")
    )


def _odds(probability: Column) -> Column:
    return F.coalesce(F.try_divide(probability, 1 - probability), F.lit(float("inf")))


def _pareto_rank() -> Column:
    ratio = F.try_divide(
        _odds(F.col("random")), _odds(_inclusion_probability(F.col("preference")))
    )
    return F.coalesce(ratio, F.lit(float("inf")))


def _allocate_sample_sizes(strata: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each stratum's ``rates`` columns, document count (``docs``) and sample size (``draws``).

    Bands are processed from longest to shortest, carrying the rounding error in words over to the next.
    """

    def allocate_band(acc: Column, band: Column) -> Column:
        mean_size = band["words"] / band["docs"]
        target_words = acc["owed"] + band["words"] * F.zeroifnull(
            _inclusion_probability(F.try_divide(band["liked"], band["words"]))
        )
        sample_size = F.least(
            band["docs"],
            F.greatest(
                F.round(F.try_divide(target_words, mean_size)).cast("bigint"), F.lit(0)
            ),
        )
        allocation = F.struct(
            band["band"].alias("band"),
            band["docs"].alias("docs"),
            sample_size.alias("draws"),
        )
        return F.struct(
            (target_words - sample_size * mean_size).alias("owed"),
            F.array_append(acc["bands"], allocation).alias("bands"),
        )

    # The maximum text length limits this list to about 120 bands per source.
    bands = F.sort_array(
        F.collect_list(F.struct("band", "docs", "words", "liked")), asc=False
    )
    initial_state = F.expr(
        "struct(0D AS owed, CAST(array() AS ARRAY<STRUCT<band INT, docs BIGINT, draws BIGINT>>) AS bands)"
    )
    sources = skew_aware_join(
        rates, strata.groupBy("origin").agg(bands.alias("bands")), "origin", "inner"
    )
    return sources.select(
        *rates.columns,
        F.inline(F.aggregate("bands", initial_state, allocate_band)["bands"]),
    )


def _find_cutoff_ranks(ranked: DataFrame, slices_per_doc: float) -> DataFrame:
    """Return the rank of the last sampled document in each stratum with a non-empty sample."""
    # Cancel out the baseline inclusion odds to spread the ranks evenly over [0, 1], preserving their order.
    normalized_rank = 1 - 1 / (1 + F.col("rank.odds_ratio") * _odds(F.col("rate") % 1))
    sliced = ranked.filter("draws > 0").select(
        *_STRATUM_KEYS,
        "draws",
        "rank",
        F.floor(normalized_rank * F.ceil(F.col("docs") * slices_per_doc)).alias(
            "slice"
        ),
    )
    numbered = with_exclusive_prefix_sum(
        sliced, F.lit(1), _STRATUM_KEYS, ["slice"], ["rank"]
    )
    return numbered.filter("before + 1 = draws").select(
        *_STRATUM_KEYS, F.col("rank").alias("last_drawn")
    )
