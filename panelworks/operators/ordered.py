"""Skew-tolerant running aggregates.

A window processes each group in one Spark task, which fails when one task id accounts for a third of
the ledger. ``with_running_aggregates`` range-partitions each oversized group into slices. Each slice is
aggregated independently, then combined with the other slices' partial aggregates for an exact result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from panelworks.workspace import save

# Groups with at most this many rows are never sliced.
MIN_SLICE_ROWS_SETTING = "spark.panelworks.minSliceRows"

_DEFAULT_MIN_SLICE_ROWS = "20000"
_SAMPLES_PER_SLICE = 16
_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results can be re-aggregated or combined pairwise."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> MergeableAggregate:
    """Return a mergeable sum of the non-null values, which is 0 if there are none."""
    return MergeableAggregate(
        value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def highest(value: Column | str) -> MergeableAggregate:
    """Return a mergeable max that ignores nulls. For timestamp-first structs, it selects the latest."""
    return MergeableAggregate(value, F.max, F.greatest)


def min_aggregate(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(value, F.min, F.least)


@dataclass(frozen=True)
class SlicingInputs:
    """Inputs for slicing an expensive DataFrame without computing it in full.

    ``probe`` samples a given fraction of the rows. ``valued`` holds the rows with a value to aggregate.
    """

    probe: Callable[[float], DataFrame]
    valued: DataFrame


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group can always be processed by a single Spark task."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, _DEFAULT_MIN_SLICE_ROWS))


def get_sample_fraction(spark: SparkSession) -> float:
    """Return the sampling fraction needed to detect groups larger than ``get_min_slice_rows``."""
    return _SAMPLES_PER_SLICE / max(get_min_slice_rows(spark), _SAMPLES_PER_SLICE)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    before: Mapping[str, MergeableAggregate] | None = None,
    after: Mapping[str, MergeableAggregate] | None = None,
    reread: bool = False,
    preview: SlicingInputs | None = None,
) -> DataFrame:
    """Add columns that aggregate the rows strictly ``before`` and strictly ``after`` each row in its group.

    ``keys`` must not be null, and ``order`` must be unique within a group. The input is read several
    times, so it is materialized first; pass ``reread`` to skip this for a plain table scan. With
    a ``preview``, the input is read only once and is not materialized.
    """
    agg_specs = [(name, agg, F.asc) for name, agg in (before or {}).items()]
    agg_specs += [(name, agg, F.desc) for name, agg in (after or {}).items()]

    def apply_windows(
        input_df: DataFrame,
        partition_keys: Sequence[str],
        get_carry: Callable[[str], Column],
    ) -> DataFrame:
        return input_df.select(
            *df.columns,
            *(
                agg.combine(
                    agg.aggregate(agg.value).over(
                        _preceding_rows_window(partition_keys, order, direction)
                    ),
                    get_carry(name),
                ).alias(name)
                for name, agg, direction in agg_specs
            ),
        )

    if preview:
        fraction = get_sample_fraction(df.sparkSession)
        saved = save(preview.probe(fraction))
        source_df = df
        boundaries = _slice_large_groups(
            saved.frame, round(saved.rows / fraction), keys, order, fraction
        )
    else:
        saved = None if reread else save(df)
        source_df, row_count = (saved.frame, saved.rows) if saved else (df, df.count())
        boundaries = _slice_large_groups(source_df, row_count, keys, order)
    if boundaries is None:
        return apply_windows(source_df, keys, lambda name: F.lit(None))

    slice_keys = [*keys, _SLICE_COLUMN]
    values_df = preview.valued if preview else source_df
    large_groups = boundaries.numbered(
        values_df.join(F.broadcast(boundaries.positions), list(keys), "left_semi")
    )
    partial_aggs = large_groups.groupBy(*slice_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg, _ in agg_specs)
    )
    if preview:
        # Slices with no values still need carry-over aggregates. Every slice starts or ends at a boundary.
        adjacent_slices = F.explode(
            F.array(F.col(_SLICE_COLUMN) - 1, _SLICE_COLUMN)
        ).alias(_SLICE_COLUMN)
        partial_aggs = (
            boundaries.numbered(boundaries.positions)
            .select(*keys, adjacent_slices)
            .distinct()
            .join(partial_aggs, slice_keys, "left")
        )
    carry_aggs = partial_aggs.select(
        *slice_keys,
        *(
            agg.aggregate(name)
            .over(_preceding_rows_window(keys, [_SLICE_COLUMN], direction))
            .alias(name)
            for name, agg, direction in agg_specs
        ),
    )
    # Safe to broadcast: at most two rows per boundary, so at most eight per shuffle partition.
    return apply_windows(
        boundaries.numbered(source_df).join(
            F.broadcast(carry_aggs), slice_keys, "left"
        ),
        slice_keys,
        F.col,
    )


def _preceding_rows_window(
    keys: Sequence[str], order: Sequence[str], direction: Callable[[str], Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class _SliceBoundaries:
    """The ``positions`` where a new slice starts. ``numbered`` adds slice numbers to a DataFrame."""

    positions: DataFrame
    numbered: Callable[[DataFrame], DataFrame]


def _slice_large_groups(
    df: DataFrame,
    row_count: int,
    keys: Sequence[str],
    order: Sequence[str],
    fraction: float = 1.0,
) -> _SliceBoundaries | None:
    """Return slice boundaries for groups larger than half an average shuffle partition, or None if there are none.

    As in Spark's range partitioning, the boundaries come from a bounded sample, which affects only
    slice balance, never the result. ``df`` may itself be a random ``fraction`` of the ``row_count`` rows.
    """
    num_slices = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_slice = max(row_count // num_slices, get_min_slice_rows(df.sparkSession))
    if row_count <= rows_per_slice:
        return None

    sort_key = F.struct(*keys, *order)
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample_df = df.sample(stride / rows_per_slice / fraction, seed=0).limit(
        2 * num_slices * stride
    )
    group_boundaries = F.filter(
        F.sort_array(F.collect_list(sort_key)), lambda _, i: (i > 0) & (i % stride == 0)
    )
    boundaries = save(
        sample_df.groupBy(*keys)
        .agg(group_boundaries.alias("cuts"))
        .select(F.inline("cuts"))
    )
    if not boundaries.rows:
        return None
    sorted_boundaries = boundaries.frame.agg(
        F.sort_array(F.collect_list(sort_key))
    ).scalar()

    def assign_slice_numbers(input_df: DataFrame) -> DataFrame:
        """Count the boundaries at or before each row with a binary search, unrolled for code generation."""
        slice_number = F.lit(0)
        for bit in reversed(range(boundaries.rows.bit_length())):
            candidate = slice_number + (1 << bit)
            boundary_reached = F.get(sorted_boundaries, candidate - 1) <= sort_key
            input_df = input_df.withColumn(
                _SLICE_COLUMN,
                F.when(boundary_reached, candidate).otherwise(slice_number),
            )
            slice_number = F.col(_SLICE_COLUMN)
        return input_df

    return _SliceBoundaries(boundaries.frame, assign_slice_numbers)
