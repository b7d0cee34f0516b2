"""Exact top-k inner product search over buckets of similar norm (Teflioudi, Gemulla and Mykytiuk, 2015).

To beat a query's current k-th best score, a vector needs a large enough length (L2 norm), and the
smaller its norm, the higher its cosine similarity must be. Vectors are therefore range-partitioned by
descending norm, with the partition id in the ``shelf`` column. Searching the first partition gives each
query a score threshold (``to_beat``), which is used to prune partitions whose norms are too small.

Within a partition, the score threshold is converted to a cosine threshold for each bucket. A tight
threshold restricts candidates to narrow ranges on the query's largest coordinates, which are looked up
in sorted lists; a loose one prunes by norm only. Remaining candidates are verified by inner product.
"""

from collections.abc import Iterator
from functools import cached_property, partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from panelworks.llm.executors import prepare_executors
from panelworks.llm.ragged import (
    flat_values,
    list_array,
    sizes_to_offsets,
    concat_ranges,
)
from panelworks.workspace import save

_BUCKET_ROWS = 1024
_MIN_BUCKET_ROWS = 32
# Minimum ratio of a vector's norm to the largest in its bucket, unless the bucket would be too small.
_BUCKET_SPREAD = 0.9
_FOCUS_COORDINATES = 3
# Scoring one pair individually costs about as much as scoring this many in a matrix multiplication.
_SCATTER_COST = 16
# Tolerance applied to bounds so that rounding errors never prune a true top-k result.
_ROUNDING = 1e-6
_LONG = np.iinfo(np.int64)

_Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def top_k_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = True,
    shelf_rows: int = 16_384,
    block_rows: int = 2_048,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Each task holds about ``shelf_rows`` vectors and
    ``block_rows`` queries, and nothing is broadcast. Integer embeddings give exact BIGINT scores, clamped
    to that type's range; other types give doubles. Ties are broken by ascending ``vec_id``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter or empty
    vectors are zero-padded. Duplicate rows count as separate candidates and separate queries.
    A query with fewer than ``k`` candidates returns all of them, and an empty input returns no rows.
    Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    prepare_executors(vectors.sparkSession)
    element_types = [
        df.select("embedding").schema[0].dataType.elementType
        for df in (queries, vectors)
    ]
    sql_type = (
        "BIGINT"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "DOUBLE"
    )

    with save(_filter_valid_vectors(vectors, sql_type)) as valid:
        by_length = valid.frame.repartitionByRange(
            max(1, ceil(valid.rows / shelf_rows)), F.desc("length"), "row"
        )
        partitioned = save(by_length.withColumn("shelf", F.spark_partition_id()))
    # Collects only one value per partition. Empty partitions inherit the next one's, keeping the order descending.
    max_lengths = dict(partitioned.frame.groupBy("shelf").max("length").collect())
    length_bounds = np.maximum.accumulate(
        [max_lengths.get(i, 0.0) for i in range(max(max_lengths, default=0), -1, -1)]
    )
    search = partial(_search_partition, k, skip_own_id, length_bounds[::-1])

    with partitioned, save(_filter_valid_vectors(queries, sql_type)) as valid_queries:
        num_blocks = max(1, ceil(valid_queries.rows / block_rows))

        def search_partitions(
            query_df: DataFrame, first_partition: int, last_partition: int
        ) -> DataFrame:
            vector_df = partitioned.frame.filter(
                F.col("shelf").between(first_partition, last_partition)
            )
            vector_df = vector_df.withColumn(
                "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
            )
            query_df = query_df.withColumn(
                "block", F.pmod(F.hash("row"), F.lit(num_blocks))
            )
            cogrouped = query_df.groupBy("shelf", "block").cogroup(
                vector_df.groupBy("shelf", "block")
            )
            schema = (
                f"row BIGINT, vec_id BIGINT, embedding ARRAY<{sql_type}>, to_beat DOUBLE, last_shelf INT, "
                f"best ARRAY<STRUCT<vec_id BIGINT, score {sql_type}>>"
            )
            return cogrouped.applyInArrow(
                lambda block, shelf: search(block, shelf), schema
            )

        initial_queries = valid_queries.frame.withColumns(
            {"shelf": F.lit(0), "to_beat": F.lit(float("-inf"))}
        )
        with save(
            search_partitions(initial_queries, 0, 0),
            last_shelf=F.zeroifnull(F.max("last_shelf")),
        ) as first_pass:
            pending_queries = first_pass.frame.filter("last_shelf > 0").drop("best")
            pending_queries = pending_queries.withColumn(
                "shelf", F.expr("explode(sequence(1, last_shelf))")
            )
            results = first_pass.frame.union(
                search_partitions(pending_queries, 1, first_pass.metrics["last_shelf"])
            )
            hits = results.selectExpr("row", "vec_id AS query_id", "inline(best)")
            rank = F.row_number().over(
                Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
            )
            return save(
                hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
                    F.col("rank") <= k
                )
            ).frame


def _filter_valid_vectors(df: DataFrame, number: str) -> DataFrame:
    norm_expr = "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * double(x))) AS length"
    with_norm = df.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"CAST(embedding AS ARRAY<{number}>) AS embedding",
        norm_expr,
    )
    valid_df = with_norm.filter("vec_id IS NOT NULL AND length < double('infinity')")
    return valid_df.withColumn("row", F.monotonically_increasing_id())


class _Vectors:
    """A matrix of row vectors with their ids, L2 norms (``lengths``) and unit vectors (``directions``)."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.floats = values.astype(np.float64, copy=False)
        self.lengths = np.linalg.norm(self.floats, axis=1)

    @classmethod
    def of(cls, table: pa.Table, dim: int) -> "_Vectors":
        components, offsets = flat_values(table["embedding"].combine_chunks())
        values = np.zeros((table.num_rows, dim), components.dtype)
        values[np.arange(dim) < np.diff(offsets)[:, None]] = components
        return cls(table["vec_id"].to_numpy(), values)

    @cached_property
    def directions(self) -> np.ndarray:
        return self.floats / np.where(self.lengths > 0, self.lengths, 1)[:, None]

    @cached_property
    def focus(self) -> np.ndarray:
        """Indices of each unit vector's largest coordinates by absolute value."""
        return np.argsort(-np.abs(self.directions), axis=1)[:, :_FOCUS_COORDINATES]

    def buckets(self) -> Iterator["_Vectors"]:
        """Yield buckets of vectors with similar norms, in descending norm order."""
        order = np.argsort(-self.lengths, kind="stable")
        neg_lengths, start = -self.lengths[order], 0
        while start < len(order):
            num_similar = (
                np.searchsorted(
                    neg_lengths, _BUCKET_SPREAD * neg_lengths[start], "right"
                )
                - start
            )
            vector_idx = order[
                start : start + np.clip(num_similar, _MIN_BUCKET_ROWS, _BUCKET_ROWS)
            ]
            yield _Vectors(self.ids[vector_idx], self.values[vector_idx])
            start += len(vector_idx)


def _search_partition(
    k: int,
    skip_own_id: bool,
    shelf_lengths: np.ndarray,
    block: pa.Table,
    shelf: pa.Table,
) -> pa.Table:
    """Return one row per query with its top hits in this partition and the last partition that could improve them."""
    dims = [
        np.diff(flat_values(table["embedding"].combine_chunks())[1]).max(initial=1)
        for table in (block, shelf)
    ]
    queries = _Vectors.of(block, max(dims))
    to_beat = block["to_beat"].to_numpy().copy()
    top_hits = (
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, queries.values.dtype),
    )
    for bucket in _Vectors.of(shelf, max(dims)).buckets():
        min_cosines = _cosine_thresholds(to_beat, queries.lengths * bucket.lengths[0])
        active = np.flatnonzero(min_cosines <= 1)
        if not len(active):
            break
        handled, coord_hits = _search_with_coordinate_pruning(
            queries, active[min_cosines[active] > 0], min_cosines, bucket
        )
        length_hits = _search_with_length_pruning(
            queries, np.setdiff1d(active, handled), min_cosines, bucket, k, skip_own_id
        )
        query_idx, vector_idx, scores = map(
            np.concatenate, zip(coord_hits, length_hits)
        )
        eligible = (scores >= to_beat[query_idx]) & ~(
            skip_own_id & (queries.ids[query_idx] == bucket.ids[vector_idx])
        )
        hits = (query_idx[eligible], bucket.ids[vector_idx[eligible]], scores[eligible])
        top_hits = _keep_top_k(
            tuple(map(np.concatenate, zip(top_hits, hits))), k, to_beat
        )

    query_idx, ids, scores = top_hits
    min_lengths = _cosine_thresholds(to_beat, queries.lengths * shelf_lengths[0]) * (
        shelf_lengths[0] or 1
    )
    offsets = sizes_to_offsets(np.bincount(query_idx, minlength=block.num_rows))
    return pa.table(
        {
            **{name: block[name] for name in ("row", "vec_id", "embedding")},
            "to_beat": to_beat,
            "last_shelf": (
                np.searchsorted(-shelf_lengths, -min_lengths, "right") - 1
            ).astype(np.int32),
            "best": list_array(
                pa.StructArray.from_arrays([ids, scores], ["vec_id", "score"]), offsets
            ),
        }
    )


def _cosine_thresholds(to_beat: np.ndarray, length_products: np.ndarray) -> np.ndarray:
    """Return the minimum cosine needed to reach ``to_beat``: > 1 if unreachable, <= 0 if any vector may qualify."""
    fallback = np.where(to_beat > 0, np.inf, -np.inf)
    return (
        np.divide(to_beat, length_products, out=fallback, where=length_products > 0)
        - _ROUNDING
    )


def _search_with_coordinate_pruning(
    queries: _Vectors, query_idx: np.ndarray, min_cosines: np.ndarray, bucket: _Vectors
) -> tuple[np.ndarray, _Pairs]:
    """Return the subset of ``query_idx`` with selective coordinate ranges, and those queries' scored candidates."""
    focus = queries.focus[query_idx]
    angles = np.arccos(
        np.clip(np.take_along_axis(queries.directions[query_idx], focus, axis=1), -1, 1)
    )
    max_deviation = np.arccos(min_cosines[query_idx])[:, None]
    low = np.cos(np.minimum(angles + max_deviation, np.pi))
    high = np.cos(np.maximum(angles - max_deviation, 0))
    low, high = low - _ROUNDING, high + _ROUNDING

    # Values cluster near zero, so keep queries whose leading range excludes it. Sort one list per leading coordinate.
    excludes_zero = (low[:, 0] > 0) | (high[:, 0] < 0)
    query_idx = query_idx[excludes_zero]
    focus = focus[excludes_zero]
    low = low[excludes_zero]
    high = high[excludes_zero]
    leading_coords, list_idx = np.unique(focus[:, 0], return_inverse=True)
    shifts = 4 * np.arange(len(leading_coords))
    entries = (bucket.directions[:, leading_coords] + shifts).T.ravel()
    order = np.argsort(entries)
    starts = np.searchsorted(entries[order], low[:, 0] + shifts[list_idx])
    counts = np.searchsorted(entries[order], high[:, 0] + shifts[list_idx]) - starts
    is_selective = counts * _SCATTER_COST <= len(bucket.ids)

    pair_query_idx = np.repeat(np.flatnonzero(is_selective), counts[is_selective])
    vector_idx = order[concat_ranges(starts[is_selective], counts[is_selective])] % len(
        bucket.ids
    )
    coordinates = bucket.directions[vector_idx[:, None], focus[pair_query_idx]]
    in_range = (
        (coordinates >= low[pair_query_idx]) & (coordinates <= high[pair_query_idx])
    ).all(axis=1)
    left = query_idx[pair_query_idx[in_range]]
    right = vector_idx[in_range]
    return query_idx[is_selective], (
        left,
        right,
        _products(queries, left, bucket, right, pairwise=True),
    )


def _search_with_length_pruning(
    queries: _Vectors,
    query_idx: np.ndarray,
    min_cosines: np.ndarray,
    bucket: _Vectors,
    k: int,
    skip_own_id: bool,
) -> _Pairs:
    """Score vectors whose norm is large enough for any query in ``query_idx``; return each top ``k`` with ties."""
    vector_idx = np.flatnonzero(
        bucket.lengths
        >= np.clip(min_cosines[query_idx].min(initial=1), 0, 1) * bucket.lengths[0]
    )
    scores = _products(queries, query_idx, bucket, vector_idx, pairwise=False)
    is_self_match = skip_own_id & (
        queries.ids[query_idx, None] == bucket.ids[vector_idx]
    )
    kth_idx = max(len(vector_idx) - k, 0)
    kth_scores = np.partition(
        np.where(is_self_match, scores.min(initial=0), scores), kth_idx, axis=1
    )[:, kth_idx]
    left, right = np.nonzero(scores >= kth_scores[:, None])
    return query_idx[left], vector_idx[right], scores[left, right]


def _products(
    queries: _Vectors,
    left: np.ndarray,
    bucket: _Vectors,
    right: np.ndarray,
    pairwise: bool,
) -> np.ndarray:
    """Compute inner products, using Python ints for large integer scores since doubles are exact only up to 2^53."""

    def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a * b).sum(axis=1) if pairwise else a @ b.T

    dtype = queries.values.dtype
    if (
        dtype == np.float64
        or queries.lengths[left].max(initial=0) * bucket.lengths[0] < 2**52
    ):
        return multiply(queries.floats[left], bucket.floats[right]).astype(
            dtype, copy=False
        )
    exact_scores = multiply(
        queries.values[left].astype(object), bucket.values[right].astype(object)
    )
    return np.clip(exact_scores, _LONG.min, _LONG.max).astype(dtype)


def _keep_top_k(hits: _Pairs, k: int, to_beat: np.ndarray) -> _Pairs:
    """Return each query's top ``k`` hits in rank order and update ``to_beat`` in place with the ``k``-th score."""
    query_idx, ids, scores = hits
    order = np.lexsort(
        (ids, -scores if scores.dtype == np.float64 else ~scores, query_idx)
    )
    query_idx = query_idx[order]
    ids = ids[order]
    scores = scores[order]
    rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
    to_beat[query_idx[rank == k - 1]] = scores[rank == k - 1]
    return query_idx[rank < k], ids[rank < k], scores[rank < k]
