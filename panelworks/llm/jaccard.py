"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix (Li, Yu and Koudas, 2021).

Similar documents are partitioned into groups of bounded size, and the matrix stores the union of each
group's shingles (tokens). A document's overlap with the union is an upper bound on its overlap with any
member, so it is verified only against groups where that bound meets the threshold. Four optimizations
keep the work near linear:

* Deduplication: documents with identical shingle sets are merged first, regardless of their number.
* Prefiltering: a set with too many private tokens (found in no other set) cannot match and is not
  grouped. A fixed fraction of the token space proves this for most sets, so most tokens are never shuffled.
* Centroid clustering: when near duplicates span many groups, those within half the maximum distance of
  a common centroid form a family. By the triangle inequality they all link, so their groups need not be
  compared with each other.
* Prefix filtering: two groups are compared only if their members share one of their rarest tokens, as
  similar sets must. Boilerplate common to many documents is not rare and produces no candidate pairs.

Verifying a group emits each document's link count and connected component, never the individual pairs.
Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.llm.executors import map_batches, with_text_columns
from panelworks.llm.frames import (
    broadcast_or_shuffle_join,
    pack_passthrough_columns,
    unpack_passthrough_columns,
)
from panelworks.llm.ragged import (
    run_start_mask,
    flat_values,
    list_array,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    split_words,
    segment_sums,
)
from panelworks.operators.graphs import connected_components
from panelworks.operators.joins import skew_aware_join
from panelworks.workspace import Saved, materialize, save

_SKETCH_TOKENS = 8
# Fraction of the token space scanned for private tokens, as a multiple of (1 - threshold).
# This prunes sets in which more than two fifths of the tokens are private.
_PREFILTER_MARGIN = Fraction(5, 2)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MATRIX_COLUMNS = 4096
_LINKS_SCHEMA = pa.schema(
    {
        "set_id": pa.int64(),
        "root": pa.int64(),
        "links": pa.int64(),
        "at_home": pa.bool_(),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts link if their sets of ``shingle_words``-word shingles have a Jaccard index of at least ``threshold``.

    ``group_sets`` and ``group_tokens`` set the target group size; they don't affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    group_sets: int = 512
    group_tokens: int = 1 << 17

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    @cached_property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def reached(
        self, numerator: Column | np.ndarray, denominator: Column | np.ndarray
    ) -> Column | np.ndarray:
        return numerator * self.ratio.denominator >= denominator * self.ratio.numerator

    def may_lose(self, size: Column) -> Column:
        """Return the maximum number of a set's tokens that can be missing from a similar set."""
        return F.floor(
            size
            * (self.ratio.denominator - self.ratio.numerator)
            / self.ratio.denominator
        )


def similar_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` (the number of linked rows) for each row.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than a shingle
    counts as one shingle. Null or blank text has no shingles and no links. Long texts are not truncated,
    and the threshold is inclusive. ``component_id`` is the smallest id in the row's connected component,
    including its own; rows with null ids are matched but never supply the component id. Duplicate rows
    link with each other. Other columns are ignored, and empty input yields empty output.
    """
    row_digests, clusters = _cluster_documents(docs, similarity)
    return skew_aware_join(row_digests, clusters, "digest").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(first.doc_id, doc_id) AS component_id",
        "zeroifnull(n_links) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per ``similar_documents`` component: the one with the smallest id, nulls last."""
    row_digests, clusters = _cluster_documents(docs, similarity)
    keep_flags = (
        skew_aware_join(row_digests, clusters, "digest", "inner")
        .groupBy("identity", F.expr("identity = first.identity").alias("stays"))
        .agg(F.count("*").alias("repeats"))
        .filter("NOT stays OR repeats > 1")
    )
    flagged = broadcast_or_shuffle_join(
        docs.select(pack_passthrough_columns(docs.columns), _row_key()),
        keep_flags.drop("repeats"),
        "identity",
    )
    deduplicated = flagged.filter("stays").dropDuplicates(["identity"])
    return unpack_passthrough_columns(
        flagged.filter("stays IS NULL").unionByName(deduplicated)
    )


def _row_key() -> Column:
    """Build a key for joining back to the input, even when the id is null or not unique."""
    return F.struct(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("text")
    ).alias("identity")


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row with its set's ``digest``, and each linked digest with ``n_links`` and its component's ``first`` row."""
    summarized = with_text_columns(
        docs.select(F.col("doc_id").alias("doc_id"), _row_key(), "text"),
        partial(_summarize_shingle_sets, similarity),
        "size BIGINT, digest STRUCT<high BIGINT, low BIGINT>, sketch ARRAY<BIGINT>, screened ARRAY<BIGINT>",
    )
    with save(
        summarized.drop("text").withColumn("row", F.monotonically_increasing_id())
    ) as summaries:
        sets = materialize(_deduplicate_sets(summaries.frame, similarity))
        row_digests = materialize(
            summaries.frame.select("doc_id", "identity", "size", "digest")
        )

    with _build_token_groups(docs, sets.filter("may_link"), similarity) as groups:
        links = materialize(
            _probe_candidate_groups(groups.frame, similarity).unionByName(
                _build_family_links(groups.frame)
            )
        )
    link_counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    linked_sets = materialize(
        sets.join(link_counts.join(_find_components(links), "set_id"), "set_id", "left")
        .selectExpr(
            "digest",
            "first",
            "coalesce(component, set_id) AS component",
            "zeroifnull(links) + copies - 1 AS n_links",
        )
        .filter("n_links > 0")
    )
    representatives = linked_sets.groupBy("component").agg(
        F.min("first").alias("first")
    )
    return row_digests, skew_aware_join(
        linked_sets.drop("first"), representatives, "component"
    ).select("digest", "first", "n_links")


def _deduplicate_sets(summaries: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct non-empty set with its ``copies`` count, ``first`` row and ``may_link`` prefilter flag."""
    sets = summaries.filter("size > 0").groupBy("digest", "size")
    sets = sets.agg(
        F.min("row").alias("set_id"),
        F.count("*").alias("copies"),
        F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "identity")).alias(
            "first"
        ),
        F.first("sketch").alias("sketch"),
    )
    # A token is private if its document frequency equals the copy count of the first set containing it.
    token_counts = summaries.select(
        "row", F.explode("screened").alias("token")
    ).groupBy("token")
    token_counts = token_counts.agg(
        F.min("row").alias("set_id"), F.count("*").alias("copies")
    )
    private_counts = token_counts.groupBy("set_id", "copies").agg(
        F.count("*").alias("private")
    )
    may_link = F.zeroifnull("private") <= similarity.may_lose(F.col("size"))
    return (
        sets.join(private_counts, ["set_id", "copies"], "left")
        .withColumn("may_link", may_link)
        .drop("private")
    )


def _build_token_groups(
    docs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> Saved:
    """Build the token-group matrix: one row per ``group`` with ``members``, their distinct ``tokens`` and any ``family``."""
    texts = broadcast_or_shuffle_join(
        docs.select(_row_key(), "text"),
        _assign_anchors(sets, similarity),
        "identity",
        "inner",
    )
    shingled = with_text_columns(
        texts, partial(_compute_full_shingle_sets, similarity), "tokens ARRAY<BIGINT>"
    )
    with save(
        shingled.drop("identity", "text"), crowded=F.expr("count_if(parts > 1)")
    ) as full_sets:
        assigned = full_sets.frame.filter("parts = 1").withColumn(
            "family", F.lit(None).cast("bigint")
        )
        if full_sets.metrics["crowded"]:
            assigned = assigned.unionByName(
                _split_by_centroid(full_sets.frame.filter("parts > 1"), similarity)
            )
        groups = assigned.groupBy(
            "anchor", "family", F.expr("pmod(xxhash64(set_id), parts)")
        ).agg(
            F.min("set_id").alias("group"),
            F.collect_set(F.struct("set_id", "copies", "tokens")).alias("members"),
        )
        token_union = F.array_distinct(F.flatten("members.tokens"))
        return save(
            groups.select("group", "family", "members", token_union.alias("tokens"))
        )


def _assign_anchors(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Bucket similar sets by ``anchor``, adding the bucket's size (``crowd``) and partition count (``parts``).

    Similar sets usually share their minimum token. A vote across the sketch handles edits that change
    it: each sketch token votes for the most common minimum token among the sets that contain it.
    """
    sketch_tokens = sets.selectExpr(
        "first.identity",
        "set_id",
        "copies",
        "size",
        "sketch[0] AS least",
        "explode(sketch) AS token",
    )
    token_votes = sketch_tokens.groupBy("token", "least").count().groupBy("token")
    token_votes = token_votes.agg(
        F.expr("min(struct(-count, least)).least").alias("vote")
    )
    votes_by_set = skew_aware_join(sketch_tokens, token_votes, "token").groupBy(
        "set_id", "identity", "copies", "size"
    )
    anchored = materialize(
        votes_by_set.agg(F.mode("vote", deterministic=True).alias("anchor"))
    )
    return skew_aware_join(
        anchored,
        anchored.groupBy("anchor").agg(
            F.count("*").alias("crowd"), _partition_count(similarity)
        ),
        "anchor",
    )


def _partition_count(similarity: SimilarityConfig) -> Column:
    load_factor = F.greatest(
        F.count("*") / similarity.group_sets, F.sum("size") / similarity.group_tokens
    )
    return F.ceil(load_factor).alias("parts")


def _split_by_centroid(oversized: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Split each oversized bucket into a ``family`` near its centroid (its majority tokens) and the remaining sets."""
    by_token = oversized.select(
        "anchor", "crowd", F.explode("tokens").alias("token")
    ).groupBy("anchor", "crowd", "token")
    centroids = (
        by_token.count()
        .filter("2 * count > crowd")
        .groupBy("anchor")
        .agg(F.collect_list("token").alias("centre"))
    )
    overlap = F.array_size(F.array_intersect("tokens", "centre")).cast("bigint")
    union_size = F.col("size") + F.array_size("centre") - overlap
    is_near = similarity.reached(2 * overlap - union_size, union_size).eqNullSafe(True)
    flagged = materialize(
        broadcast_or_shuffle_join(oversized, centroids, "anchor")
        .withColumn("near", is_near)
        .drop("centre", "parts")
    )
    family = F.when(F.col("near"), F.min("set_id")).alias("family")
    splits = flagged.groupBy("anchor", "near").agg(_partition_count(similarity), family)
    return broadcast_or_shuffle_join(flagged, splits, ["anchor", "near"]).drop("near")


def _filter_candidate_groups(
    groups: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep groups that share enough tokens with all others combined for their smallest member to link across groups."""
    by_token = groups.select("group", F.explode("tokens").alias("token")).groupBy(
        "token"
    )
    private_counts = (
        by_token.agg(F.min("group").alias("group"))
        .filter(F.count("*") == 1)
        .groupBy("group")
        .count()
    )
    group_stats = groups.selectExpr(
        "group",
        "bigint(array_size(tokens)) AS tokens",
        "bigint(array_min(transform(members, member -> array_size(member.tokens)))) AS smallest",
    )
    shared_count = F.col("tokens") - F.zeroifnull("count")
    candidates = group_stats.join(private_counts, "group", "left").filter(
        similarity.reached(shared_count, F.col("smallest"))
    )
    return materialize(
        broadcast_or_shuffle_join(
            groups, candidates.select("group"), "group", "left_semi"
        )
    )


def _find_candidate_group_pairs(
    groups: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each (``group``, ``other``) pair that passes the size and prefix filters once, excluding same-family pairs.

    With tokens ordered by the number of groups that contain them, two similar sets must share a token
    in their prefixes, where a set's prefix is its first ``may_lose(size) + 1`` tokens.
    """
    group_tokens = groups.select("group", F.explode("tokens").alias("token"))
    token_counts = (
        group_tokens.groupBy("token")
        .agg(F.count("*").alias("groups"))
        .filter("groups > 1")
    )
    shared_tokens = skew_aware_join(
        group_tokens, token_counts, "token", "inner"
    ).groupBy("group")
    shared_tokens = shared_tokens.agg(
        F.sort_array(F.collect_list(F.struct("groups", "token")))["token"].alias(
            "shared"
        )
    )

    def summarize_member(member: Column) -> Column:
        size = F.array_size(member["tokens"])
        intersection = F.array_intersect("shared", member["tokens"])
        return F.struct(size.cast("bigint").alias("size"), intersection.alias("held"))

    # Probe once per family, or once per group for groups without a family.
    probe_key = F.coalesce("family", "group").alias("kin")
    members = broadcast_or_shuffle_join(groups, shared_tokens, "group", "inner").select(
        probe_key, F.inline(F.transform("members", summarize_member))
    )
    prefix_length = (
        similarity.may_lose(F.col("size")) + 1 - (F.col("size") - F.array_size("held"))
    )
    prefixes = members.filter(prefix_length > 0).select(
        "kin", "size", F.explode(F.slice("held", 1, prefix_length)).alias("token")
    )
    probes = materialize(
        prefixes.groupBy("token", "kin").agg(
            F.min("size").alias("low"), F.max("size").alias("high")
        )
    )
    matches = skew_aware_join(
        probes,
        probes.toDF("token", "other_kin", "other_low", "other_high"),
        "token",
        "inner",
    )
    size_filter = similarity.reached(
        F.least("high", "other_high"), F.greatest("low", "other_low")
    )
    pairs = (
        matches.filter((F.col("kin") < F.col("other_kin")) & size_filter)
        .select("kin", "other_kin")
        .distinct()
    )
    group_lookup = groups.select(probe_key, "group")
    pairs = skew_aware_join(pairs, group_lookup, "kin", "inner")
    return skew_aware_join(
        pairs, group_lookup.toDF("other_kin", "other"), "other_kin", "inner"
    ).select("group", "other")


def _probe_candidate_groups(
    groups: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify each set against its own group and the candidate groups whose overlap upper bound meets the threshold."""
    candidates = _filter_candidate_groups(groups, similarity)

    def select_as_other(column: str) -> DataFrame:
        return candidates.selectExpr("group AS other", column).hint("merge")

    def passes_overlap_filter(query: Column) -> Column:
        upper_bound = F.array_size(F.array_intersect("tokens", query["tokens"]))
        return similarity.reached(
            upper_bound.cast("bigint"), F.array_size(query["tokens"]).cast("bigint")
        )

    query_groups = candidates.selectExpr("group", "members AS queries").hint("merge")
    pairs = skew_aware_join(
        _find_candidate_group_pairs(candidates, similarity), query_groups, "group"
    )
    pairs_with_tokens = skew_aware_join(pairs, select_as_other("tokens"), "other")
    filtered = pairs_with_tokens.select(
        "other",
        F.explode(F.array(F.filter("queries", passes_overlap_filter))).alias("queries"),
    )
    cross_group = skew_aware_join(
        filtered.filter("array_size(queries) > 0"), select_as_other("members"), "other"
    ).drop("other")
    within_group = groups.filter("family IS NULL AND array_size(members) > 1").select(
        "members"
    )
    schema = "set_id BIGINT, root BIGINT, links BIGINT, at_home BOOLEAN"
    return map_batches(
        cross_group.unionByName(within_group, allowMissingColumns=True),
        partial(_verify_candidates, similarity),
        schema,
    )


def _build_family_links(groups: DataFrame) -> DataFrame:
    without_tokens = F.arrays_zip("members.set_id", "members.copies")
    members = groups.filter("family IS NOT NULL").select(
        "family", F.inline(without_tokens)
    )
    totals = members.groupBy("family").agg(F.sum("copies").alias("total"))
    with_totals = skew_aware_join(members, totals, "family")
    return with_totals.selectExpr(
        "set_id", "family AS root", "total - copies AS links", "true AS at_home"
    )


def _find_components(links: DataFrame) -> DataFrame:
    """Find each linked set's ``component``. Groups are resolved locally, so only cross-group links need iteration."""
    local_root = F.coalesce(F.min(F.when(F.col("at_home"), F.col("root"))), "set_id")
    local_roots = materialize(links.groupBy("set_id").agg(local_root.alias("node")))
    cross_group_links = skew_aware_join(
        links.filter("NOT at_home"), local_roots.toDF("set_id", "src"), "set_id"
    )
    components = connected_components(
        skew_aware_join(cross_group_links, local_roots.toDF("root", "dst"), "root")
    )
    return skew_aware_join(local_roots, components, "node").selectExpr(
        "set_id", "coalesce(component, node) AS component"
    )


def _hash_shingles(
    texts: pa.StringArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.ids]
    # Zero-pad each text to complete a short text's only shingle and keep shingles from spanning texts.
    pad_width = shingle_words - 1
    word_counts = np.diff(words.offsets)
    padded = np.insert(word_hashes, np.repeat(words.offsets[1:], pad_width), 0)
    shingle_hashes = np.zeros(len(padded) - pad_width, np.uint64)
    for step in range(shingle_words):
        shingle_hashes ^= padded[step : step + len(shingle_hashes)]
        shingle_hashes *= _ODD_MULTIPLIER
        shingle_hashes ^= shingle_hashes >> np.uint64(32)
    shingle_counts = np.maximum(word_counts - pad_width, word_counts > 0)
    tokens = shingle_hashes[
        concat_ranges(sizes_to_offsets(word_counts + pad_width)[:-1], shingle_counts)
    ].view(np.int64)
    offsets = sizes_to_offsets(shingle_counts)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        tokens[start:stop].sort()
    distinct_mask = run_start_mask(tokens)
    distinct_mask[offsets[:-1][shingle_counts > 0]] = True
    return tokens[distinct_mask], sizes_to_offsets(segment_sums(distinct_mask, offsets))


def _compute_digests(tokens: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
    digests = b"".join(
        xxhash.xxh3_128_digest(tokens[start:stop])
        for start, stop in zip(offsets, offsets[1:])
    )
    return pa.StructArray.from_arrays(
        list(np.frombuffer(digests, np.int64).reshape(-1, 2).T), ["high", "low"]
    )


def _summarize_shingle_sets(
    similarity: SimilarityConfig, texts: pa.StringArray
) -> list[pa.Array | np.ndarray]:
    tokens, offsets = _hash_shingles(texts, similarity.shingle_words)
    sizes = np.diff(offsets)
    sketch_sizes = np.minimum(sizes, _SKETCH_TOKENS)
    sample_fraction = min(_PREFILTER_MARGIN * (1 - similarity.ratio), 1)
    sample_mask = tokens <= int(sample_fraction * (2**64 - 1)) - 2**63
    return [
        sizes,
        _compute_digests(tokens, offsets),
        list_array(
            tokens[concat_ranges(offsets[:-1], sketch_sizes)],
            sizes_to_offsets(sketch_sizes),
        ),
        list_array(
            tokens[sample_mask], sizes_to_offsets(segment_sums(sample_mask, offsets))
        ),
    ]


def _compute_full_shingle_sets(
    similarity: SimilarityConfig, texts: pa.StringArray
) -> list[pa.Array]:
    return [list_array(*_hash_shingles(texts, similarity.shingle_words))]


class _ShingleSets:
    """Shingle sets from one group, with their ``ids``, ``copies``, ``sizes`` and the set index of each token."""

    def __init__(self, members: pa.StructArray):
        self.ids = members.field("set_id").to_numpy()
        self.copies = members.field("copies").to_numpy()
        self.tokens, offsets = flat_values(members.field("tokens"))
        self.sizes = np.diff(offsets)
        self._owners = segment_ids(offsets)

    def incidence(self, vocabulary: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the set-by-token incidence matrix in column blocks. ``vocabulary`` must be sorted ascending."""
        indices = np.minimum(
            np.searchsorted(vocabulary, self.tokens), len(vocabulary) - 1
        )
        indices[vocabulary[indices] != self.tokens] = -1
        for start in range(0, len(vocabulary), _MATRIX_COLUMNS):
            matrix = np.zeros(
                (len(self.ids), min(_MATRIX_COLUMNS, len(vocabulary) - start)),
                np.float32,
            )
            in_block = (indices >= start) & (indices < start + _MATRIX_COLUMNS)
            matrix[self._owners[in_block], indices[in_block] - start] = 1
            yield matrix


def _verify_candidates(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = [
            _compute_links(
                similarity,
                _ShingleSets(members.values),
                _ShingleSets(queries.values) if queries.is_valid else None,
            )
            for queries, members in zip(batch["queries"], batch["members"])
        ]
        yield pa.record_batch(
            [np.concatenate(chunks) for chunks in zip(*links)], schema=_LINKS_SCHEMA
        )


def _compute_links(
    similarity: SimilarityConfig, members: _ShingleSets, probes: _ShingleSets | None
) -> tuple[np.ndarray, ...]:
    """Compare ``members`` with ``probes``, or with each other if it is None, and return the ``_LINKS_SCHEMA`` columns."""
    queries = probes or members
    vocabulary = np.unique(members.tokens)
    overlap = np.zeros((len(queries.ids), len(members.ids)), np.int64)
    for left, right in zip(
        queries.incidence(vocabulary), members.incidence(vocabulary)
    ):
        overlap += (left @ right.T).astype(np.int64)
    union_size = queries.sizes[:, None] + members.sizes - overlap
    adjacency = similarity.reached(overlap, union_size) & (
        queries.ids[:, None] != members.ids
    )
    ids, copies = members.ids, members.copies
    if probes:
        ids = np.concatenate([probes.ids, ids])
        copies = np.concatenate([probes.copies, copies])
        adjacency = np.pad(adjacency, [(0, len(members.ids)), (len(probes.ids), 0)])
        adjacency = adjacency | adjacency.T

    roots = np.arange(len(ids))
    while not np.array_equal(
        min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1), roots
    ):
        roots = min_roots[min_roots]
    has_link = adjacency.any(axis=1)
    return (
        ids[has_link],
        ids[roots[has_link]],
        adjacency[has_link] @ copies,
        np.full(has_link.sum(), probes is None),
    )
