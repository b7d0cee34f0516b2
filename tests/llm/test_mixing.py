import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from panelworks.llm import mixing
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    records,
    with_conflicting_columns,
    split_words,
)

WEIGHTS = mixing.cyclic_weights(5, 2, 1)


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        sources_over_cap = [
            source for source in weights if scale * weights[source] > 2 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def assert_meets_targets(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(len(split_words(row["text"])) for row in group)
        for source, group in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        group = rows_by_source[source]
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in group
        )
        assert abs(sum(row["taken"] for row in group) - target) <= max(
            row["size"] for row in group
        )
        full_copies = target // max(sizes[source], 1)
        assert {row["copies"] for row in group if row["size"]} <= {
            full_copies,
            min(full_copies + 1, 2),
        }
    assert all(
        row["taken"] == row["copies"] * len(split_words(row["text"])) for row in rows
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    sources = rng.choices(
        ["big", "Zed", "src10", "src2", "é", "😀", "～", None],
        [9, 1, 2, 3, 1, 2, 3, 2],
        k=1200,
    )
    return [
        (doc_id, "w " * int(rng.lognormvariate(4, 1)), None, source)
        for doc_id, source in enumerate(sources)
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_sampled_sizes_approximate_capped_targets(spark, corpus):
    assert_meets_targets(
        records(mixing.mix_sources(documents(spark, corpus), WEIGHTS, volume=1.5))
    )


def test_sampling_depends_on_seed_not_partitioning(spark, corpus, settings):
    def get_copy_counts(rows, partitions, seed):
        settings({"spark.sql.shuffle.partitions": str(partitions)})
        mixed_df = mixing.mix_sources(
            documents(spark, rows, partitions), WEIGHTS, 1.5, seed=seed, keep=["doc_id"]
        )
        return {row["doc_id"]: row["copies"] for row in records(mixed_df)}

    assert (
        get_copy_counts(corpus, 1, seed=0)
        == get_copy_counts(corpus[::-1], 7, seed=0)
        != get_copy_counts(corpus, 1, seed=1)
    )


def test_sample_has_fixed_size_and_unequal_inclusion_probabilities(spark):
    docs_df = documents(
        spark,
        [(doc_id, "four words each time", None, "only") for doc_id in range(4000)],
    )
    mixed_df = mixing.mix_sources(
        docs_df,
        mixing.named_weights({"only": 1}),
        volume=0.4,
        preference=F.col("doc_id") % 2,
    )
    sample_counts = Counter(
        row["doc_id"] % 2 for row in records(mixing.explode_copies(mixed_df))
    )
    assert sample_counts.total() == 1600
    assert (sample_counts[0] / 2000, sample_counts[1] / 2000) == pytest.approx(
        (0.2, 0.6), abs=0.03
    )


def test_drops_unweighted_sources_and_caps_at_max_copies(spark):
    docs_df = documents(
        spark, [(1, "a b", None, "wanted"), (2, "c d", None, "other"), (3, "e")]
    )
    mixed_df = mixing.mix_sources(
        docs_df, mixing.named_weights({"wanted": 1}), volume=10, max_copies=3
    )
    assert [row["doc_id"] for row in records(mixing.explode_copies(mixed_df))] == [
        1,
        1,
        1,
    ]


def test_handles_edge_case_long_and_duplicate_rows(spark):
    edge_cases = [(None, text, None, "odd") for text in EDGE_CASE_TEXTS]
    rows = [
        *edge_cases,
        (1, "w " * 200_000, None, "long"),
        (2, None, None, "blank"),
        *[(3, "w " * 1000, None, None)] * 500,
    ]
    mixed_rows = records(
        mixing.mix_sources(
            with_conflicting_columns(documents(spark, rows), "Size", "rank", "band"),
            WEIGHTS,
            1.5,
        )
    )
    assert_meets_targets(mixed_rows)
    assert (
        len(mixed_rows) == len(rows)
        and mixed_rows[0]["rank"] == "mine"
        and "Size" not in mixed_rows[0]
    )


def test_handles_empty_input(spark):
    assert records(mixing.mix_sources(documents(spark, []), WEIGHTS)) == []
