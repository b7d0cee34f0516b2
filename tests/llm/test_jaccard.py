import random
import string
from collections import Counter
from fractions import Fraction

import pytest

from panelworks.llm import jaccard
from panelworks.llm.jaccard import SimilarityConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
    records,
    with_conflicting_columns,
    split_words,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_similarity_join(rows, config):
    def get_shingles(text):
        words = split_words((text or "").translate(ASCII_LOWERCASE_MAP))
        size = config.shingle_words
        return {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, bool(words)))
        }

    shingle_sets = [get_shingles(text) for _, text in rows]
    threshold = Fraction(str(config.threshold))
    neighbors = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and len(a & b) >= threshold * len(a | b)
        }
        for i, a in enumerate(shingle_sets)
    ]
    expected = Counter()
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[j] for j in frontier)) - visited
        member_ids = [rows[j][0] for j in visited if rows[j][0] is not None]
        expected[
            doc_id,
            len(shingle_sets[i]),
            min(member_ids, default=None),
            len(neighbors[i]),
        ] += 1
    return expected


def run_similarity_join(docs_df, config):
    return Counter(
        tuple(row.values())
        for row in records(jaccard.similar_documents(docs_df, config))
    )


@pytest.fixture(scope="module")
def corpus():
    """Generate near-duplicate clusters, a sliding-window chain, texts with a shared prefix and tiny-vocabulary texts."""
    rng = random.Random(11)
    shared_prefix = generate_text("passage", 60)
    chain_words = generate_text("road", 200).split()
    texts = [
        apply_random_edits(generate_text(cluster, 40 + 10 * cluster), seed, seed % 4)
        for cluster in range(12)
        for seed in range(8)
    ]
    texts += [
        apply_random_edits(generate_text("crowd", 150), seed, 1) for seed in range(90)
    ]
    texts += [" ".join(chain_words[start : start + 90]) for start in range(0, 100, 3)]
    texts += [f"{shared_prefix} {generate_text(seed, seed % 15)}" for seed in range(45)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 0.9),
        SimilarityConfig(5, 0.8, group_sets=4),
        SimilarityConfig(1, 0.3, group_tokens=900),
        SimilarityConfig(2, 1.0),
    ],
    ids=str,
)
def test_components_and_link_counts_match_brute_force(spark, corpus, similarity):
    assert run_similarity_join(
        documents(spark, corpus), similarity
    ) == reference_similarity_join(corpus, similarity)


def test_links_large_near_duplicate_cluster_without_pair_explosion(spark, saved_sizes):
    near_duplicates = [
        (seed, apply_random_edits(generate_text("crowd", 400), seed, 1))
        for seed in range(3000)
    ]
    result = run_similarity_join(
        documents(spark, near_duplicates), SimilarityConfig(3, 0.9, group_sets=16)
    )
    assert {
        (component_id, link_count) for _, _, component_id, link_count in result
    } == {(0, len(near_duplicates) - 1)}
    assert max(saved_sizes) < 2 * len(near_duplicates)


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        "a b c d e f g h i j",
        "a b c d e f g h i",
        "k l m n o p q r s",
        "k l m n o p q r",
    ]
    rows = collect_by_id(
        jaccard.similar_documents(
            documents(spark, enumerate(texts)), SimilarityConfig(1, 0.9)
        )
    )
    assert [rows[doc_id]["component_id"] for doc_id in range(4)] == [0, 0, 2, 3]


def test_handles_edge_case_long_and_duplicate_rows(spark):
    long_text = generate_text(1, 280_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (None, "ONE"),
        (None, "alone"),
        (7, "one"),
        (40, "école"),
        (41, "École"),
    ]
    rows += [
        (50, "again"),
        (50, "again"),
        (61, long_text),
        (60, apply_random_edits(long_text, 1, 100)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "size", "digest", "identity", "tokens", "component_id"
    )
    assert run_similarity_join(
        docs_df, SimilarityConfig(3, 0.9)
    ) == reference_similarity_join(rows, SimilarityConfig(3, 0.9))


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(1, 200)
    rows = [
        (3, text),
        (2, apply_random_edits(text, 1, 1)),
        (2, apply_random_edits(text, 1, 1)),
        (None, text),
        (2, "other"),
        (4, None),
        (5, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "stays", "identity")
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        (row["doc_id"], row["text"]) for row in records(deduplicated_df)
    ) == Counter([rows[1], *rows[4:]])


def test_handles_empty_input(spark):
    assert not run_similarity_join(documents(spark, []), SimilarityConfig())
