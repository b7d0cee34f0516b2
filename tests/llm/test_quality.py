from collections import Counter

import pytest

from panelworks.llm import quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    records,
    table,
    with_conflicting_columns,
    split_words,
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_indices),
        len(lines),
    ]


def generate_tabular_text(seed):
    return "| ".join(generate_text(seed, 80).split())


def test_counts_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "c a b",
        "c",
        "x x x x",
        "<a> #1 $%& *|",
        generate_text(1, 300_000).replace(". ", ".\n"),
    ]
    rows = records(
        quality.with_text_counts(documents(spark, enumerate(texts), partitions=1))
    )
    assert [[row[name] for name in quality.COUNT_COLUMNS] for row in rows] == [
        reference_counts(text) for text in texts
    ]


def test_base_rules_at_boundary_values(spark):
    def build_text(num_distinct, num_repeated):
        return " ".join(
            [
                *(f"word{index:02}" for index in range(num_distinct)),
                *["repeat"] * num_repeated,
            ]
        )

    docs_df = documents(
        spark,
        enumerate(
            [
                build_text(49, 0),
                build_text(50, 0),
                build_text(30, 30),
                build_text(29, 31),
                None,
            ]
        ),
    )
    results = collect_by_id(quality.evaluate_quality(docs_df))
    assert [results[doc_id]["base_failed"] for doc_id in range(5)] == [
        True,
        False,
        False,
        True,
        True,
    ]
    assert not any(row["kept"] for row in results.values() if row["base_failed"])


@pytest.mark.usefixtures("no_broadcasts")
def test_thresholds_adapt_to_each_source(spark):
    news_rows = [
        (seed, generate_text(seed, 80), "north", "news") for seed in range(400)
    ]
    tabular_rows = [
        (seed, generate_tabular_text(seed), "north", None) for seed in range(400, 510)
    ]
    probe_rows = [
        (-1, generate_tabular_text(0), "north", "news"),
        (-2, generate_tabular_text(0), "north", None),
    ]
    small_group_rows = [
        (-3, generate_tabular_text(0), "north", "blog"),
        (-4, generate_tabular_text(0), None, None),
        (-5, generate_text(0, 80), None, "blog"),
    ]
    results = collect_by_id(
        quality.evaluate_quality(
            documents(spark, news_rows + tabular_rows + probe_rows + small_group_rows)
        )
    )
    assert {doc_id for doc_id, row in results.items() if not row["kept"]} == {
        -1,
        -3,
        -4,
    }
    assert "symbols" in results[-1]["broken_rules"]


def test_merging_sketches_preserves_accuracy(spark):
    rules = [
        quality.QualityRule(
            "size", "n_words", tail=0.9, stretch=0, slack=0, two_sided=True
        )
    ]
    sizes_df = table(
        spark,
        "n_words INT, lang STRING, source STRING",
        [(size,) for size in range(1, 2001)],
    )
    sketches = [
        quality.sketch_signals(sizes_df.filter(predicate), rules)
        for predicate in ("n_words < 700", "n_words >= 700")
    ]
    [merged] = records(
        quality.compute_adaptive_limits(sketches[0].unionByName(sketches[1]), rules)
    )
    assert [merged] == records(
        quality.compute_adaptive_limits(quality.sketch_signals(sizes_df, rules), rules)
    )
    assert dict(merged["limits"])["size"] == pytest.approx(
        {"low": 200, "high": 1800}, rel=0.011
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, generate_text(1, 80))] * 3),
        "KEPT",
        "n_words",
        "limits",
        "origin",
    )
    result_df = quality.evaluate_quality(docs_df)
    assert [
        (row["kept"], row["n_words"], row["limits"]) for row in records(result_df)
    ] == [(True, 80, "mine")] * 3
    assert "KEPT" not in result_df.columns


def test_handles_empty_input(spark):
    assert records(quality.evaluate_quality(documents(spark, []))) == []
