import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from panelworks.llm import language
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    records,
    with_conflicting_columns,
)

TRAINING_ROWS = [
    (seed, generate_text(seed, 60, lang), lang)
    for lang in SYLLABLES
    for seed in range(10)
]


def reference_bits(training_texts, text, order):
    counts_by_context = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for index, byte in enumerate(data):
            for context_length in range(min(order, index) + 1):
                counts_by_context[data[index - context_length : index]][byte] += 1
    bits, data = 0.0, text.encode()
    for index, byte in enumerate(data):
        excluded = set()
        for context_length in range(min(order, index), -1, -1):
            if byte_counts := counts_by_context.get(
                data[index - context_length : index]
            ):
                total = len(byte_counts) + sum(
                    count
                    for symbol, count in byte_counts.items()
                    if symbol not in excluded
                )
                bits -= math.log2(byte_counts.get(byte, len(byte_counts)) / total)
                if byte in byte_counts:
                    break
                excluded |= byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module", params=[2_000_000, 20], ids=["in_memory", "stored"])
def bound(request):
    return request.param


@pytest.fixture(scope="module")
def model(spark, bound):
    training_df = documents(
        spark, [*TRAINING_ROWS, (1, None, "west"), (2, "", "west"), (3, "unlabelled")]
    )
    return language.fit_languages(training_df, max_ngrams=bound)


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_implementation(spark, order):
    fitted_model = language.fit_languages(documents(spark, TRAINING_ROWS), order)
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        generate_text(99, 30, "south"),
        generate_text(98, 5, "east") + generate_text(97, 5),
    ]
    expected = [
        reference_bits([row[1] for row in TRAINING_ROWS if row[2] == lang], text, order)
        for text in texts
        for lang in sorted(SYLLABLES)
    ]
    assert fitted_model.code_lengths(pa.array(texts)).ravel().tolist() == pytest.approx(
        expected
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_model_exceeding_max_ngrams_preserves_all_counts(spark, no_broadcasts, order):
    fitted_model = language.fit_languages(
        documents(spark, TRAINING_ROWS), order, max_ngrams=30
    )
    assert fitted_model.common.bits.size <= 30
    texts = [
        *EDGE_CASE_TEXTS[6:],
        generate_text(99, 30, "south"),
        generate_text(98, 5, "east") + generate_text(97, 5),
        generate_text(96, 9),
    ]
    rows = records(
        language.identify_languages(documents(spark, enumerate(texts)), fitted_model)
    )
    assert len(rows) == len(texts)
    for row in rows:
        bits, lang = min(
            (
                reference_bits(
                    [example[1] for example in TRAINING_ROWS if example[2] == lang],
                    row["text"],
                    order,
                ),
                lang,
            )
            for lang in SYLLABLES
        )
        assert (row["lang_pred"], row["bits_per_byte"]) == (
            lang,
            pytest.approx(bits / len(row["text"].encode())),
        )


@pytest.mark.parametrize("max_ngrams", [2_000_000, 300])
def test_identifies_language_of_unseen_texts(spark, max_ngrams):
    fitted_model = language.fit_languages(
        documents(spark, TRAINING_ROWS), max_ngrams=max_ngrams
    )
    unseen_df = documents(
        spark,
        [
            (seed, generate_text(seed, 4, lang), lang)
            for lang in SYLLABLES
            for seed in range(100, 130)
        ],
    )
    assert all(
        row["lang_pred"] == row["lang"]
        for row in records(language.identify_languages(unseen_df, fitted_model))
    )


def test_handles_edge_case_long_and_duplicate_rows(spark, model):
    mostly_east_text = (
        generate_text(1, 20_000) + " " + generate_text(1, 300_000, "east")
    )
    texts = [None, "", "12 34 -- !!", "😀", mostly_east_text, "rasol", "rasol"]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text, "north") for text in texts]),
        "SCORE",
        "lang_pred",
    )
    rows = records(language.identify_languages(docs_df, model))
    assert [row["lang_pred"] for row in rows] == [
        "und",
        "und",
        "und",
        "und",
        "east",
        "south",
        "south",
    ]
    assert [row["score"] for row in rows] == pytest.approx(
        [0, 0, 0, 0, 1, 1, 1], abs=0.01
    )
    assert model.languages == sorted(SYLLABLES) and rows[0]["carried"] == "mine"


def test_breaks_ties_alphabetically(spark, bound):
    tied_df = documents(spark, [(1, "same text", "zz"), (2, "same text", "aa")])
    rows = records(
        language.identify_languages(
            tied_df, language.fit_languages(tied_df, max_ngrams=bound)
        )
    )
    assert {(row["lang_pred"], row["score"]) for row in rows} == {("aa", 0.5)}


def test_handles_empty_input(spark, model):
    empty_df = documents(spark, [])
    assert records(language.identify_languages(empty_df, model)) == []
    [row] = records(
        language.identify_languages(
            documents(spark, [(1, "text")]), language.fit_languages(empty_df)
        )
    )
    assert (row["lang_pred"], row["score"]) == ("und", 0)
