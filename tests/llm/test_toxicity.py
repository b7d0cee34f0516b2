import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from panelworks.llm import toxicity
from panelworks.llm.ragged import split_words
from panelworks.llm.spelling import FuzzyWordMatcher
from panelworks.llm.string_kernel import Landmarks, SubsequenceKernel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    records,
    table,
    with_conflicting_columns,
)

# Mild insults inserted into synthetic sentences for these tests.
INSULTS = ["nitwit", "blockhead", "dimwit", "buffoon"]
LABELLED_SCHEMA = "text STRING, toxic INT"


def generate_toxic_text(seed, num_words, insult):
    words = generate_text(seed, num_words).split()
    words.insert(random.Random(seed).randrange(num_words), insult)
    return " ".join(words)


def score_texts(spark, model, texts):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "Score"
    )
    return [row["score"] for row in records(toxicity.score_toxicity(docs_df, model))]


@pytest.fixture(scope="module", params=[8, 150], ids=["sentences", "documents"])
def model(request, spark):
    toxic_rows = [
        (generate_toxic_text(seed, request.param, INSULTS[seed % 4]), 1)
        for seed in range(60)
    ]
    clean_rows = [(generate_text(seed, request.param), 0) for seed in range(60, 260)]
    return toxicity.fit_toxicity(
        table(
            spark,
            LABELLED_SCHEMA,
            [*toxic_rows, *clean_rows, (None, 0), ("", 0), ("nitwit", None)],
        )
    )


@pytest.fixture(scope="module")
def mixed_model(spark):
    """Train a model on texts of 8 to 12,000 words. Some long texts labelled clean contain a word from ``INSULTS``."""
    toxic_rows = [
        (generate_toxic_text(seed, 8 + seed, INSULTS[seed % 4]), 1)
        for seed in range(120)
    ]
    clean_rows = [(generate_text(seed, 8 + seed % 200), 0) for seed in range(200, 500)]
    long_clean_rows = [
        (
            ". ".join(
                generate_toxic_text(seed + part, 4000, "buffoon") for part in range(3)
            ),
            0,
        )
        for seed in (700, 710)
    ]
    return toxicity.fit_toxicity(
        table(spark, LABELLED_SCHEMA, [*toxic_rows, *clean_rows, *long_clean_rows])
    )


def test_kernel_matches_brute_force_subsequence_enumeration():
    def compute_features(word):
        padded, weights = f"^{word}$", Counter()
        for indices in itertools.combinations(range(len(padded)), 3):
            if (skipped := indices[-1] - indices[0] - 2) <= 3:
                weights["".join(padded[index] for index in indices)] += 0.6**skipped
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    landmark_words = ["nitwit", "aaaa", "жира"]
    words = ["nitwit", "nittwit", "a", "aaaaaaaaa", "жиxра", "other"]
    expected = [
        sum(
            w * compute_features(b).get(key, 0)
            for key, w in compute_features(a).items()
        )
        ** 2
        for a in words
        for b in landmark_words
    ]
    landmarks = Landmarks(
        landmark_words, SubsequenceKernel(length=3, max_skipped=3, decay=0.6, degree=2)
    )
    assert landmarks.matrix(words).ravel().tolist() == pytest.approx(expected, abs=1e-6)
    whitened = landmarks.matrix(landmark_words) @ landmarks.whitening()
    assert whitened @ whitened.T == pytest.approx(
        landmarks.matrix(landmark_words), abs=1e-5
    )


@pytest.mark.parametrize("growth", [0, 0.3])
def test_false_positive_rate_is_equal_for_short_and_long_texts(growth):
    sizes = np.repeat([100, 100_000], 10_000)
    margins = np.random.default_rng(1).normal(growth * np.log2(sizes), 0.3)
    threshold = toxicity.Border.fit(margins, sizes, false_alarms=0.02)
    assert (margins > threshold.at(sizes)).reshape(2, -1).mean(axis=1) == pytest.approx(
        [0.02, 0.02], abs=0.005
    )
    assert threshold.at(np.array([10**9])) == threshold.at(sizes[-1:])


def test_classifies_unseen_texts(spark, model):
    assert (
        min(
            score_texts(
                spark,
                model,
                [
                    generate_toxic_text(seed, 100, INSULTS[seed % 4])
                    for seed in range(500, 540)
                ],
            )
        )
        >= 0.7
    )
    assert (
        max(
            score_texts(
                spark, model, [generate_text(seed, 100) for seed in range(600, 700)]
            )
        )
        < 0.7
    )


def test_detects_single_insult_regardless_of_text_length(spark, mixed_model):
    clean_texts = [generate_text(900, num_words) for num_words in (40, 1500, 15_000)]
    assert (
        len(clean_texts[-1]) > 100_000
        and max(score_texts(spark, mixed_model, clean_texts)) < 0.7
    )
    assert (
        min(
            score_texts(
                spark,
                mixed_model,
                [f"{text}. Ka {word}." for text in clean_texts for word in INSULTS[:3]],
            )
        )
        >= 0.7
    )


def test_detects_insults_obfuscated_by_separators_and_extra_characters(spark, model):
    obfuscated_insults = [
        "n i t w i t",
        "D.I.M.W.I.T",
        "buf-foon",
        "block3head",
        "blockkhead",
        "bufffoon",
        "blockxhead",
    ]
    assert (
        min(
            score_texts(
                spark,
                model,
                [generate_toxic_text(1, 30, insult) for insult in obfuscated_insults],
            )
        )
        >= 0.7
    )


def test_detects_insults_split_by_whitespace(spark, model):
    # Synthetic obfuscations created for this test.
    split_insults = [
        f"{word[:index]} {word[index:]}"
        for word in INSULTS
        for index in range(1, len(word))
    ]
    obfuscated_insults = [
        *split_insults,
        "bl oc kh ea d",
        "dim. Wit",
        "buf - 3 - foon",
        "nit\nwit",
        "blo ckx head",
    ]
    assert (
        min(
            score_texts(
                spark,
                model,
                [generate_toxic_text(1, 30, insult) for insult in obfuscated_insults],
            )
        )
        >= 0.7
    )
    assert (
        min(
            score_texts(
                spark,
                model,
                ["ka " * num_words + "ni tw it" for num_words in range(20, 26)],
            )
        )
        >= 0.7
    )


def test_fuzzy_matcher_respects_max_skipped_and_text_boundaries():
    texts = pa.array(
        [
            "so ni tw it",
            "nit",
            "wit",
            "",
            "nitwit",
            "unit xxx wits",
            "nit xxxx wit",
            "жи ра",
        ]
    )
    starts, lengths = FuzzyWordMatcher(["nitwit", "жира"], max_skipped=3).runs(
        split_words(texts)
    )
    assert list(zip(starts, lengths)) == [(1, 3), (7, 3), (13, 2)]


def test_scores_edge_case_long_and_duplicate_texts(spark, model):
    long_text = generate_text(1, 300_000).replace(".", "")
    *clean_scores, toxic_score, duplicate_score = score_texts(
        spark,
        model,
        [*EDGE_CASE_TEXTS, "x" * 5_000_000, long_text, *[f"{long_text} nitwit"] * 2],
    )
    assert (
        all(0 <= score < 0.7 for score in clean_scores)
        and 0.7 <= toxic_score == duplicate_score <= 1
    )


def test_empty_or_single_class_training_data_flags_nothing(spark):
    for examples in ([], [("nitwit", 1)], [(None, 1), ("", 0)]):
        untrained_model = toxicity.fit_toxicity(table(spark, LABELLED_SCHEMA, examples))
        assert (
            score_texts(spark, untrained_model, []) == []
            and max(score_texts(spark, untrained_model, ["nitwit", None])) < 0.7
        )


def test_sample_size_is_capped_per_label(spark):
    docs_df = documents(
        spark,
        [
            *((doc_id, f"text {doc_id}") for doc_id in range(40)),
            (0, "text 0"),
            (None, "no id"),
        ],
    )
    labels = [
        *((doc_id, int(doc_id < 2)) for doc_id in range(39)),
        (0, 0),
        (39, None),
        (None, 1),
    ]
    sample_df = toxicity.labelled_sample(
        docs_df, table(spark, "doc_id BIGINT, toxic INT", labels), per_label=5
    )
    assert Counter(row["toxic"] for row in records(sample_df)) == {True: 2, False: 5}
    with pytest.raises(ValueError, match="max_examples"):
        toxicity.fit_toxicity(sample_df, max_examples=6)
