"""Tests for the built-in corpus jobs and the corpus pipeline on the sample tables."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from panelworks.llm import queries, queries_sql
from tests.compare import assert_tables_equal, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.llm.test_mixing import assert_meets_targets
from tests.llm.test_quality import reference_counts
from tests.llm.test_sharding import assert_balanced_and_contiguous


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.01"


def stored(data_dir, table_name):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    }


def join_documents(result_df, data_dir):
    docs_by_id = stored(data_dir, "documents")
    rows = records(result_df)
    assert sorted(row["doc_id"] for row in rows) == sorted(docs_by_id)
    return [docs_by_id[row["doc_id"]] | row for row in rows]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.mark.parametrize(
    "name", ["nearest_embeddings", "similar_documents", "archived_pages"]
)
def test_job_matches_reference_sql(spark, sample, name):
    expected = run_sql(getattr(queries_sql, name.upper()), sample)
    assert_tables_equal(getattr(queries, name)(spark, sample).toArrow(), expected)


def test_tokens_match_tiktoken_and_are_all_packed(spark, sample, library_encode):
    rows = join_documents(queries.token_round_trip(spark, sample), sample)
    for row in rows:
        ids = library_encode(row["text"])
        assert (
            row["ids_sha256"]
            == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        )
        assert (row["n_tokens"], row["decoded_sha256"]) == (
            len(ids),
            hashlib.sha256(row["text"].encode()).hexdigest(),
        )
    packed_lengths = [
        row["n_tokens"] for row in records(queries.packed_sequences(spark, sample))
    ]
    assert (
        sum(packed_lengths)
        == sum(row["n_tokens"] + 1 for row in rows)
        > 0.99 * 2048 * len(packed_lengths)
    )


def test_quality_verdicts_match_labels(spark, sample):
    labels = stored(sample, "labels")
    rows = join_documents(queries.quality_verdicts(spark, sample), sample)
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert all(
        [row[name] for name in count_columns] == reference_counts(row["text"])[:5]
        for row in rows
    )
    labeled_rows = [
        row for row in rows if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert (
        np.mean(
            [row["kept"] == labels[row["doc_id"]]["quality"] for row in labeled_rows]
        )
        > 0.98
    )


def test_mixing_and_sharding_are_correct_without_python_workers(
    spark, sample, monkeypatch
):
    plans, dataframe_class = [], type(spark.range(0))
    original_observe = dataframe_class.observe

    def spy_observe(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_observe(df, *args)

    monkeypatch.setattr(dataframe_class, "observe", spy_observe)
    assert_meets_targets(join_documents(queries.source_mix(spark, sample), sample))
    assert_balanced_and_contiguous(
        join_documents(queries.document_shards(spark, sample), sample), 8
    )
    assert plans and not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )


def test_language_accuracy_on_held_out_documents(spark, sample):
    rows = join_documents(queries.language_predictions(spark, sample), sample)
    assert all(
        row["held_out"] == is_held_out(row["doc_id"]) and 0 <= row["score"] <= 1
        for row in rows
    )
    assert (
        np.mean([row["lang_pred"] == row["lang"] for row in rows if row["held_out"]])
        > 0.98
    )


def test_toxicity_error_rates_on_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scored = collect_by_id(queries.toxicity_scores(spark, data_dir))
    held_out = [
        row for row in stored(data_dir, "labels").values() if is_held_out(row["doc_id"])
    ]
    predictions_by_label = [
        [
            scored[row["doc_id"]]["predicted"]
            for row in held_out
            if row["toxic"] == label
        ]
        for label in (0, 1)
    ]
    assert (
        np.mean(predictions_by_label[0]) < 0.02
        and np.mean(predictions_by_label[1]) > 0.85
    )


def test_held_out_labels_and_languages_do_not_leak_into_training(
    spark, data_root, tmp_path
):
    data_dir = f"{data_root}/sf0.001"
    held_out_predicate = "crc32(string(doc_id)) % 3 = 1"
    corrupted_columns = {
        "documents": ["text", f"if({held_out_predicate}, 'xx', lang) AS lang"],
        "labels": [f"if({held_out_predicate}, 1, toxic) AS toxic"],
    }
    for table_name, columns in corrupted_columns.items():
        corrupted_df = queries.read_corpus_table(
            spark, data_dir, table_name
        ).selectExpr("doc_id", *columns)
        corrupted_df.repartition(3).write.parquet(f"{tmp_path}/{table_name}.parquet")
    for job in (queries.language_predictions, queries.toxicity_scores):
        assert collect_by_id(job(spark, str(tmp_path))) == collect_by_id(
            job(spark, data_dir)
        )


def test_each_stage_processes_previous_stage_output(spark, library_encode):
    valid_rows = [
        (doc_id, generate_text(doc_id, 120, lang), lang, lang)
        for doc_id, lang in enumerate(["north", "south"] * 30)
    ]
    dirty_rows = [
        *((100 + index, text) for index, text in enumerate(EDGE_CASE_TEXTS)),
        (200, " ".join(map(str, range(1000, 1100))), "north", "north"),
        (201, "### ".join(generate_text(201, 120).split()), "north", "north"),
        *[
            valid_rows[0],
            (None, *valid_rows[1][1:]),
            (202, apply_random_edits(valid_rows[2][1], 1, 1), None, None),
        ],
    ]
    docs_df = with_conflicting_columns(
        documents(spark, valid_rows + dirty_rows),
        "score",
        "kept",
        "size",
        "copies",
        "identity",
        "token_ids",
    )
    id_counts_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, "")
        assert result_df.dtypes == docs_df.dtypes
        docs_df = spark.createDataFrame(result_df.toArrow())
        id_counts_by_stage.append(Counter(row["doc_id"] for row in records(docs_df)))

    after_language_id, after_quality, after_dedup, after_mixing = id_counts_by_stage
    assert 201 in after_language_id and not {100, 101, 200} & after_language_id.keys()
    assert after_quality == Counter([*range(60), 0, None, 202])
    assert after_dedup == Counter(range(60))
    assert after_mixing == {doc_id: 2 - doc_id % 2 for doc_id in range(60)}
    encoded = records(corpus_pipeline.STAGES[-1][1](spark, docs_df, ""))
    assert len(encoded) == 90 and all(
        row["token_ids"] == library_encode(valid_rows[row["doc_id"]][1])
        for row in encoded
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", {3: 2, 4: 1, None: 1}),
        ("quality_rules", {3: 2, 4: 1, None: 1}),
        ("near_duplicates", {0: 1, 1: 2, 2: 1, 3: 1, 4: 1, None: 1}),
        ("source_mixing", {3: 4, 4: 1, None: 2}),
        ("bpe_encoding", {0: 1, 1: 2, 2: 1, 3: 2, 4: 1, None: 1}),
    ],
)
def test_each_stage_handles_unlabeled_edge_case_rows_and_empty_input(
    spark, name, expected
):
    blank_rows = [(0, None), (1, ""), (1, ""), (2, " \n")]
    text_rows = [
        *[(3, generate_text(3, 90), None, "a")] * 2,
        (None, generate_text(5, 90), None, "a"),
        (4, generate_text(4, 20_000)),
    ]
    conflicting_columns = (
        "score",
        "kept",
        "size",
        "copies",
        "identity",
        "digest",
        "token_ids",
        "n_tokens",
    )
    docs_df = with_conflicting_columns(
        documents(spark, blank_rows + text_rows), *conflicting_columns
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = records(stage(spark, docs_df, ""))
    assert Counter(row["doc_id"] for row in rows) == expected
    assert {
        row[column]
        for row in rows
        for column in (*conflicting_columns[:-2], "carried", "row")
    } == {"mine"}
    assert records(stage(spark, docs_df.limit(0), "")) == []


def test_drops_documents_with_tied_language_scores(spark):
    tied_df = documents(spark, [(1, "same text", "aa"), (2, "same text", "zz")])
    assert records(corpus_pipeline.keep_identified(spark, tied_df, "")) == []


def test_pipeline_runs_on_sample_and_empty_tables(spark, data_root, tmp_path):
    copy_counts = Counter(
        row["doc_id"]
        for row in records(corpus_pipeline.run(spark, f"{data_root}/sf0.001"))
    )
    assert len(copy_counts) > 100 and set(copy_counts.values()) == {1, 2}
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert records(corpus_pipeline.run(spark, str(tmp_path))) == []
