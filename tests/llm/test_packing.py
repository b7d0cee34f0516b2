import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from panelworks.llm import packing
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    records,
    table,
    with_conflicting_columns,
)

TOKENIZED_SCHEMA = "doc_id BIGINT, token_ids ARRAY<INT>"


def unpack_sequences(packed_df, layout):
    tokens_by_doc = defaultdict(list)
    for segment in sorted(
        records(packing.unpack_segments(packed_df, layout)),
        key=lambda row: row["doc_offset"],
    ):
        assert segment["doc_offset"] == len(tokens_by_doc[segment["doc_id"]])
        tokens_by_doc[segment["doc_id"]] += segment["token_ids"]
    return tokens_by_doc


@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_best_fit_selects_fullest_bin_with_enough_space(case):
    capacity, sizes = case
    free_space = []
    for size, bin_index in zip(sizes, packing.best_fit(sizes, capacity), strict=True):
        if max(free_space, default=0) < size:
            free_space.append(capacity)
        assert free_space[bin_index] == min(
            space for space in free_space if space >= size
        )
        free_space[bin_index] -= size


def test_matrices_lengths_and_positions_match_hand_computed_values(spark, tmp_path):
    layout = packing.SequenceLayout(end_id=99, length=6)
    docs_df = table(
        spark,
        TOKENIZED_SCHEMA,
        [(1, [11]), (2, list(range(20, 28))), (3, [31, 32, 33])],
        partitions=1,
    )
    packed = (
        packing.pack_tokens(docs_df, layout, str(tmp_path / "out"))
        .orderBy("sequence_id")
        .toArrow()
    )
    assert layout.matrix(packed["input_ids"].combine_chunks()).tolist() == [
        [20, 21, 22, 23, 24, 25],
        [31, 32, 33, 99, 11, 99],
        [26, 27, 99, 99, 99, 99],
    ]
    assert layout.matrix(packed["position_ids"].combine_chunks()).tolist() == [
        [0, 1, 2, 3, 4, 5],
        [0, 1, 2, 3, 0, 1],
        [0, 1, 2, 0, 0, 0],
    ]
    assert packed["cu_seqlens"].to_pylist() == [[0, 6], [0, 4, 6], [0, 3]]
    assert packed["doc_ids"].to_pylist() == [[2], [3, 1], [2]]
    assert packed["doc_offsets"].to_pylist() == [[0], [0, 0], [6]]


@pytest.mark.parametrize("end_id", [50_000, 200_000])
def test_packing_is_lossless_dense_and_splits_only_oversized_documents(
    spark, tmp_path, settings, end_id
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(1)
    layout = packing.SequenceLayout(end_id, length=64, pool_tokens=8_000)
    tokens_by_doc = {
        doc_id: rng.choices(range(end_id), k=int(rng.expovariate(1 / 45)))
        for doc_id in range(1500)
    }
    packed_df = packing.pack_tokens(
        table(spark, TOKENIZED_SCHEMA, tokens_by_doc.items()),
        layout,
        str(tmp_path / "out"),
    )
    assert unpack_sequences(packed_df, layout) == {
        doc_id: [*ids, end_id] for doc_id, ids in tokens_by_doc.items()
    }
    rows = records(packed_df)
    assert sum(len(row["doc_ids"]) for row in rows) == sum(
        len(ids) // 64 + 1 for ids in tokens_by_doc.values()
    )
    assert np.mean([row["n_tokens"] for row in rows]) > 0.97 * 64
    assert len({row["sequence_id"] for row in rows}) == len(rows)


def test_handles_edge_case_and_long_texts(spark, tmp_path, vocabulary, library_encode):
    layout = packing.SequenceLayout(len(vocabulary.tokens), length=128)
    texts = dict(enumerate(EDGE_CASE_TEXTS)) | {None: generate_text(1, 300_000)}
    docs_df = with_conflicting_columns(
        documents(spark, texts.items()), "n_tokens", "token_ids", "sequence_id"
    )
    packed_df = packing.pack_texts(docs_df, vocabulary, layout, str(tmp_path / "out"))
    expected = {
        doc_id: [*library_encode(text or ""), layout.end_id]
        for doc_id, text in texts.items()
    }
    assert unpack_sequences(packed_df, layout) == expected


def test_handles_duplicate_rows_empty_input_and_out_of_range_token_ids(spark, tmp_path):
    def pack(output_name, *rows):
        docs_df = table(spark, TOKENIZED_SCHEMA, rows, partitions=1)
        return records(
            packing.pack_tokens(
                docs_df, packing.SequenceLayout(9, 8), f"{tmp_path}/{output_name}"
            )
        )

    assert [
        row["doc_ids"] for row in pack("repeats", (1, [5]), (1, [5]), (2, None))
    ] == [[1, 1, 2]]
    assert pack("nothing") == []
    with pytest.raises(PythonException, match="between 0 and the end id"):
        pack("foreign", (1, [10]))
