import itertools
import random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from panelworks.llm import bpe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    records,
    table,
    with_conflicting_columns,
)

BYTE_TOKENS = tuple(bytes([value]) for value in range(256))
EDGE_CASE_TEXT = st.text(
    alphabet=" \t\n\r\x1c\x85  　'stdlmrevA1٣é€—あ😀.!", max_size=30
)
ANY_TEXT = st.text(st.characters(exclude_categories=["Cs"]), max_size=30)


@settings(deadline=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXT | ANY_TEXT, min_size=1, max_size=4))
def test_encoding_matches_tiktoken_for_arbitrary_text(
    vocabulary, library_encode, texts
):
    codec = bpe.get_codec(vocabulary)
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == [library_encode(text) for text in texts]
    assert codec.decode(encoded).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_matches_tiktoken_for_all_letters_numbers_and_whitespace():
    # With these tokens, every character merges with the next unless a pre-tokenization boundary separates them.
    tokens = (
        *BYTE_TOKENS,
        *(byte + suffix for byte in BYTE_TOKENS for suffix in (b"a", b"1", b"!")),
    )
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "tiny", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    characters = regex.findall(r"[\p{L}\p{N}\s]", "".join(map(chr, range(0x110000))))
    texts = [f"{character}a{character}1{character}!" for character in characters]
    encoded = bpe.Codec(bpe.Vocabulary(tokens)).encode(pa.array(texts)).to_pylist()
    assert [
        text
        for text, ids in zip(texts, encoded)
        if ids != reference.encode_ordinary(text)
    ] == []


@pytest.mark.parametrize("seed", range(20))
def test_handles_arbitrary_merge_ranks_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(letters)
        for size in range(2, 6)
        for letters in itertools.product(b"ab", repeat=size)
    ]
    tokens = (*BYTE_TOKENS, *rng.sample(multibyte_tokens, 30))
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "tiny", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 25))) for _ in range(200)]
    encoded = bpe.Codec(bpe.Vocabulary(tokens)).encode(pa.array(texts))
    assert encoded.to_pylist() == [reference.encode_ordinary(text) for text in texts]


def test_round_trips_edge_case_long_and_duplicate_rows(
    spark, vocabulary, library_encode
):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "ab" * 20_000,
        " " * 5_000 + "x",
        generate_text(1, 400_000),
        "one",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "Token_Ids", "decoded"
    )
    result_df = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    rows = records(result_df)
    assert [row["token_ids"] for row in rows] == [
        library_encode(text or "") for text in texts
    ]
    assert [row["decoded"] for row in rows] == [(text or "").encode() for text in texts]
    assert "Token_Ids" not in result_df.columns and rows[0]["a.b`c"] == "mine"


def test_encodes_very_long_pretoken_in_linear_time(vocabulary):
    codec = bpe.get_codec(vocabulary)
    text = "thethe" * 150_000
    assert codec.decode(codec.encode(pa.array([text]))).to_pylist() == [text.encode()]


def test_handles_empty_input_and_null_token_ids(spark, vocabulary):
    assert records(bpe.round_trip(documents(spark, []), vocabulary)) == []
    token_ids_df = table(spark, "token_ids ARRAY<INT>", [(None,), ([],)])
    assert [
        row["decoded"] for row in records(bpe.decode(token_ids_df, vocabulary))
    ] == [b"", b""]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary(BYTE_TOKENS[1:])
