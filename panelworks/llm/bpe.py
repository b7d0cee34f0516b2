"""Byte-level BPE tokenization using longest-match search with backtracking.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded in
isolation, yields the same two tokens (Berglund and van der Merwe, 2023). The encoder therefore picks
the longest token compatible with the previous one and backtracks at a dead end. No position is visited
twice, so the running time is linear in the text length, unlike iterative merging.
"""

import base64
from array import array
from collections.abc import Callable, Hashable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.llm.executors import (
    get_or_build_in_worker,
    prepare_executors,
    with_text_columns,
)
from panelworks.llm.ragged import binary_array, flat_bytes, flat_values, list_array

# The published pre-tokenization pattern for these vocabularies. Merges never cross piece boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*b"\t\n\v\f\r ", 0xC2, 0xE1, 0xE2, 0xE3]
# Just below a threshold at which a dict doubles its hash table.
_MAX_CACHE_ENTRIES = 340_000
_WORD_TABLE_BYTES = 32 << 20
_WORD_TABLE_CHUNKS = 256
# Rare words usually share a suffix with other words, so suffixes up to this length are also cached.
_SUFFIX_BYTES = 7
_ID_BYTES = 4
_BEFORE_PAIR, _WITHIN_PAIR = 1, 2


@dataclass(frozen=True)
class Vocabulary:
    """Token byte strings. A token's index is both its id and its merge rank."""

    tokens: tuple[bytes, ...]

    def __post_init__(self) -> None:
        if len({token for token in self.tokens if len(token) == 1}) < 256:
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a rank file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        if tokens.keys() != set(range(len(tokens))):
            raise ValueError(f"the ranks in {path} must run from 0 without gaps")
        return cls(tuple(tokens[rank] for rank in range(len(tokens))))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, the encoding of the full ``text`` without special tokens. Requires no shuffle.

    Null or empty text yields no tokens. Every row is encoded, including duplicates and null ids. Other
    columns pass through, and an existing ``token_ids`` column is replaced.
    """
    return with_text_columns(
        docs,
        lambda texts: [get_codec(vocabulary).encode(texts)],
        "token_ids ARRAY<INT>",
    )


def decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes of ``token_ids``. A null list yields empty bytes; an unknown id raises an error."""
    prepare_executors(docs.sparkSession)

    @F.arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(get_codec(vocabulary).decode, batches)

    return docs.withColumn("decoded", decode_udf("token_ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass, for verifying that the token ids reproduce the text."""

    def encode_and_decode(texts: pa.StringArray) -> list[pa.Array]:
        codec = get_codec(vocabulary)
        token_ids = codec.encode(texts)
        return [token_ids, codec.decode(token_ids)]

    return with_text_columns(
        docs, encode_and_decode, "token_ids ARRAY<INT>, decoded BINARY"
    )


class _BoundedCache(dict):
    """Memoizes ``compute`` and evicts all entries when the size limit is reached."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        self[key] = value = self._compute(key)
        return value


class Codec:
    """Batch encoder and decoder for one Python worker. Bytes are represented as Latin-1 strings."""

    def __init__(self, vocabulary: Vocabulary):
        self._bytes = pa.array(vocabulary.tokens, pa.large_binary())
        # The trailing empty token is a sentinel that precedes the first token of every piece.
        self._tokens = [*(token.decode("latin-1") for token in vocabulary.tokens), ""]
        self._sizes = [len(token) for token in self._tokens]
        self._ranks = {token: rank for rank, token in enumerate(self._tokens) if token}
        self._automaton = ahocorasick.Automaton()
        # Each trie node stores the longest token on its path, so a traversal can stop at any node.
        for prefix in sorted(
            {token[:size] for token in self._ranks for size in range(1, len(token) + 1)}
        ):
            self._automaton.add_word(
                prefix, self._ranks.get(prefix, self._automaton.get(prefix[:-1], None))
            )
        self._shorter = [
            self._automaton.get(token[:-1], None) for token in self._tokens
        ]
        self._reach = max(self._sizes)
        self._borders = _build_boundary_table()
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._stand_ins = _BoundedCache(_substitute_code_point)
        self._compatible = _BoundedCache(self._stay_apart)
        self._endings = _BoundedCache(self._backtrack)
        self._recent = pa.schema(
            {"word": pa.binary(), "ids": pa.binary()}
        ).empty_table()

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Split texts into words where a byte pair guarantees a piece boundary, and encode each distinct word once."""
        data, offsets = flat_bytes(texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        boundaries = self._borders.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_word_start[:-2] = boundaries == _BEFORE_PAIR
        is_word_start[offsets[1:] - 1] = False
        is_word_start[1:-1] |= boundaries == _WITHIN_PAIR
        is_word_start[offsets] = True
        word_starts = np.flatnonzero(is_word_start)
        words = binary_array(data, word_starts).dictionary_encode()
        ids, word_offsets = flat_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return list_array(
            ids.view(np.int32),
            word_offsets[np.searchsorted(word_starts, offsets)] // _ID_BYTES,
        )

    def decode(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        ids, offsets = flat_values(token_ids)
        data, token_offsets = flat_bytes(self._bytes.take(ids))
        return binary_array(data, token_offsets[offsets])

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Encode distinct words, caching recent ones in an Arrow table, which uses far less memory than a dict."""
        cached = self._recent.filter(pc.is_in(self._recent["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, cached["word"])))
        encoded = pa.table(
            [
                misses,
                list(map(self._encode_word, misses.to_numpy(zero_copy_only=False))),
            ],
            schema=cached.schema,
        )
        self._recent = pa.concat_tables([self._recent, encoded])
        while (
            self._recent.nbytes > _WORD_TABLE_BYTES
            or self._recent["word"].num_chunks > _WORD_TABLE_CHUNKS
        ):
            self._recent = pa.Table.from_batches(
                self._recent.to_batches()[1:], cached.schema
            )
        lookup = pa.concat_tables([cached, encoded])
        return lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))

    def _encode_word(self, word: bytes) -> bytes:
        if word.removeprefix(b" ").isalpha():
            return self._encode_piece(word)
        pieces = self._pieces(word.decode(errors="surrogateescape"))
        return b"".join(
            [
                self._encode_piece(piece.encode(errors="surrogateescape"))
                for piece in pieces
            ]
        )

    def _pieces(self, word: str) -> list[str]:
        masked = word.translate(self._stand_ins)
        if masked == word:
            return self._split(word)
        return [
            word[start:stop]
            for start, stop in pairwise(
                accumulate(map(len, self._split(masked)), initial=0)
            )
        ]

    def _encode_piece(self, data: bytes) -> bytes:
        piece = data.decode("latin-1")
        return array(
            "i",
            [self._ranks[piece]] if piece in self._ranks else self._backtrack(piece),
        ).tobytes()

    def _backtrack(self, piece: str) -> tuple[int, ...]:
        sizes = self._sizes
        prefix_tokens = self._shorter
        compatible = self._compatible
        max_token_size = self._reach
        longest_prefix = self._automaton.longest_prefix
        get_token = self._automaton.get
        size, vocabulary_size = len(piece), len(sizes)
        tokens = [vocabulary_size - 1]
        dead_ends = set()
        start = 0
        while start < size:
            if start and size - start <= _SUFFIX_BYTES:
                suffix_tokens = self._endings[piece[start:]]
                if compatible[tokens[-1] * vocabulary_size + suffix_tokens[0]]:
                    return (*tokens[1:], *suffix_tokens)
            lookahead = piece[start : start + max_token_size]
            token = get_token(lookahead[: longest_prefix(lookahead)])
            while (
                start + sizes[token] in dead_ends
                or not compatible[tokens[-1] * vocabulary_size + token]
            ):
                while (token := prefix_tokens[token]) is None:
                    dead_ends.add(start)
                    token = tokens.pop()
                    start -= sizes[token]
            tokens.append(token)
            start += sizes[token]
        return tuple(tokens[1:])

    def _stay_apart(self, pair: int) -> bool:
        """Return whether BPE merging a token pair's bytes (lowest rank first, then leftmost) reproduces the pair."""
        left, right = (self._tokens[rank] for rank in divmod(pair, len(self._tokens)))
        get_rank = self._ranks.get
        no_merge = len(self._tokens)
        parts = list(left + right)
        merge_ranks = [
            get_rank(first + second, no_merge)
            for first, second in zip(parts, parts[1:])
        ]
        while merge_ranks and (min_rank := min(merge_ranks)) < no_merge:
            index = merge_ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
            del merge_ranks[index]
            if index:
                merge_ranks[index - 1] = get_rank(
                    parts[index - 1] + parts[index], no_merge
                )
            if index < len(merge_ranks):
                merge_ranks[index] = get_rank(parts[index] + parts[index + 1], no_merge)
        return parts == ([left, right] if left else [right])


def _substitute_code_point(code: int) -> int:
    """Replace a code point with punctuation if only the ``regex`` module classifies it as a letter or number.

    ``regex`` supports a newer Unicode version than tiktoken, whose tables match Arrow's (Unicode 16).
    """
    is_newer_unicode = (
        regex.match(r"[\p{L}\p{N}]", chr(code))
        and not pc.utf8_is_alnum(chr(code)).as_py()
    )
    return ord("!") if is_newer_unicode else code


def _build_boundary_table() -> np.ndarray:
    """Build a lookup table of whether a ``SPLIT_PATTERN`` piece always starts before or within each byte pair."""
    boundaries = np.zeros((256, 256), np.uint8)
    boundaries[ord(" ")] = _BEFORE_PAIR
    boundaries[ord(" "), _WHITESPACE_LEAD_BYTES] = 0
    is_letter = np.array([chr(code).isalpha() for code in range(128)])
    boundaries[np.ix_(np.flatnonzero(is_letter), np.flatnonzero(~is_letter))] = (
        _WITHIN_PAIR
    )
    return boundaries.ravel()


def get_codec(vocabulary: Vocabulary) -> Codec:
    """Return this process's codec, whose automaton and caches are reused across tasks."""
    return get_or_build_in_worker(vocabulary, lambda: Codec(vocabulary))
