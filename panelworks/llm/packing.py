"""Pack tokenized documents into fixed-length training sequences using best-fit decreasing (Ding et al., 2024).

A document is split only if it exceeds the sequence length. Each task packs buffers of a few thousand
documents, which is enough to leave almost no padding, so tokens never need to be shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.llm.bpe import Vocabulary, get_codec
from panelworks.llm.executors import map_batches
from panelworks.llm.ragged import (
    binary_array,
    flat_bytes,
    flat_values,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    iter_text_chunks,
)

_SEQUENCES_SCHEMA = (
    "n_tokens INT, input_ids BINARY, position_ids BINARY, cu_seqlens ARRAY<INT>, "
    "doc_ids ARRAY<BIGINT>, doc_offsets ARRAY<BIGINT>"
)
_MATRIX_TOKENS = 1 << 19

_Tokenized = tuple[pa.Array, pa.ListArray]


@dataclass(frozen=True)
class SequenceLayout:
    """Layout of sequences of ``length`` tokens. ``end_id``, the largest id, is the end-of-document and padding token."""

    end_id: int
    length: int = 2048
    pool_tokens: int = 1 << 23

    def __post_init__(self) -> None:
        if self.length < 1 or self.end_id < 0:
            raise ValueError(
                "a sequence needs a positive length and an end id that isn't negative"
            )

    @property
    def dtype(self) -> np.dtype:
        """Storage type for token ids and positions: little-endian uint16 if they fit, otherwise uint32."""
        return np.dtype("<u2" if max(self.end_id, self.length - 1) < 1 << 16 else "<u4")

    def matrix(self, column: pa.Array) -> np.ndarray:
        """Return a zero-copy matrix view of a batch of ``input_ids`` or ``position_ids``, one row per sequence."""
        return flat_bytes(column)[0].view(self.dtype).reshape(-1, self.length)


def pack_tokens(docs: DataFrame, layout: SequenceLayout, output_dir: str) -> DataFrame:
    """Pack ``doc_id`` and ``token_ids`` into Parquet files in a new ``output_dir`` and read them back.

    Each row is one sequence, with ``sequence_id``, ``n_tokens`` (excluding padding), ``input_ids`` and
    ``position_ids`` (see ``SequenceLayout.matrix``), and ``cu_seqlens`` (cumulative segment lengths,
    starting at 0). Positions reset for each segment and are 0 in the padding. ``doc_ids`` and
    ``doc_offsets`` record each segment's origin, so ``unpack_segments`` can recover every document.

    A null or empty document becomes a single end token. Duplicate rows and null ids are packed normally,
    and ties in length follow input order. Other columns are ignored, and empty input gives empty output.
    A token id outside the range 0 to ``end_id`` raises an error.
    """
    return _pack(docs, "token_ids", lambda column: [column], layout, output_dir)


def pack_texts(
    docs: DataFrame, vocabulary: Vocabulary, layout: SequenceLayout, output_dir: str
) -> DataFrame:
    """BPE-encode ``text`` and pack it like ``pack_tokens``, without passing the intermediate ids through Spark."""
    return _pack(
        docs,
        "text",
        lambda column: map(get_codec(vocabulary).encode, iter_text_chunks(column)),
        layout,
        output_dir,
    )


def unpack_segments(sequences: DataFrame, layout: SequenceLayout) -> DataFrame:
    """Return one row per packed segment, with ``doc_id``, ``doc_offset`` within the document, and ``token_ids``."""

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_mask = (
                np.arange(layout.length) < batch["n_tokens"].to_numpy()[:, None]
            )
            offset_diffs = np.diff(flat_values(batch["cu_seqlens"])[0])
            token_ids = list_array(
                layout.matrix(batch["input_ids"])[token_mask].astype(np.int32),
                sizes_to_offsets(offset_diffs[offset_diffs > 0]),
            )
            doc_columns = {
                "doc_id": batch["doc_ids"].flatten(),
                "doc_offset": batch["doc_offsets"].flatten(),
            }
            yield pa.record_batch({**doc_columns, "token_ids": token_ids})

    projected = sequences.select(
        "n_tokens", "input_ids", "cu_seqlens", "doc_ids", "doc_offsets"
    )
    return map_batches(
        projected,
        unpack_batches,
        "doc_id BIGINT, doc_offset BIGINT, token_ids ARRAY<INT>",
    )


def best_fit(sizes: Iterable[int], capacity: int) -> Iterator[int]:
    """Yield each item's bin id, choosing the fullest bin it fits in or opening a new one."""
    open_bins, n_bins = _BinCapacityTree(capacity), 0
    for size in sizes:
        bin_id, free_space = open_bins.take(size) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        if free_space > size:
            open_bins.put(bin_id, free_space - size)
        yield bin_id


class _BinCapacityTree:
    """Segment tree with leaves indexed by free space. Each node stores the maximum free space of the bins below it."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity)]

    def put(self, bin_id: int, free_space: int) -> None:
        self._bins[free_space].append(bin_id)
        self._set_leaf(free_space, free_space)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove the best-fitting bin for ``size`` and return its id and free space, or None if no bin fits."""
        if self._most[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < size)
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._set_leaf(free_space, 0)
        return bin_id, free_space

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        while node and self._most[node] != value:
            self._most[node] = value
            node, value = node // 2, max(value, self._most[node ^ 1])


def _pack(
    docs: DataFrame,
    column: str,
    tokenize: Callable[[pa.Array], Iterable[pa.ListArray]],
    layout: SequenceLayout,
    output_dir: str,
) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_Tokenized]:
        for batch in batches:
            row_offset = 0
            for token_ids in tokenize(batch[column]):
                yield batch["doc_id"].slice(row_offset, len(token_ids)), token_ids
                row_offset += len(token_ids)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = _PackingBuffer(layout)
        for doc_ids, token_ids in tokenize_batches(batches):
            buffer.add(doc_ids, token_ids)
            if buffer.size >= layout.pool_tokens:
                yield from buffer.sequences()
                buffer = _PackingBuffer(layout)
        if buffer.size:
            yield from buffer.sequences()

    projected = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col(column).alias(column)
    )
    packed = map_batches(projected, pack_batches, _SEQUENCES_SCHEMA).select(
        F.monotonically_increasing_id().alias("sequence_id"), "*"
    )
    packed.write.parquet(output_dir)
    return docs.sparkSession.read.schema(packed.schema).parquet(output_dir)


class _PackingBuffer:
    """Buffer of documents to pack together, each followed by the end token."""

    def __init__(self, layout: SequenceLayout):
        self._layout = layout
        self._doc_ids = []
        self._tokens = []
        self._sizes = []
        self.size = 0

    def add(self, doc_ids: pa.Array, token_ids: pa.ListArray) -> None:
        flat_ids, offsets = flat_values(token_ids)
        if flat_ids.min(initial=0) < 0 or flat_ids.max(initial=0) > self._layout.end_id:
            raise ValueError(
                f"token ids must lie between 0 and the end id {self._layout.end_id}"
            )
        self._doc_ids.extend(doc_ids.to_pylist())
        self._tokens.append(
            np.insert(
                flat_ids.astype(self._layout.dtype), offsets[1:], self._layout.end_id
            )
        )
        self._sizes.append(np.diff(offsets) + 1)
        self.size += len(self._tokens[-1])

    def sequences(self) -> Iterator[pa.RecordBatch]:
        seq_length = self._layout.length
        tokens = np.concatenate(self._tokens)
        doc_sizes = np.concatenate(self._sizes)
        doc_ids = pa.array(self._doc_ids, pa.int64())
        segment_counts = -(-doc_sizes // seq_length)
        doc_idx = np.repeat(np.arange(len(segment_counts)), segment_counts)
        doc_offsets = (
            concat_ranges(np.zeros_like(segment_counts), segment_counts) * seq_length
        )
        starts = sizes_to_offsets(doc_sizes)[doc_idx] + doc_offsets
        sizes = np.minimum(doc_sizes[doc_idx] - doc_offsets, seq_length)

        segments_by_size = np.argsort(-sizes, kind="stable")
        bin_ids = np.fromiter(
            best_fit(sizes[segments_by_size].tolist(), seq_length), np.int64
        )
        segments_by_bin = segments_by_size[np.argsort(bin_ids, kind="stable")]
        bin_offsets = sizes_to_offsets(np.bincount(bin_ids))
        batch_size = max(1, _MATRIX_TOKENS // seq_length)
        for batch_start in range(0, len(bin_offsets) - 1, batch_size):
            bounds = bin_offsets[batch_start : batch_start + batch_size + 1]
            segment_idx = segments_by_bin[bounds[0] : bounds[-1]]
            offsets = bounds - bounds[0]
            columns = self._matrices(
                tokens, starts[segment_idx], sizes[segment_idx], offsets
            )
            columns["doc_ids"] = list_array(doc_ids.take(doc_idx[segment_idx]), offsets)
            columns["doc_offsets"] = list_array(doc_offsets[segment_idx], offsets)
            yield pa.record_batch(columns)

    def _matrices(
        self,
        tokens: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        offsets: np.ndarray,
    ) -> dict:
        """Build padded sequence columns. ``offsets`` delimits each sequence's segments in ``starts`` and ``sizes``."""
        layout, n_rows = self._layout, len(offsets) - 1
        input_ids = np.full((n_rows, layout.length), layout.end_id, layout.dtype)
        position_ids = np.zeros_like(input_ids)
        position_range = np.arange(layout.length, dtype=layout.dtype)
        cu_seqlens = [[0] for _ in range(n_rows)]
        for row, start, size in zip(
            np.repeat(np.arange(n_rows), np.diff(offsets)),
            starts.tolist(),
            sizes.tolist(),
        ):
            write_offset = cu_seqlens[row][-1]
            input_ids[row, write_offset : write_offset + size] = tokens[
                start : start + size
            ]
            position_ids[row, write_offset : write_offset + size] = position_range[
                :size
            ]
            cu_seqlens[row].append(write_offset + size)
        row_offsets = np.arange(n_rows + 1) * layout.length
        return {
            "n_tokens": pa.array([ends[-1] for ends in cu_seqlens], pa.int32()),
            "input_ids": binary_array(input_ids.ravel(), row_offsets),
            "position_ids": binary_array(position_ids.ravel(), row_offsets),
            "cu_seqlens": pa.array(cu_seqlens, pa.list_(pa.int32())),
        }
