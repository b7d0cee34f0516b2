"""Gap-weighted subsequence kernel (Lodhi et al., 2002) between many words and a small set of landmarks.

Two words are similar if they share subsequences: the same characters in the same order, not necessarily
adjacent. Each skipped character multiplies a subsequence's weight by the decay factor, so a word with
an inserted character remains highly similar to the original.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelworks.llm.ragged import (
    run_start_mask,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    chunk_slices,
)

# Boundary markers distinguish subsequences at the start or end of a word from those inside it.
_BEGIN, _END = "\x02", "\x03"
_BATCH_CHARACTERS = 1 << 13
# Each occurrence is packed into one integer sort key: word index, subsequence hash and skip count.
_HASH_BITS, _SKIP_BITS = 47, 4
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SubsequenceKernel:
    """Cosine similarity raised to ``degree``, over ``length``-character subsequences with up to ``max_skipped`` skips."""

    length: int = 3
    max_skipped: int = 3
    decay: float = 0.9
    degree: int = 2

    def __post_init__(self) -> None:
        if (
            min(self.length, self.degree) < 1
            or not 0 <= self.max_skipped < 1 << _SKIP_BITS
        ):
            raise ValueError(
                "length and degree must be positive, and at most 15 characters can be skipped"
            )

    def features(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalized sparse feature vectors as (word indices, subsequence hashes, weights)."""
        padded = "".join(f"{_BEGIN}{word}{_END}" for word in words)
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        word_idx = segment_ids(sizes_to_offsets(_padded_lengths(words))).astype(
            np.uint64
        )
        occurrences = []
        for steps in combinations(
            range(1, self.length + self.max_skipped), self.length - 1
        ):
            max_step = max(steps, default=0)
            count = max(len(word_idx) - max_step, 0)
            hashed = np.zeros(count, np.uint64)
            for step in (0, *steps):
                hashed = (hashed ^ code_points[step : step + count]) * _ODD_MULTIPLIER
            keys = (
                word_idx[:count] << _HASH_BITS | hashed >> 64 - _HASH_BITS
            ) << _SKIP_BITS | max_step - len(steps)
            occurrences.append(keys[word_idx[:count] == word_idx[max_step:]])
        keys = np.sort(np.concatenate(occurrences)).view(np.int64)
        starts = np.flatnonzero(run_start_mask(keys >> _SKIP_BITS))
        decay_factors = self.decay ** np.arange(1 << _SKIP_BITS)
        weights = np.add.reduceat(decay_factors[keys & (1 << _SKIP_BITS) - 1], starts)
        word_idx, feature_hashes = np.divmod(
            keys[starts] >> _SKIP_BITS, 1 << _HASH_BITS
        )
        return (
            word_idx,
            feature_hashes,
            weights / np.sqrt(np.bincount(word_idx, weights**2))[word_idx],
        )


class Landmarks:
    """Reference words to compare other words against, with an inverted index on their subsequences."""

    def __init__(
        self, words: Sequence[str], kernel: SubsequenceKernel = SubsequenceKernel()
    ):
        self.words, self.kernel = list(words), kernel
        parts = [kernel.features([])]
        for chunk in chunk_slices(_padded_lengths(words), _BATCH_CHARACTERS):
            landmark_idx, feature_hashes, weights = kernel.features(self.words[chunk])
            parts.append((landmark_idx + chunk.start, feature_hashes, weights))
        landmark_idx, feature_hashes, weights = map(np.concatenate, zip(*parts))
        order = np.argsort(feature_hashes, kind="stable")
        self._landmark = landmark_idx[order]
        self._weight = weights[order]
        index_keys, self._starts, self._counts = np.unique(
            feature_hashes[order], return_index=True, return_counts=True
        )
        self._known = pa.array(index_keys)

    def similarities(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the kernel matrix of words (rows) against landmarks (columns) in consecutive blocks of rows."""
        for chunk in chunk_slices(_padded_lengths(words), _BATCH_CHARACTERS):
            word_idx, feature_hashes, weights = self.kernel.features(words[chunk])
            key_idx = pc.index_in(feature_hashes, self._known).fill_null(-1).to_numpy()
            word_idx = word_idx[key_idx >= 0]
            weights = weights[key_idx >= 0]
            key_idx = key_idx[key_idx >= 0]
            counts = self._counts[key_idx]
            postings = concat_ranges(self._starts[key_idx], counts)
            shape = (chunk.stop - chunk.start, len(self.words))
            flat_idx = np.repeat(word_idx * shape[1], counts) + self._landmark[postings]
            cosines = np.bincount(
                flat_idx,
                np.repeat(weights, counts) * self._weight[postings],
                shape[0] * shape[1],
            )
            cosines = cosines.reshape(shape).astype(np.float32)
            kernel_values = cosines.copy()
            for _ in range(self.kernel.degree - 1):
                kernel_values *= cosines
            yield kernel_values

    def matrix(self, words: Sequence[str]) -> np.ndarray:
        return np.concatenate(
            [np.empty((0, len(self.words)), np.float32), *self.similarities(words)]
        )

    def whitening(self) -> np.ndarray:
        """Return the Nystroem matrix, which maps similarities to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.matrix(self.words).astype(np.float64)
        )
        above_tolerance = eigenvalues > 1e-4
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])


def _padded_lengths(words: Sequence[str]) -> np.ndarray:
    return np.fromiter(map(len, words), np.int64, len(words)) + len(_BEGIN + _END)
