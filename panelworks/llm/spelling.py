"""Fuzzy matching of known words that are split across adjacent tokens in a text."""

from collections.abc import Sequence

import numpy as np
import pyarrow.compute as pc

from panelworks.llm.ragged import (
    WordSequences,
    flat_bytes,
    sizes_to_offsets,
    segment_ids,
)


class FuzzyWordMatcher:
    """Trie matcher for ``words``. A match may contain any number of spaces and up to ``max_skipped`` extra letters."""

    def __init__(self, words: Sequence[str] = (), max_skipped: int = 0):
        self.max_skipped = max_skipped
        alphabet = sorted(set(map(ord, "".join(words))))
        # Letter id 0 represents any letter outside the alphabet. Node 0 is the root and also the "no child" sentinel.
        self._letters = np.zeros(max(alphabet, default=0) + 2, np.int32)
        self._letters[alphabet] = np.arange(1, len(alphabet) + 1)
        prefixes = sorted(
            {"", *(word[: i + 1] for word in words for i in range(len(word)))}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._children = np.zeros((len(nodes), len(alphabet) + 1), np.int32)
        for prefix in prefixes[1:]:
            self._children[nodes[prefix[:-1]], self._letters[ord(prefix[-1])]] = nodes[
                prefix
            ]
        self._is_word = np.isin(np.arange(len(nodes)), [nodes[word] for word in words])

    def runs(self, texts: WordSequences) -> tuple[np.ndarray, np.ndarray]:
        """Return the start (ascending) and length of each span of two or more tokens in one text covered by a match."""
        offsets = sizes_to_offsets(
            pc.utf8_length(texts.vocabulary).to_numpy()[texts.ids]
        )
        joined = flat_bytes(texts.vocabulary.take(texts.ids))[0].tobytes().decode()
        letters = self._letters.take(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32), mode="clip"
        )
        first, last = np.searchsorted(offsets, self._matches(letters), "right") - 1
        text_ids = segment_ids(texts.offsets)
        first, last = np.divmod(
            np.unique(
                (first << 32 | last)[
                    (first < last) & (text_ids[first] == text_ids[last])
                ]
            ),
            1 << 32,
        )
        return first, last - first + 1

    def _matches(self, letters: np.ndarray) -> np.ndarray:
        """Return the positions of the first letter (row 0) and last letter (row 1) of each match."""
        letters = np.pad(letters, (0, self.max_skipped + 1))
        starts = positions = np.flatnonzero(self._children[0][letters])
        nodes = self._children[0][letters[starts]]
        depth = 1
        matches = [np.zeros((2, 0), np.int64)]
        while len(nodes):
            matches.append(
                np.stack(
                    [starts[self._is_word[nodes]], positions[self._is_word[nodes]]]
                )
            )
            next_states = []
            for step in range(1, self.max_skipped + 2):
                children = self._children[nodes, letters[step:][positions]]
                active = np.flatnonzero(children)
                active = active[
                    positions[active] + step - starts[active] - depth
                    <= self.max_skipped
                ]
                # Follow only the nearest occurrence of a letter: later ones add search branches but no new matches.
                for earlier_step in range(1, step):
                    active = active[
                        letters[positions[active] + earlier_step]
                        != letters[positions[active] + step]
                    ]
                next_states.append(
                    (starts[active], positions[active] + step, children[active])
                )
            starts, positions, nodes = map(np.concatenate, zip(*next_states))
            depth += 1
        return np.concatenate(matches, axis=1)
