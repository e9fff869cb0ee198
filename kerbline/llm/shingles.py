"""Exact word shingle sets for a batch of texts."""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbline.llm.batches import compute_group_offsets
from kerbline.llm.characters import SpanHasher, chain, deduplicate_per_group


class ShingleSets:
    """The distinct ``width``-word shingles of each text. A shorter text yields one shingle of all its words.

    Texts are ASCII-lowercased and split on ASCII whitespace. Each distinct shingle gets an ID that is unique within
    the batch. ``members`` holds those IDs, sorted by the row indices in ``owners``.
    """

    def __init__(self, texts: pa.Array, width: int):
        tokens = pc.ascii_split_whitespace(
            pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
        )
        encoded = tokens.flatten().dictionary_encode()
        self._vocabulary = encoded.dictionary
        is_word = (
            pc.binary_length(self._vocabulary).to_numpy()[encoded.indices.to_numpy()]
            > 0
        )
        row_ids = tokens.value_parent_indices().to_numpy()[is_word]

        # Each text is followed by padding (word ID 0), which completes the single shingle of a short text.
        positions = np.arange(len(row_ids)) + (row_ids + 1) * width
        word_ids = np.zeros(len(row_ids) + (len(texts) + 1) * width, np.int64)
        word_ids[positions] = encoded.indices.to_numpy()[is_word] + 1
        is_start = (word_ids[positions + width - 1] > 0) | (
            word_ids[positions - 1] == 0
        )
        positions = positions[is_start]

        shingle_ids, self._steps = word_ids[positions], []
        for step in range(1, width):
            ngrams = pa.array(
                shingle_ids << 32 | word_ids[positions + step]
            ).dictionary_encode()
            shingle_ids = ngrams.indices.to_numpy().astype(np.int64)
            self._steps.append(ngrams.dictionary.to_numpy())
        self.owners, self.members = deduplicate_per_group(
            row_ids[is_start], shingle_ids
        )
        self.offsets = compute_group_offsets(self.owners, len(texts))
        self.sizes = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each shingle in ``members``. Hashes are stable across batches."""
        ends = np.cumsum(np.append(0, pc.binary_length(self._vocabulary).to_numpy()))
        content = np.frombuffer(
            self._vocabulary.buffers()[2] or b"", np.uint8, ends[-1]
        )
        hashes = word_hashes = SpanHasher(content)(np.append(0, ends[:-1]), ends)
        for pairs in self._steps:
            hashes = chain(hashes[pairs >> 32], word_hashes[pairs & 0xFFFFFFFF])
        return hashes[self.members]


def jaccard_comparer(
    width: int, threshold: Fraction, texts: pa.Array
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Return an exact Jaccard threshold check that uses the full shingle sets and integer arithmetic."""
    sets = ShingleSets(texts, width)
    in_query = np.zeros(sets.members.max(initial=0) + 1, bool)
    non_empty = np.flatnonzero(sets.sizes)

    def is_similar(query: int, candidates: np.ndarray) -> np.ndarray:
        shingle_ids = sets.members[sets.offsets[query] : sets.offsets[query + 1]]
        overlap = np.zeros_like(sets.sizes)
        in_query[shingle_ids] = True
        overlap[non_empty] = np.add.reduceat(
            in_query.take(sets.members), sets.offsets[non_empty], dtype=np.int64
        )
        in_query[shingle_ids] = False
        union = (len(shingle_ids) + sets.sizes - overlap).clip(1)
        return (overlap * threshold.denominator >= union * threshold.numerator)[
            candidates
        ]

    return is_similar
