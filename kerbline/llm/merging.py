"""Apply byte-pair encoding (BPE) merges, lowest rank first and leftmost on ties, using a bitmap priority queue.

The queue has a bucket of positions for each rank and a hierarchy of bitmaps over the buckets, so a merge takes
constant time regardless of pre-token length. Rescanning for the best pair would be quadratic on a long run of letters.
"""

from array import array
from collections import defaultdict
from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from kerbline.llm.batches import find_run_starts
from kerbline.llm.characters import search_sorted_keys

NO_RANK = -1

# Minimum bucket size for a vectorised merge. Smaller buckets are merged sequentially.
FEWEST_TOGETHER = 48


class RankQueue:
    """A priority queue of positions by rank. Each bit marks whether a 64-bit word on the level below is non-zero."""

    def __init__(self, num_ranks: int):
        self._buckets: dict[int, array] = defaultdict(lambda: array("i"))
        self._levels = [[0] * (1 + (num_ranks >> 6))]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * (1 + (len(self._levels[-1]) >> 6)))

    def bucket(self, rank: int) -> array:
        """Mark ``rank`` as non-empty and return its bucket for the caller to append positions to."""
        positions = self._buckets[rank]
        if not positions:
            for words in self._levels:
                words[rank >> 6] |= 1 << (rank & 63)
                rank >>= 6
        return positions

    def add_all(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Enqueue every position whose rank is not ``NO_RANK``."""
        entries = np.sort((ranks.astype(np.int64) << 32 | positions)[ranks != NO_RANK])
        starts = find_run_starts(entries >> 32)
        position_bytes = entries.astype(np.int32).tobytes()
        spans = pairwise([*(4 * starts).tolist(), len(position_bytes)])
        for rank, (start, end) in zip(
            (entries[starts] >> 32).tolist(), spans, strict=True
        ):
            self.bucket(rank).frombytes(position_bytes[start:end])

    def pop(self) -> tuple[int, array] | None:
        """Remove and return the lowest rank and its bucket, using one find-first-set per level."""
        rank = 0
        for words in reversed(self._levels):
            if not (word := words[rank]):
                return None
            rank = rank << 6 | (word & -word).bit_length() - 1
        bit = rank
        for words in self._levels:
            words[bit >> 6] ^= 1 << (bit & 63)
            if words[bit := bit >> 6]:
                break
        return rank, self._buckets.pop(rank)


class MergeRules:
    """A lookup from each mergeable token pair to the merged token's rank, which is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.size = max(ranks.values()) + 1
        self.of_byte = np.array([ranks[bytes([code])] for code in range(256)], np.int32)
        self.of_pair = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = np.array(sorted(self.of_pair), np.int64)
        self._ranks = np.array(
            [*map(self.of_pair.get, self._pairs.tolist()), NO_RANK], np.int32
        )
        self.of_byte_pair = self.of_pairs(self.of_byte[:, None], self.of_byte)

    def of_pairs(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        return self._ranks[
            search_sorted_keys(self._pairs, np.asarray(left, np.int64) << 32 | right)
        ]


class BpeMerger:
    """Apply BPE merges to a batch of pre-tokens, stored as one doubly linked list of token start positions.

    ``preceding`` is -1 at the start of a pre-token, so merges never cross that boundary. ``pair_rank`` holds the rank
    of each token merged with the next; queue entries that no longer match it are stale and are skipped.
    """

    def __init__(self, rules: MergeRules, codes: np.ndarray, bounds: np.ndarray):
        self._rules = rules
        self._queue = RankQueue(rules.size)
        self._bounds = bounds
        positions = np.arange(len(codes) + 1, dtype=np.int32)
        ids = np.zeros_like(positions)
        preceding = positions - 1
        pair_rank = np.full_like(positions, NO_RANK)
        ids[:-1], pair_rank[:-2] = (
            rules.of_byte[codes],
            rules.of_byte_pair[codes[:-1], codes[1:]],
        )
        preceding[bounds], pair_rank[bounds - 1] = -1, NO_RANK
        self._queue.add_all(pair_rank, positions)
        self._arrays = ids, preceding, positions + 1, pair_rank
        self._views = tuple(map(memoryview, self._arrays))

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the pre-token offsets (including the final end offset) and the token ids."""
        while entry := self._queue.pop():
            rank, positions = entry
            if len(positions) < FEWEST_TOGETHER:
                self._merge_in_turn(rank, sorted(positions, reverse=True))
            else:
                self._merge_together(rank, np.sort(positions).astype(np.int64))
        starts = np.flatnonzero(self._arrays[0][:-1] != NO_RANK)
        return (
            np.searchsorted(starts, self._bounds).astype(np.int32),
            self._arrays[0][starts],
        )

    def _merge_in_turn(self, rank: int, pending: list[int]) -> None:
        """Merge left to right, requeueing the remaining positions as soon as a merge creates a lower-ranked pair."""
        (ids, preceding, following, pair_rank), get_rank, is_lowest = (
            self._views,
            self._rules.of_pair.get,
            True,
        )
        while pending and is_lowest:
            if pair_rank[start := pending.pop()] != rank:
                continue
            removed = following[start]
            ids[start], following[start] = rank, (end := following[removed])
            ids[removed] = pair_rank[removed] = pair_rank[start] = NO_RANK
            if preceding[end] >= 0:
                preceding[end] = start
            for right in (start, end):
                if (left := preceding[right]) >= 0:
                    pair_rank[left] = new_rank = get_rank(
                        ids[left] << 32 | ids[right], NO_RANK
                    )
                    if new_rank != NO_RANK:
                        self._queue.bucket(new_rank).append(left)
                        is_lowest = is_lowest and new_rank > rank
        if pending:
            self._queue.bucket(rank).extend(pending)

    def _merge_together(self, rank: int, positions: np.ndarray) -> None:
        """Vectorised :meth:`_merge_in_turn`, except that a lower-ranked pair defers merges only in its pre-token."""
        ids, preceding, following, pair_rank = self._arrays
        valid = starts = positions[pair_rank[positions] == rank]
        if (overlaps := following[starts[:-1]] == starts[1:]).any():
            # Pairs overlap in a run such as "aaaa", so merge every other one.
            indices = np.arange(len(starts))
            starts = starts[
                (indices - np.maximum.accumulate(np.append(0, indices[1:] * ~overlaps)))
                % 2
                == 0
            ]
        removed = following[starts]
        prev = preceding[starts]
        ends = following[removed]
        left_ids = ids[prev]
        has_next = preceding[ends] >= 0
        adjacent = np.flatnonzero(removed[:-1] == prev[1:])
        prev[adjacent + 1], left_ids[adjacent + 1] = starts[adjacent], rank
        left_ranks = np.where(prev >= 0, self._rules.of_pairs(left_ids, rank), NO_RANK)
        right_ranks = np.where(has_next, self._rules.of_pairs(rank, ids[ends]), NO_RANK)

        merges = starts, removed, prev, ends, has_next, left_ranks, right_ranks
        has_lower = (left_ranks < rank) & (left_ranks != NO_RANK) | (
            right_ranks < rank
        ) & (right_ranks != NO_RANK)
        if has_lower.any():
            self._queue.bucket(rank).extend(valid.tolist())
            prior_count = np.cumsum(has_lower) - has_lower
            pre_token = np.searchsorted(self._bounds, starts, side="right")
            merges = (
                values[
                    prior_count == prior_count[np.searchsorted(pre_token, pre_token)]
                ]
                for values in merges
            )
        starts, removed, prev, ends, has_next, left_ranks, right_ranks = merges
        ids[starts], following[starts], preceding[ends[has_next]] = (
            rank,
            ends,
            starts[has_next],
        )
        ids[removed] = pair_rank[removed] = NO_RANK
        pair_rank[starts] = right_ranks
        pair_rank[prev] = left_ranks
        changed = np.append(
            prev, np.delete(starts, np.flatnonzero(starts[:-1] == prev[1:]))
        )
        self._queue.add_all(pair_rank[changed], changed)
