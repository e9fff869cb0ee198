"""Represent a batch of texts as flat code point arrays for vectorised word splitting and hashing."""

import sys
from functools import cache, cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbline.llm.batches import find_run_starts

SPACE, SYMBOL, MARK, DIGIT, LETTER, CAPITAL = range(6)
NUM_CODE_POINTS = sys.maxunicode + 1

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST_FACTOR, _SECOND_FACTOR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

# Unicode has no letters or digits beyond its first four planes.
_CLASSIFIED_CODE_POINTS = np.r_[1:0xD800, 0xE000:0x40000].astype(np.uint32)
_MIN_POWER_BITS = 19


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom bijection on 64-bit values."""
    mixed = (values ^ (values >> 30)) * _FIRST_FACTOR
    mixed ^= mixed >> 27
    mixed *= _SECOND_FACTOR
    mixed ^= mixed >> 31
    return mixed


def chain(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(first * GOLDEN + second)


def bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to bucket indices in a table of ``2 ** bits`` entries."""
    return (hashes >> (64 - bits)).view(np.int64)


def search_sorted_keys(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted ``keys``, or -1 if it is not found."""
    if not len(keys):
        return np.full(values.shape, -1)
    indices = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[indices] == values, indices, -1)


def deduplicate_per_group(
    group_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (group id, 32-bit value) pairs in sorted order, as two arrays."""
    pairs = np.sort(group_ids << 32 | values)
    pairs = pairs[find_run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


@lru_cache(maxsize=2)
def _compute_hash_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(GOLDEN), -1, 1 << 64))
    return np.cumprod(np.full(1 << bits, GOLDEN)), np.cumprod(
        np.full(1 << bits, inverse)
    )


class SpanHasher:
    """A polynomial rolling hash that uses prefix sums to hash any span of a sequence in constant time."""

    def __init__(self, codes: np.ndarray):
        powers, self._inverses = _compute_hash_powers(
            max(_MIN_POWER_BITS, len(codes).bit_length())
        )
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        terms = np.add(codes, np.uint64(1), out=self._sums[1:])
        terms *= powers[: len(codes)]
        np.cumsum(terms, out=terms)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


@cache
def _build_lookup_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the character class and lowercase lookup tables, indexed by code point."""
    char_classes = np.full(NUM_CODE_POINTS, SYMBOL, np.uint8)
    lowercase = np.arange(NUM_CODE_POINTS, dtype=np.uint32)
    chars = pa.array(_CLASSIFIED_CODE_POINTS.view("U1"))
    class_masks = {
        SPACE: pc.match_substring_regex(chars, r"[\pZ\t-\r\x85]"),
        MARK: pc.match_substring_regex(chars, r"\pM"),
        DIGIT: pc.utf8_is_numeric(chars),
        LETTER: pc.utf8_is_alpha(chars),
        CAPITAL: pc.and_(pc.utf8_is_alpha(chars), pc.utf8_is_upper(chars)),
    }
    for char_class, mask in class_masks.items():
        char_classes[_CLASSIFIED_CODE_POINTS[mask.to_numpy(zero_copy_only=False)]] = (
            char_class
        )
    uppercase_codes = np.flatnonzero(char_classes == CAPITAL)
    lowercase[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return char_classes, lowercase


def classify_code_points(codes: np.ndarray) -> np.ndarray:
    """Return the character class of each code point, from ``SPACE`` to ``CAPITAL``."""
    return _build_lookup_tables()[0].take(codes)


class CodePointBatch:
    """Concatenated code points of UTF-8 texts, each preceded by ``gap`` newlines. Invalid bytes decode to U+FFFD."""

    def __init__(self, texts: pa.Array, gap: int = 2):
        strings = [text.decode(errors="replace") for text in texts.to_pylist()]
        lengths = np.array([len(string) for string in strings], np.int64)
        self.count = len(strings)
        self.ends = np.cumsum(lengths + gap)
        self.starts = self.ends - lengths
        self.codes = np.frombuffer(
            ("\n" * gap).join(["", *strings, ""]).encode("utf-32-le"), np.uint32
        )
        self.kinds, self.lowered = (
            table.take(self.codes) for table in _build_lookup_tables()
        )

    @cached_property
    def hashes(self) -> SpanHasher:
        """A case-insensitive span hasher for the texts."""
        return SpanHasher(self.lowered)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of words, defined as runs of letters, marks and digits."""
        return find_true_runs(self.kinds >= MARK)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. ``positions`` must be in ascending order."""
        return np.repeat(
            np.arange(self.count),
            np.diff(np.searchsorted(positions, self.ends), prepend=0),
        )
