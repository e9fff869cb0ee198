"""Process very long texts in chunks to limit memory, since vectorized code needs up to 100 bytes per character.

Each character belongs to exactly one chunk. Chunks also overlap their neighbours enough to provide context.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbline.llm.batches import compute_group_offsets

STRETCH_LENGTH = 1 << 19

_MAX_TEXT_LENGTH = 1 << 31


@dataclass(frozen=True)
class TextChunk:
    """Complete ``texts`` from the given ``rows`` of a batch, or a slice of one text starting at character ``offset``.

    Only characters in ``[start, end)`` belong to the chunk. The rest are overlapping context.
    """

    rows: np.ndarray
    texts: pa.Array
    offset: int = 0
    start: int = 0
    end: int = _MAX_TEXT_LENGTH

    def owns(self, positions: np.ndarray) -> np.ndarray:
        return (positions >= self.start) & (positions < self.end)


@dataclass(frozen=True)
class TextSplitter:
    """Splits long texts after matches of ``pattern``, with an overlap of ``context`` matches on either side."""

    pattern: str
    context: int = 0

    def stretches(self, texts: pa.Array) -> Iterator[TextChunk]:
        """Yield the chunks of a batch in order. A batch with no long texts yields a single chunk."""
        next_row = 0
        for row in np.flatnonzero(
            pc.binary_length(texts).to_numpy() > STRETCH_LENGTH
        ).tolist():
            if next_row < row:
                yield TextChunk(np.arange(next_row, row), texts[next_row:row])
            yield from self._parts(row, texts[row].as_py().decode(errors="replace"))
            next_row = row + 1
        if next_row < len(texts) or not next_row:
            yield TextChunk(np.arange(next_row, len(texts)), texts[next_row:])

    def lists(
        self, function: Callable[[TextChunk], pa.ListArray], texts: pa.Array
    ) -> pa.ListArray:
        """Apply ``function`` to each chunk and concatenate the resulting lists per text."""
        rows, results = zip(
            *((chunk.rows, function(chunk)) for chunk in self.stretches(texts)),
            strict=True
        )
        combined = pa.concat_arrays(results)
        row_offsets = compute_group_offsets(np.concatenate(rows), len(texts))
        return pa.ListArray.from_arrays(
            combined.offsets.take(row_offsets), combined.values
        )

    def _parts(self, row: int, text: str) -> Iterator[TextChunk]:
        pattern, num_bounds, offset, start = (
            re.compile(self.pattern),
            2 * self.context + 1,
            0,
            0,
        )
        while start < len(text):
            bounds = [
                match.end()
                for match in islice(
                    pattern.finditer(text, start + STRETCH_LENGTH), num_bounds
                )
            ]
            bounds += [len(text)] * (num_bounds - len(bounds))
            chunk_texts = pa.array([text[offset : bounds[-1]].encode()], pa.binary())
            end = bounds[self.context]
            yield TextChunk(
                np.array([row]), chunk_texts, offset, start - offset, end - offset
            )
            offset, start = bounds[0], end
