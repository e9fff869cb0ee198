"""Pre-tokenization: split texts into pre-tokens, whose boundaries BPE merges never cross."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbline.llm.characters import (
    CAPITAL,
    LETTER,
    MARK,
    SPACE,
    SYMBOL,
    classify_code_points,
)
from kerbline.llm.stretches import TextSplitter, TextChunk

# Pre-tokens are the matches of this pattern: English contractions, and runs of letters, digits, symbols or
# whitespace. :func:`split` is a vectorized equivalent that is many times faster than running the regex.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Safe chunk boundary: no pre-token contains a non-whitespace character followed by a space.
_SPACE_SPLITTER = TextSplitter(r"\S(?= )")

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_PADDING = b"\0" * 3


def split(texts: pa.Array) -> pa.ListArray:
    """Return the pre-tokens of each UTF-8 text as bytes. Invalid byte sequences are replaced with U+FFFD."""
    return _SPACE_SPLITTER.lists(_split_chunk, texts)


def _split_chunk(stretch: TextChunk) -> pa.ListArray:
    sanitized = [
        text.decode(errors="replace").encode() for text in stretch.texts.to_pylist()
    ]
    content = b"".join([*sanitized, _PADDING])
    text_offsets = np.cumsum([0, *map(len, sanitized)])
    codes = np.frombuffer(content, np.uint8)
    classes = _classify_bytes(codes)
    is_text_start = np.zeros(len(codes), bool)
    is_text_start[text_offsets] = True
    is_token_start = is_text_start.copy()
    is_token_start[1:] |= classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run that precedes non-whitespace. A plain space joins the next token.
    last_whitespace = np.flatnonzero(
        (classes[:-1] == SPACE) & is_token_start[1:] & ~is_text_start[1:]
    )
    is_token_start[last_whitespace + 1] = codes[last_whitespace] != ord(" ")
    while (is_continuation_byte := codes[last_whitespace] >> 6 == 0b10).any():
        last_whitespace -= is_continuation_byte
    is_token_start[last_whitespace] = True

    apostrophes = np.flatnonzero(is_token_start & (codes == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, start=1):
            matches = matches[
                (codes[matches + i] == letter) & ~is_text_start[matches + i]
            ]
        is_token_start[matches + 1], is_token_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    offsets = np.flatnonzero(is_token_start[: text_offsets[-1] + 1]).astype(np.int32)
    tokens = pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(content)],
    )
    return pa.ListArray.from_arrays(
        pc.cast(np.searchsorted(offsets, text_offsets), pa.int32()), tokens
    )


def _classify_bytes(codes: np.ndarray) -> np.ndarray:
    """Return the class of the character each byte belongs to: whitespace, letter, digit or symbol."""
    classes = _to_pattern_classes(classify_code_points(np.arange(256))).take(codes)
    non_ascii = np.flatnonzero(codes >= 0x80)
    code_points = np.frombuffer(
        codes[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    classes[non_ascii] = _to_pattern_classes(classify_code_points(code_points))[
        np.cumsum(codes[non_ascii] >= 0xC0) - 1
    ]
    return classes


def _to_pattern_classes(classes: np.ndarray) -> np.ndarray:
    return np.where(
        classes == CAPITAL, LETTER, np.where(classes == MARK, SYMBOL, classes)
    )
