"""Test that vectorised text processing is independent of batching and chunking, including for invalid UTF-8."""

import random
import tracemalloc
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from kerbline.llm import bpe, jobs, language, stretches, toxic_cues
from kerbline.llm.batches import pieces, iter_sorted_groups
from kerbline.llm.language import train_language_id
from kerbline.llm.licences import train_licence_scanner
from kerbline.llm.near_duplicates import Similarity
from kerbline.llm.quality import train_quality
from kerbline.llm.toxicity import train_toxicity
from tests.llm.support import make_toxic_text, make_text, table

# Synthetic text fragments, some of them deliberately invalid UTF-8.
TEXT_FRAGMENTS = [
    b" ",
    b"\n",
    b"\r\n",
    b".",
    b"\0",
    b"\xff",
    b"\xc3",
    "é🙂".encode(),
    b"ba",
    b"grox",
    b"All rights reserved",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=6).map(b"".join),
    min_size=1,
    max_size=4,
)

as_array = partial(pa.array, type=pa.binary())


@pytest.fixture(scope="module")
def functions(spark):
    # The first partition contains only null texts.
    rows = [(None, i % 2) for i in range(300)]
    rows += [
        *((make_text(seed), 0) for seed in range(300)),
        *((make_toxic_text(seed), 1) for seed in range(60)),
    ]
    docs = table(spark, rows, "text string, label int")
    return [
        train_language_id(docs, "label").identify,
        train_quality(docs, "label").scores,
        train_toxicity(docs, "label").tag,
        train_licence_scanner(docs).scan,
        Similarity(2).sketch_texts,
        bpe.Tokenizer.from_file(jobs.VOCABULARY_FILE).round_trip,
    ]


def test_batched_results_match_single_text_results(functions):
    @settings(deadline=None, max_examples=60, derandomize=True)
    @example([b""])
    @given(TEXTS)
    def check_batch_invariance(texts: list[bytes]) -> None:
        for function in functions:
            assert function(as_array(texts)).to_pylist() == [
                function(as_array([text]))[0].as_py() for text in texts
            ]

    check_batch_invariance()


@pytest.fixture
def uneven_texts():
    """Return long texts made of fragments, licence notices and toxic words, plus short and unsplittable texts."""
    rng = random.Random(0)
    fragments = [
        *TEXT_FRAGMENTS,
        b"  ",
        b" 's",
        b" grox zwerp grox ",
        b".\nAll rights reserved.\n",
        f" {make_text(1, 9)} ".encode(),
    ]
    first_text, second_text = (
        b"".join(rng.choices(fragments, k=1000)) for _ in range(2)
    )
    return as_array(
        [
            b"",
            b"ba grox",
            first_text,
            second_text,
            b"di",
            b"a" * 900,
            b" " * 900 + b"ba",
            make_text(2, 700).encode(),
        ]
    )


def assert_arrays_match(actual: pa.Array, expected: pa.Array) -> None:
    if pa.types.is_struct(expected.type):
        for actual_field, expected_field in zip(
            actual.flatten(), expected.flatten(), strict=True
        ):
            assert_arrays_match(actual_field, expected_field)
    elif pa.types.is_floating(expected.type):
        np.testing.assert_allclose(np.array(actual), np.array(expected), rtol=1e-9)
    else:
        assert actual.to_pylist() == expected.to_pylist()


@pytest.mark.parametrize("length", [61, 700])
def test_chunked_results_match_unchunked(functions, uneven_texts, monkeypatch, length):
    unchunked_results = [function(uneven_texts) for function in functions]
    monkeypatch.setattr(stretches, "STRETCH_LENGTH", length)
    for function, expected in zip(functions, unchunked_results, strict=True):
        assert_arrays_match(function(uneven_texts), expected)


def test_chunked_training_stats_match_unchunked(uneven_texts, monkeypatch):
    labels = {
        "lang": ["xx"] * len(uneven_texts),
        "is_aside": [False] * len(uneven_texts),
    }
    batch = pa.record_batch({"text": uneven_texts, **labels})
    cues = toxic_cues._Words(as_array([b"grox zwerp"])).cue_counts()[0]

    def compute_stats() -> list:
        totals = Counter()
        for key_column, count_batches in (
            ("gram", language._count_batch_ngrams(3, batch)),
            ("cue", toxic_cues._count_cues([batch])),
        ):
            for row in (
                row for count_batch in count_batches for row in count_batch.to_pylist()
            ):
                totals[row[key_column]] += row["count"]
        occurrences = stretches.TextSplitter(toxic_cues.WORD_END, 1).lists(
            partial(toxic_cues._cue_occurrences, cues), uneven_texts
        )
        spans = stretches.TextSplitter(toxic_cues.WORD_END).lists(
            partial(toxic_cues._matching_spans, cues), uneven_texts
        )
        return [totals, occurrences.to_pylist(), spans.to_pylist()]

    unchunked_stats = compute_stats()
    monkeypatch.setattr(stretches, "STRETCH_LENGTH", 61)
    assert compute_stats() == unchunked_stats


def test_scoring_long_text_has_bounded_peak_memory(functions, monkeypatch):
    monkeypatch.setattr(stretches, "STRETCH_LENGTH", 1 << 16)
    texts = as_array([f"{make_text(3, 400)}\n".encode() * 2000])
    for score in functions[:4]:
        score(as_array([b"ba"]))
        tracemalloc.start()
        score(texts)
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak_bytes < 15 * texts.nbytes


def test_slices_cover_batch_in_order_with_bounded_size():
    sizes = np.array([10, 5000, 10, 10, 900, 900, 0])
    slices = list(pieces(as_array([b"x" * size for size in sizes]), size=1000))
    assert np.array_equal(
        np.concatenate([sizes[batch_slice] for batch_slice in slices]), sizes
    )
    assert all(sizes[batch_slice][1:].sum() < 1000 for batch_slice in slices)


def test_sorted_groups_are_merged_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2], [2, 3, 3])
    ]
    assert [
        group["key"].to_pylist() for group in iter_sorted_groups(batches, "key")
    ] == [[1], [2, 2, 2], [3, 3]]
