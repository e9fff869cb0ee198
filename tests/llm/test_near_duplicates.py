import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm import jobs
from kerbline.llm.characters import mix64
from kerbline.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
)
from kerbline.llm.prefix_filter import possible_matches
from kerbline.llm.setsketch import SetSketch
from kerbline.llm.shingles import ShingleSets
from tests.llm.support import (
    brute_force_near_duplicates,
    make_text,
    shingle_set,
    table,
    to_utf8_array,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal

SKETCH = SetSketch(336)


def compute_sketches(*sets: range) -> np.ndarray:
    set_indices = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    return SKETCH.of_sets(
        mix64(np.concatenate(sets).astype(np.uint64)), set_indices, len(sets)
    )


def apply_random_edits(
    rng: random.Random, original_words: list[str], num_edits: int
) -> str:
    edit_positions = set(rng.sample(range(len(original_words)), num_edits))
    return " ".join(
        f"x{rng.random()}" if position in edit_positions else word
        for position, word in enumerate(original_words)
    )


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÄ \t\n\x0b\x1c \x00", max_size=25), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_shingle_counts_are_exact_and_hashes_are_batch_independent(texts, width):
    batch_shingles = ShingleSets(to_utf8_array(texts), width)
    expected = [shingle_set(text, width) for text in texts]
    assert batch_shingles.sizes.tolist() == [len(shingles) for shingles in expected]
    assert len(set(batch_shingles.hashes())) == len(set().union(*expected))
    last_doc_shingles = ShingleSets(to_utf8_array(texts)[-1:], width)
    assert set(last_doc_shingles.hashes()) == set(
        batch_shingles.hashes()[batch_shingles.owners == len(texts) - 1]
    )


def test_merged_sketches_equal_sketch_of_union():
    single, small, large, union, empty = compute_sketches(
        range(1), range(1, 40), range(20, 50_000), range(50_000), range(0)
    )
    assert np.array_equal(
        SKETCH.merge(SKETCH.merge(single, small), SKETCH.merge(large, empty)), union
    )


@pytest.mark.parametrize(
    ("other", "similarity"),
    [(range(1000), 1), (range(800), 0.8), (range(500, 1500), 1 / 3)],
)
def test_joint_estimate_approximates_jaccard_similarity(other, similarity):
    registers = compute_sketches(range(1000), other)
    likelihood = SKETCH.compare(
        registers[0], 1000, registers[1:], np.array([len(other)])
    )
    assert likelihood.estimate()[0] == pytest.approx(similarity, abs=0.07)
    assert likelihood.could_reach(0.8, sigmas=4.75)[0] == (similarity >= 0.8)


def test_pairs_at_threshold_share_lsh_band_and_pass_likelihood_test():
    for start in range(0, 50_000, 100):
        registers = compute_sketches(
            range(start, start + 90), range(start + 10, start + 100)
        )
        assert (registers[0] == registers[1]).reshape(48, 7).all(axis=1).any()
        assert SKETCH.compare(
            registers[0], 90, registers[1:], np.array([90])
        ).could_reach(0.8, sigmas=4.75)[0]


@pytest.mark.parametrize("width", [2, 5])
def test_large_loose_cluster_matches_brute_force(spark, as_if_large, width):
    rng = random.Random(width)
    original_words = words(rng, 50 * width)
    shared_passage = " ".join(words(rng, 60))
    texts = [
        apply_random_edits(rng, original_words, rng.randint(1, 8)) for _ in range(150)
    ] + [make_text(0)] * 60
    texts += [f"{shared_passage} {make_text(seed, 12)}" for seed in range(120)] + [
        f"{shared_passage} {make_text(5, 11)}"
    ]
    texts += [make_text(seed) for seed in range(1, 40)]
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts, strict=True))
    result_df = find_near_duplicates(
        table(spark, rows), Similarity(width, block_documents=4)
    )
    assert_rows_equal(result_df, brute_force_near_duplicates(rows, width))


def test_prefix_filter_keeps_only_true_candidates_among_templated_documents(spark):
    template = make_text(0, 80)
    texts = [
        " ".join([template, *(f"w{doc_id}x{word_index}" for word_index in range(15))])
        for doc_id in range(300)
    ]
    texts += [texts[7], f"{texts[9]} more"]
    members = [
        (1, doc_id, 7 if doc_id == 300 else doc_id) for doc_id in range(len(texts))
    ]
    candidates_df = possible_matches(
        2,
        Fraction(4, 5),
        table(spark, members, "group bigint, id bigint, component bigint"),
        table(
            spark,
            enumerate(text.encode() for text in texts),
            "id bigint, payload binary",
        ),
    )
    assert_rows_equal(candidates_df.select("id"), [(9,), (301,)])


def test_handles_edge_case_rows(spark):
    long_text = make_text(1, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One"),
        (5, "one\t"),
        (6, "Ä b"),
        (7, "ä b"),
    ]
    rows += [(8, long_text), (9, long_text + " x")]
    rows += [
        (10, "a b c d e f"),
        (11, "a b c d e"),
        (12, "p q r s t"),
        (13, "p q r s"),
        (-4, "A B C D E F"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, [*rows, (None, "one"), (5, "one\t"), (5, None)])
    )
    expected = brute_force_near_duplicates(rows, 2) + [
        (None, 1, None, True),
        (5, 1, 4, False),
        (5, 0, 4, False),
    ]
    assert_rows_equal(find_near_duplicates(docs_df, Similarity(2)), expected)
    deduped_df = drop_near_duplicates(docs_df, Similarity(2))
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id"), [row[:1] for row in expected if row[3]]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, [])).count() == 0


def test_job_matches_brute_force(spark, data_dir):
    rows = jobs.read_corpus_table(spark, data_dir).select("doc_id", "text").collect()
    assert_rows_equal(
        jobs.near_duplicate_documents(spark, data_dir),
        brute_force_near_duplicates(rows, 2),
    )
