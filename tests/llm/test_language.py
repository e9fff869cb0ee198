import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from kerbline.llm import frames, jobs
from kerbline.llm.characters import NUM_CODE_POINTS
from kerbline.llm.language import (
    DistributedLanguageModel,
    compute_suffix_hashes,
    identify_language,
    train_language_id,
)
from tests.llm.support import collect_by_id, make_text, table, with_conflicting_columns

LABELLED_SCHEMA = "text string, lang string"


def make_second_language_text(seed: int, num_words: int = 60) -> str:
    """Generate text in a second synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["schr", "ölz", "ach", "tüm", "ing"], k=2))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def corpus():
    return [
        *((make_text(seed), "soft") for seed in range(300)),
        *((make_second_language_text(seed), "harsh") for seed in range(300)),
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    return train_language_id(
        table(
            spark,
            [*corpus, (None, "soft"), ("", "mute"), ("unlabelled", None)],
            LABELLED_SCHEMA,
        )
    )


def kneser_ney_cross_entropy(training_texts: list[str], text: str) -> float:
    """Compute cross-entropy using the recursive definition of an interpolated Kneser-Ney trigram model."""

    def extract_trigrams(line: str) -> list[str]:
        return [f"  {line.lower()}"[start : start + 3] for start in range(len(line))]

    counts = {
        3: Counter(ngram for line in training_texts for ngram in extract_trigrams(line))
    }
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def compute_probability(ngram: str) -> float:
        if not ngram:
            return 1 / NUM_CODE_POINTS
        ngram_counts = counts[len(ngram)]
        n1, n2 = (
            1 + sum(count == frequency for count in ngram_counts.values())
            for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        context_counts = [
            count
            for candidate, count in ngram_counts.items()
            if candidate[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return compute_probability(ngram[1:])
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(context_counts) * compute_probability(ngram[1:])
        ) / sum(context_counts)

    return -sum(
        math.log2(compute_probability(ngram)) for ngram in extract_trigrams(text)
    ) / len(text)


def test_cross_entropy_matches_recursive_definition(spark, corpus, model):
    text = f"{make_text(999, 20)} qux"
    (row,) = identify_language(table(spark, [(1, text)]), model).collect()
    assert row.cross_entropy == pytest.approx(
        kneser_ney_cross_entropy(
            [line for line, lang in corpus if lang == "soft"], text
        )
    )


def test_large_alphabet_model_with_over_a_million_ngrams_is_not_pruned(spark):
    # Synthetic text made of random CJK ideographs.
    rng = random.Random(0)
    alphabet = [chr(0x4E00 + offset) for offset in range(2000)]
    lines = ["".join(rng.choices(alphabet, k=6000)) for _ in range(100)]
    large_model = train_language_id(
        table(spark, [(line, "wide") for line in lines], LABELLED_SCHEMA)
    )
    text = max(lines[0][start : start + 4] for start in range(5000))
    (row,) = identify_language(table(spark, [(1, text)]), large_model).collect()
    assert row.cross_entropy == pytest.approx(kneser_ney_cross_entropy(lines, text))


def test_distributed_model_matches_broadcast_model(spark, corpus, model, monkeypatch):
    texts = [
        None,
        "",
        "12 + 3 …",
        "другой язык",
        make_second_language_text(1),
        make_second_language_text(1),
        f"{make_text(999, 20)} qux",
        make_text(3, 120_000),
    ]
    docs_df = with_conflicting_columns(table(spark, enumerate(texts)))
    expected = collect_by_id(identify_language(docs_df, model))
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 10)
    distributed_model = train_language_id(table(spark, corpus, LABELLED_SCHEMA))
    assert isinstance(distributed_model, DistributedLanguageModel)
    assert (
        distributed_model.usual == pytest.approx(model.usual)
        and distributed_model.limit == model.limit
    )
    actual = collect_by_id(identify_language(docs_df, distributed_model))
    assert actual.keys() == expected.keys() and actual[4][1:] == actual[5][1:]
    for doc_id, row in expected.items():
        approx_fields = {
            name: pytest.approx(row[name]) for name in ("score", "cross_entropy")
        }
        assert actual[doc_id].asDict() == row.asDict() | approx_fields
    assert identify_language(docs_df.limit(0), distributed_model).collect() == []


def test_pruned_model_probabilities_sum_to_one(spark, corpus):
    pruned_model = train_language_id(
        table(spark, corpus[:50], LABELLED_SCHEMA), order=4, max_ngrams=100
    ).models["soft"]
    assert len(pruned_model.shares.keys) == 100
    ngrams = np.column_stack(
        [np.tile([*map(ord, "a b")], (NUM_CODE_POINTS, 1)), np.arange(NUM_CODE_POINTS)]
    ).astype(np.uint32)
    assert pruned_model.probabilities(
        compute_suffix_hashes(ngrams)
    ).sum() == pytest.approx(1)


def test_rejects_unknown_languages_with_few_false_rejections(spark, model):
    rows = [
        (-1, "это предложение на другом языке"),
        *((seed, make_text(seed)) for seed in range(1000, 1200)),
    ]
    predictions = collect_by_id(identify_language(table(spark, rows), model))
    assert predictions.pop(-1).rejected and {
        row.lang_pred for row in predictions.values()
    } == {"soft"}
    assert sum(row.rejected for row in predictions.values()) <= 15


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 …"),
        (None, make_second_language_text(1)),
        (5, make_second_language_text(1)),
    ]
    rows += [(6, f"{make_second_language_text(2)} {make_text(3, 300_000)}")]
    docs_df = with_conflicting_columns(table(spark, rows))
    predictions = collect_by_id(identify_language(docs_df, model))
    assert [predictions[doc_id].lang_pred for doc_id, _ in rows] == [
        "und",
        "und",
        "und",
        "harsh",
        "harsh",
        "soft",
    ]
    assert (
        predictions[3].score == 0
        and 0.99 < predictions[None].score == predictions[5].score <= 1
        and predictions[5]["result"] == "mine"
    )
    assert identify_language(docs_df.limit(0), model).collect() == []


def test_ties_break_alphabetically_and_untrained_model_predicts_undetermined(spark):
    tied_training_df = table(
        spark, [("same text", "b"), ("same text", "a")], LABELLED_SCHEMA
    )
    docs_df = table(spark, [(1, "text")])
    assert identify_language(docs_df, train_language_id(tied_training_df)).first()[
        2:4
    ] == ("a", 0.5)
    assert identify_language(
        docs_df, train_language_id(tied_training_df.limit(0))
    ).first()[2:4] == ("und", 0.0)


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    predictions = (
        jobs.document_languages(spark, data_dir)
        .join(jobs.read_corpus_table(spark, data_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        >= 0.99
    )
