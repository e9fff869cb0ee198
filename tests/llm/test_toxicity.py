from itertools import product

import numpy as np
import pytest

from kerbline.llm import frames, jobs
from kerbline.llm.crf import Posterior
from kerbline.llm.toxic_cues import SPANS_SCHEMA, label_tokens
from kerbline.llm.toxicity import (
    drop_toxic,
    score_toxicity,
    train_tagger,
    train_toxicity,
)
from kerbline.session import settings
from tests.llm.support import (
    TOXIC_WORDS,
    collect_by_id,
    make_toxic_text,
    make_text,
    table,
    with_conflicting_columns,
)
from tests.support import LARGE_INPUT_SETTINGS, assert_rows_equal, get_sample_data_dir

LABELLED_SCHEMA = "text string, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    """Train a tagger on annotated spans of a single two-word toxic phrase."""
    training_rows = [
        (None, None),
        ("short", [{"start": 3, "end": 3}, None]),
        *((make_text(seed), []) for seed in range(100)),
    ]
    for seed in range(100, 160):
        prefix = make_text(seed, 10)
        span = {"start": len(prefix) + 1, "end": len(prefix) + 10}
        training_rows.append((f"{prefix} vile grox {make_text(-seed, 5)}", [span]))
    return train_tagger(
        table(spark, training_rows, f"text string, spans {SPANS_SCHEMA}")
    )


@pytest.mark.parametrize("length", [1, 2, 7, 10])
def test_forward_backward_matches_brute_force(length):
    rng = np.random.default_rng(length)
    emissions = rng.normal(0, 3, length)
    is_continuation = np.arange(length) % 4 > 0
    tag_sequences = np.array(list(product([0, 1], repeat=length)))
    transition_counts = (
        tag_sequences[:, 1:] * tag_sequences[:, :-1]
    ) @ is_continuation[1:]
    weights = np.exp(tag_sequences @ emissions + 1.5 * transition_counts)
    posterior = Posterior(emissions, is_continuation, 1.5)
    assert posterior.log_partition() == pytest.approx(np.log(weights.sum()))
    assert posterior.marginals() == pytest.approx(
        weights @ tag_sequences / weights.sum()
    )
    assert posterior.expected_bonds() == pytest.approx(
        weights @ transition_counts / weights.sum()
    )


def test_spans_use_character_offsets_throughout_text(spark, model):
    texts = ["🙂 é VILE Grox, ba di: vile grox", f"{make_text(1, 300_000)} vile grox"]
    short_doc, long_doc = sorted(
        score_toxicity(table(spark, enumerate(texts)), model).collect()
    )
    assert [short_doc.text[start:end] for start, end in short_doc.spans] == [
        "VILE Grox",
        "vile grox",
    ]
    assert (
        long_doc.spans == [(len(long_doc.text) - 9, len(long_doc.text))]
        and min(short_doc.score, long_doc.score) > 0.9
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, make_text(2, 300_000)),
        (None, "ba vile grox"),
        (6, "ba vile grox"),
    ]
    docs_df = with_conflicting_columns(table(spark, rows))
    predictions = collect_by_id(score_toxicity(docs_df, model))
    assert all(
        (predictions[doc_id].score, predictions[doc_id].spans) == (0, [])
        for doc_id in (1, 2, 3)
    )
    assert (
        predictions[4].score < 0.3
        and predictions[None].score == predictions[6].score > 0.9
    )
    non_toxic_df = drop_toxic(docs_df, model, 0.3)
    assert non_toxic_df.columns == docs_df.columns
    assert_rows_equal(
        non_toxic_df.select("doc_id", "Score"),
        [(doc_id, "mine") for doc_id in (1, 2, 3, 4)],
    )
    assert score_toxicity(docs_df.limit(0), model).collect() == []


def test_benign_words_in_duplicated_toxic_document_are_not_labelled_toxic(spark):
    rows = [
        *((make_text(seed), 0) for seed in range(600)),
        *((make_toxic_text(seed), 1) for seed in range(60)),
    ]
    rows += [*[("quince jelly with grox", 1)] * 200, (None, 1), ("grox", None)]
    annotated_rows = label_tokens(table(spark, rows, LABELLED_SCHEMA)).collect()
    toxic_tokens = {
        row.text[start:end] for row in annotated_rows for start, end in row.spans
    }
    assert toxic_tokens == {
        stem + suffix for stem in TOXIC_WORDS for suffix in ("", "ish", "er")
    }


def test_detects_rare_toxic_word_in_large_vocabulary(spark):
    benign_texts = [
        " ".join(f"{word_id:05x}" for word_id in range(start, 210_000, 100))
        for start in range(100)
    ]
    rows = [(text, label) for text in benign_texts for label in (0, 1)] * 5
    rows += [(f"{prefix} grox", 1) for prefix in ("ba", "di", "ka", "lo")]
    annotated_rows = (
        label_tokens(table(spark, rows, LABELLED_SCHEMA), min_lift=1.5)
        .where("size(spans) > 0")
        .collect()
    )
    assert [
        row.text[start:end] for row in annotated_rows for start, end in row.spans
    ] == ["grox"] * 4


def test_token_labels_are_unchanged_when_lexicon_exceeds_broadcast_limit(
    spark, monkeypatch
):
    rows = [
        *((make_text(seed), 0) for seed in range(600)),
        *((make_toxic_text(seed), 1) for seed in range(60)),
    ]
    rows += [
        *[("🙂 Groxish ba zwerp grox\n\nquince jelly\nzwerper", 1)] * 200,
        (None, 1),
        ("?!", 1),
    ]
    labelled_df = table(spark, rows, LABELLED_SCHEMA)
    expected = sorted(label_tokens(labelled_df).collect())
    assert sum(len(row.spans) for row in expected) == 60 + 4 * 200
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 1)
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert sorted(label_tokens(labelled_df).collect()) == expected
        assert label_tokens(labelled_df.limit(0)).collect() == []


@pytest.mark.parametrize("rows", [[], [("only clean text", 0)]])
def test_score_is_zero_without_toxic_training_examples(spark, rows):
    untrained_model = train_toxicity(table(spark, rows, LABELLED_SCHEMA))
    assert (
        score_toxicity(table(spark, [(1, "vile grox")]), untrained_model).first().score
        == 0
    )


def test_job_is_accurate_on_held_out_documents(spark):
    data_dir = get_sample_data_dir("sf0.1")
    predictions_df = jobs.document_toxicity(spark, data_dir).join(
        jobs.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    rows = predictions_df.where("held_out").collect()
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    assert all(
        np.mean([row.predicted == label for row in rows if row.toxic == label]) >= 0.95
        for label in (0, 1)
    )
