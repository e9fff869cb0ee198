import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbline.llm import jobs
from kerbline.llm.frames import bounded_sample
from kerbline.llm.quality import score_quality, train_quality
from tests.llm.support import (
    collect_by_id,
    make_text,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal

LABELLED_SCHEMA = "text string, quality int"


def make_low_quality_text(seed: int) -> str:
    sampled_words = words(random.Random(seed), 20)
    return (
        " | ".join(sampled_words)
        if seed % 2
        else " ".join(f"{word} {word} {word}" for word in sampled_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *((make_text(seed), 1) for seed in range(200)),
        *((make_low_quality_text(seed), 0) for seed in range(60)),
    ]
    return train_quality(
        table(
            spark,
            [*rows, (None, 0), ("no label", None), ("other label", 7)],
            LABELLED_SCHEMA,
        )
    )


def test_classifies_unseen_texts(spark, model):
    rows = [
        *((seed, make_text(seed)) for seed in range(500, 530)),
        *((-seed, make_low_quality_text(seed)) for seed in range(500, 530)),
    ]
    predictions = score_quality(table(spark, rows), model).collect()
    assert all(
        row.score > 0.7 if row.doc_id > 0 else row.score < 0.3 for row in predictions
    )


def test_handles_edge_case_rows(spark, model):
    long_text = make_text(1, 300_000)
    rows = [
        (1, None),
        (2, ""),
        (None, make_text(7)),
        (4, make_text(7)),
        (5, long_text),
        (6, f"{long_text} {make_low_quality_text(1)}"),
    ]
    docs_df = with_conflicting_columns(table(spark, rows))
    scores = {
        doc_id: row.score
        for doc_id, row in collect_by_id(score_quality(docs_df, model)).items()
    }
    assert all(0 <= score <= 1 for score in scores.values())
    assert (
        scores[1] == scores[2] and scores[None] == scores[4] and scores[6] < scores[5]
    )
    assert score_quality(docs_df.limit(0), model).collect() == []


def test_untrained_model_returns_neutral_score(spark):
    untrained_model = train_quality(table(spark, [], LABELLED_SCHEMA))
    assert_rows_equal(
        score_quality(table(spark, [(1, "text"), (2, None)]), untrained_model).select(
            "score"
        ),
        [(0.5,), (0.5,)],
    )


def test_bounded_sample_respects_limits_and_is_independent_of_partitioning(spark):
    input_df = spark.range(5000).withColumn("size", F.col("id") % 10)
    sample, repartitioned_sample = (
        bounded_sample(df, F.col("size"), 300, 10**9).collect()
        for df in (input_df, input_df.repartition(3))
    )
    assert 270 <= len(sample) <= 300 and set(sample) == set(repartitioned_sample)
    assert (
        900
        <= sum(
            row.size
            for row in bounded_sample(input_df, F.col("size"), 5000, 1000).collect()
        )
        <= 1000
    )


def test_training_data_excludes_held_out_labels(spark):
    docs_df = table(spark, [(doc_id, "text") for doc_id in range(40)])
    labels_df = table(
        spark,
        [*((doc_id, 1) for doc_id in range(1, 50)), (0, None), (1, 0)],
        "doc_id bigint, quality int",
    )
    expected = [
        (doc_id, "text", 1)
        for doc_id in range(1, 40)
        if zlib.crc32(str(doc_id).encode()) % 4 != 2
    ]
    assert_rows_equal(jobs.get_training_texts(docs_df, labels_df, "quality"), expected)


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    predictions_df = jobs.document_quality(spark, data_dir).join(
        jobs.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    rows = predictions_df.where("held_out").collect()
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    assert all(
        np.mean([row.predicted == label for row in rows if row.quality == label]) >= 0.9
        for label in (0, 1)
    )
