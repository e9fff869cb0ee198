from collections import Counter

import pytest

import corpus_pipeline
from kerbline.llm import bpe, jobs
from kerbline.storage.scratch import materialize
from tests.llm.support import (
    make_toxic_text,
    make_text,
    table,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
CLEAN, TOXIC = range(400), range(1000, 1080)
COPY, NEAR_COPY, EMPTY, NULL, LONG = range(2000, 2005)


def write_corpus(spark, corpus_dir, rows, labels) -> str:
    with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = {
        **{doc_id: make_text(doc_id) for doc_id in CLEAN},
        **{doc_id: make_toxic_text(doc_id) for doc_id in TOXIC},
    }
    texts |= {
        COPY: make_text(1).upper(),
        NEAR_COPY: f"{make_text(2)} ba",
        EMPTY: "",
        NULL: None,
        LONG: make_text(-1, 30_000),
    }
    rows = [
        (doc_id, text, "xx", [None, "books", "web"][doc_id % 3])
        for doc_id, text in texts.items()
    ]
    labels = [
        *((doc_id, 0) for doc_id in CLEAN),
        *((doc_id, 1) for doc_id in TOXIC[:60]),
    ]
    rows += [rows[5], (None, make_text(900), None, "web")]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows, labels)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs_df, ids_by_stage = jobs.read_corpus_table(spark, folder), {}
    for stage_name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, folder))
        assert output_df.dtypes == docs_df.dtypes
        docs_df, ids_by_stage[stage_name] = output_df, Counter(
            row.doc_id for row in output_df.select("doc_id").collect()
        )
    assert ids_by_stage["toxicity"] == Counter(
        [*CLEAN, COPY, NEAR_COPY, EMPTY, NULL, LONG, 5, None]
    )
    assert ids_by_stage["toxicity"] - ids_by_stage["exact_dedup"] == Counter(
        [1, 5, EMPTY]
    )
    assert ids_by_stage["exact_dedup"] - ids_by_stage["near_dedup"] == Counter(
        [NEAR_COPY]
    )
    assert (
        ids_by_stage["mix_sources"].keys() < ids_by_stage["near_dedup"].keys()
        and 1 < max(ids_by_stage["mix_sources"].values()) <= 3
    )

    tokens_df = corpus_pipeline.run(spark, folder)
    decoded = (
        bpe.decode(tokens_df, bpe.Tokenizer.from_file(jobs.VOCABULARY_FILE))
        .select("doc_id", "decoded")
        .collect()
    )
    expected = [(row.doc_id, (row.text or "").encode()) for row in docs_df.collect()]
    assert Counter((doc_id, bytes(text)) for doc_id, text in decoded) == Counter(
        expected
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )
