import hashlib
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from kerbline.llm import jobs, sql
from kerbline.llm.exact_copies import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_rows_equal

LONG_TEXT = "word " * 300_000
ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, " "),
        (4, "Äpfel AB"),
        (5, "Äpfel ab"),
        (6, "äpfel ab"),
        (7, "ab "),
        (8, "AB"),
    ],
    *[
        (None, "ab"),
        (None, "alone"),
        (9, LONG_TEXT + "a"),
        (10, LONG_TEXT + "b"),
        (11, LONG_TEXT.upper() + "A"),
        (12, "twice"),
    ],
    *[
        (12, "twice"),
        *((doc_id, "Hot" if doc_id % 2 else "hOT") for doc_id in range(100, 900)),
    ],
]


def expected_duplicate_groups() -> dict[bytes, list]:
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[(text or "").encode().lower()].append((doc_id, text))
    return {
        content: sorted(rows, key=lambda row: row[0] or 0)
        for content, rows in groups.items()
    }


def colliding_digest(content):
    return (F.length(content) % 3).cast("string")


@pytest.mark.parametrize("digest", [sha256, colliding_digest])
def test_deduplicates_by_content_despite_hash_collisions(spark, either_size, digest):
    docs_df = with_conflicting_columns(table(spark, ROWS, partitions=8))
    expected = [
        (doc_id, rows[-1][0], len(rows), doc_id == rows[-1][0])
        for rows in expected_duplicate_groups().values()
        for doc_id, _ in rows
    ]
    assert_rows_equal(
        find_exact_duplicates(docs_df, digest=digest).drop("digest"), expected
    )
    deduped_df = drop_exact_duplicates(docs_df, digest=digest)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [rows[-1] for rows in expected_duplicate_groups().values()],
    )


def test_digest_uses_normalised_text(spark):
    digests_df = find_exact_duplicates(table(spark, [(1, None), (2, "Äb C")])).select(
        "doc_id", "digest"
    )
    assert_rows_equal(
        digests_df,
        [
            (1, hashlib.sha256(b"").hexdigest()),
            (2, hashlib.sha256("Äb c".encode()).hexdigest()),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(table(spark, [])).count()
        == drop_exact_duplicates(table(spark, [])).count()
        == 0
    )


def test_job_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    result_df = jobs.exact_duplicate_documents(spark, data_dir)
    expected = connection.sql(sql.EXACT_DUPLICATE_DOCUMENTS)
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df, expected.fetchall())
