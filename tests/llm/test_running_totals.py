from collections import Counter

import pytest
from pyspark.sql import functions as F

from kerbline.llm import jobs
from kerbline.llm.frames import word_count
from kerbline.llm.mixing import plan_mix
from kerbline.llm.running_totals import ROWS_PER_CELL_SETTING, BucketedRows
from kerbline.llm.sharding import assign_shards
from kerbline.session import settings
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, largest_task_share, get_physical_plan

SMALL_CELL_SETTINGS = {ROWS_PER_CELL_SETTING: 20}


@pytest.fixture
def repeated(spark):
    """Return a skewed DataFrame in which two thirds of the rows are identical."""
    ids_df = spark.range(3000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, id, NULL) AS doc_id"
    )
    text_expr = "repeat('ba ', int(nvl(doc_id % 7, 2))) AS text"
    source_expr = "string(doc_id % 4) AS source"
    return with_conflicting_columns(ids_df.selectExpr("doc_id", text_expr, source_expr))


def test_running_totals_are_correct_across_skewed_and_regular_buckets(
    spark, either_size
):
    positions_df = spark.range(900, numPartitions=3).selectExpr(
        "id % 2 AS key", "if(id % 3 = 0, id, 401) AS place"
    )
    input_df = positions_df.selectExpr(
        "*", "place div 100 AS coarse", "place div 10 AS fine", "place % 7 AS amount"
    )
    expected, totals = [], Counter()
    for row in sorted(input_df.collect()):
        expected.append((row.key, row.place, totals[row.key]))
        totals[row.key] += row.amount
    with settings(spark, SMALL_CELL_SETTINGS):
        result_df = BucketedRows(input_df, "key", ["coarse", "fine"]).with_total_before(
            ["place"]
        )
    assert_rows_equal(result_df.select("key", "place", "before"), expected)


@pytest.mark.parametrize(
    ("operator", "results"),
    [
        pytest.param(lambda df: assign_shards(df, 5), ["shard", "slot"], id="sharding"),
        pytest.param(
            lambda df: plan_mix(df, jobs.RECIPE, word_count("text")),
            ["target", "taken"],
            id="mixing",
        ),
    ],
)
def test_distributes_duplicate_rows_across_tasks_without_changing_results(
    spark, repeated, operator, results
):
    expected = operator(repeated).select("doc_id", *results).collect()
    with settings(spark, {**SMALL_CELL_SETTINGS, "spark.sql.adaptive.enabled": False}):
        result_df = operator(repeated).select("doc_id", *results)
        assert_rows_equal(result_df, expected)
        assert "Python" not in get_physical_plan(result_df)
        assert largest_task_share(result_df.where(F.col(results[-1]) >= 0)) < 0.25
