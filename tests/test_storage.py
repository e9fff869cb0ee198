from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from kerbline.plans.measures import ObservedFrame
from kerbline.session import settings
from kerbline.sources.literals import literal_rows
from kerbline.storage import files, writes
from kerbline.storage.keyed_table import KeyedTable, open_table
from kerbline.storage.scratch import CHECKPOINT_DIR, Checkpoint, short_lived_scratch
from tests.support import assert_rows_equal, list_parquet_files, get_physical_plan

SCHEMA = "id bigint, fare int, dt date"
MONDAY = date(2024, 1, 8)
TUESDAY = date(2024, 1, 9)
INITIAL_ROWS = [(1, 10, MONDAY), (2, None, TUESDAY), (3, 30, None)]


@pytest.fixture
def rows(spark):
    return partial(literal_rows, spark, schema=SCHEMA)


@pytest.fixture
def table(rows, tmp_path):
    return writes.publish(rows(INITIAL_ROWS), str(tmp_path / "a table [1]"), ["dt"])


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(
        spark,
        str(tmp_path / "keyed"),
        SCHEMA,
        keys=["id"],
        sequence=["dt"],
        max_folders=3,
    )


def test_failed_write_leaves_table_unchanged(spark, rows, tmp_path):
    table = writes.publish(rows(INITIAL_ROWS), str(tmp_path))
    with pytest.raises(SparkRuntimeException):
        writes.rewrite(
            table,
            lambda df: df.withColumn(
                "fare", F.expr("IF(id = 3, raise_error('stop'), 0)")
            ),
        )
    assert_rows_equal(table.refresh().read(), INITIAL_ROWS)


def test_overwrite_partitions_replaces_only_partitions_in_batch(table, rows):
    tuesday_folders = [
        folder for folder in table.folders() if folder.endswith(str(TUESDAY))
    ]
    assert writes.overwrite_partitions(
        table, rows([(7, 70, MONDAY), (8, 80, None)])
    ) == {str(MONDAY), None}
    assert_rows_equal(
        table.read(), [(7, 70, MONDAY), (2, None, TUESDAY), (8, 80, None)]
    )
    assert set(tuesday_folders) < set(table.folders())


def test_merge_can_move_key_to_another_partition(table, rows):
    tuesday_folders = [
        folder for folder in table.folders() if folder.endswith(str(TUESDAY))
    ]
    writes.merge(
        table, rows([(3, 33, MONDAY), (4, 40, TUESDAY)]), ["id"], update=["dt"]
    )
    assert_rows_equal(
        table.read(),
        [(1, 10, MONDAY), (2, None, TUESDAY), (3, 30, MONDAY), (4, 40, TUESDAY)],
    )
    assert set(tuesday_folders) < set(table.folders())


def test_insert_missing_leaves_existing_rows_unchanged(table, rows):
    for _ in range(2):
        writes.insert_missing(table, rows([(1, 99, TUESDAY), (4, 40, TUESDAY)]), ["id"])
    assert_rows_equal(table.read(), [*INITIAL_ROWS, (4, 40, TUESDAY)])


def test_delete_keeps_rows_where_predicate_is_null(table):
    writes.delete(table, F.col("fare") > 0)
    assert_rows_equal(table.read(), [(2, None, TUESDAY)])


def test_rollback_writes_no_data(table, tmp_path):
    writes.delete(table, F.col("id") == 1)
    files_before = list_parquet_files(tmp_path)
    table.rollback(1)
    assert list_parquet_files(tmp_path) == files_before
    assert_rows_equal(table.read(), INITIAL_ROWS)


def test_expire_lists_but_does_not_delete_files_from_previous_runs(
    table, rows, tmp_path, monkeypatch
):
    files_before = list_parquet_files(tmp_path)
    monkeypatch.setattr(files, "_made_here", set())
    writes.overwrite(table, rows([(9, 90, MONDAY)]))
    expiry = table.expire(timedelta(0), force=True)
    assert (expiry.removed, len(expiry.left_over)) == ([], 3)
    assert files_before < list_parquet_files(tmp_path)
    assert len(next(tmp_path.rglob("unused-*.txt")).read_text().splitlines()) == 3


def test_remove_owned_rejects_unowned_paths(spark, tmp_path):
    owned_folder = files.reserve_folder(str(tmp_path), "own-")
    for path in (str(tmp_path), f"{owned_folder}/..", f"{owned_folder}-sibling"):
        with pytest.raises(PermissionError):
            files.remove_owned(spark, path)


def test_keyed_table_keeps_latest_version_regardless_of_upsert_order(
    spark, keyed, rows
):
    batches = [
        [(1, 12, TUESDAY), (1, 11, MONDAY)],
        [(1, 11, MONDAY), (2, 20, MONDAY)],
        [(2, None, TUESDAY)],
    ]
    for batch in (*batches, batches[1]):
        keyed.upsert(rows(batch))
    assert len(keyed.table.folders(3)) == 3 and len(keyed.table.folders()) == 1
    for snapshot in (3, 4):
        assert_rows_equal(
            open_table(spark, keyed.table.path).read(snapshot),
            [(1, 12, TUESDAY), (2, None, TUESDAY)],
        )


def test_merge_on_read_of_small_batches_avoids_shuffling_large_base(spark, keyed, rows):
    keyed.upsert(
        spark.range(20_000).selectExpr(
            "nullif(id, 0) AS id", "0 AS fare", f"DATE '{MONDAY}' AS dt"
        )
    )
    keyed.upsert(
        rows([(None, 1, TUESDAY), (1, 2, TUESDAY), (2, 4, None), (-1, 8, MONDAY)])
    )
    assert "BroadcastHashJoin LeftAnti" in get_physical_plan(keyed.read())
    assert_rows_equal(
        keyed.read().selectExpr("count(*)", "sum(fare)"), [(20_001, 1 + 2 + 8)]
    )


def test_history_matches_each_snapshot(keyed, rows):
    for batch in [
        [(1, 1, TUESDAY)],
        [(1, 2, MONDAY), (2, 3, MONDAY)],
        [(2, 4, TUESDAY)],
        [(3, 5, MONDAY)],
    ]:
        keyed.upsert(rows(batch))
    keyed.table.rollback(2)
    history = keyed.history().collect()
    for snapshot in range(1, 6):
        visible_rows = [
            (row.id, row.fare, row.dt)
            for row in history
            if row.since <= snapshot < row.until
        ]
        assert_rows_equal(keyed.read(snapshot), visible_rows)


def test_checkpoint_uses_configured_directory(spark, tmp_path):
    with settings(
        spark,
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
            CHECKPOINT_DIR: tmp_path,
        },
    ):
        checkpoint = Checkpoint(spark.range(5), total=F.sum("id"))
    assert (
        checkpoint.metrics == {"total": 10}
        and checkpoint.rows.count() == 5
        and list_parquet_files(tmp_path)
    )
    checkpoint.release()
    assert not list_parquet_files(tmp_path)


def test_short_lived_scratch_is_deleted_on_context_exit(spark):
    with short_lived_scratch(spark):
        scoped = Checkpoint(spark.range(5))
    unscoped = Checkpoint(spark.range(5))
    assert (
        files.exists(spark, scoped.folder),
        files.exists(spark, unscoped.folder),
    ) == (False, True)


def test_observed_metrics_are_available_after_empty_shuffle(spark):
    observed = ObservedFrame(
        spark.range(9).where("id > 9"), rows=F.count("*"), top=F.max("id")
    )
    observed.rows.repartition("id").write.format("noop").mode("append").save()
    assert observed.metrics == {"rows": 0, "top": None}
