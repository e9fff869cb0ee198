import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kerbline.llm import jobs
from kerbline.llm.sharding import Ring, assign_shards, write_shards
from kerbline.session import settings
from tests.llm.support import collect_by_id, table, with_conflicting_columns
from tests.support import assert_rows_equal, largest_task_share, get_physical_plan


def assert_balanced_and_gapless(rows, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    counts = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert max(counts) - min(counts) <= 1 and sum(counts) == len(rows)


def test_rows_use_primary_shard_or_overflow_clockwise_past_full_shards(spark):
    docs_df = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.xxhash64("id").alias("place")
    )
    rows = assign_shards(docs_df, 7, slack=0.05, virtual_nodes=4).collect()
    ring = Ring(7, 4)
    loads = Counter(row.shard for row in rows)
    assert max(loads.values()) == 450 and any(
        row.shard != row.home_shard for row in rows
    )
    for row in rows:
        node_index = bisect_left(ring.places, row.place) % len(ring.places)
        probe_order = ring.shards[node_index:] + ring.shards[:node_index]
        assert row.home_shard == probe_order[0]
        assert all(
            loads[shard] == 450 for shard in probe_order[: probe_order.index(row.shard)]
        )


def test_adding_shard_reassigns_few_rows(spark):
    docs_df = spark.range(20_000).toDF("doc_id")
    before, after = (
        collect_by_id(assign_shards(docs_df, num_shards)) for num_shards in (16, 17)
    )
    assert_balanced_and_gapless(list(after.values()), 17)
    assert all(
        after[doc_id].home_shard in (row.home_shard, 16)
        for doc_id, row in before.items()
    )
    assert (
        sum(after[doc_id].shard != row.shard for doc_id, row in before.items())
        < 2 * len(before) / 17
    )


def test_edge_case_rows_are_balanced_regardless_of_partitioning(spark):
    rows = [
        (None, None),
        (None, "x"),
        (1, ""),
        (2, "long " * 200_000),
        *[(3, "same")] * 40,
    ]
    single_partition_rows, multi_partition_rows = (
        assign_shards(table(spark, rows).repartition(n), 4).collect() for n in (1, 5)
    )
    assert_balanced_and_gapless(single_partition_rows, 4)
    assert_rows_equal([row[:2] for row in single_partition_rows], rows)
    assert_rows_equal(single_partition_rows, multi_partition_rows)


def test_distributes_hot_key_across_tasks(spark, as_if_large):
    docs_df = spark.range(6000).select(
        F.lit(1).alias("doc_id"), F.col("id").cast("string").alias("text")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert largest_task_share(assign_shards(docs_df, 4).where("slot >= 0")) < 0.25


def test_preserves_columns_handles_empty_input_and_rejects_zero_shards(spark):
    docs_df = with_conflicting_columns(table(spark, [(1, "a")]))
    (row,) = assign_shards(docs_df, 1).collect()
    assert (row.shard, row.slot, row["row"], row["a.b"], row.tags) == (
        0,
        0,
        "mine",
        "mine",
        {"k": 1},
    )
    assert assign_shards(docs_df.limit(0), 3).count() == 0
    with pytest.raises(ValueError):
        assign_shards(docs_df, 0)


def test_writes_output_partitioned_by_shard(spark, tmp_path):
    sharded_df = assign_shards(spark.range(50).toDF("doc_id"), 3)
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=10)
    assert len(list(tmp_path.glob("shards/shard=*/part-*"))) == 6
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns),
        sharded_df.collect(),
    )


def test_job_preserves_all_texts_without_python_operators(spark, data_dir):
    result_df = jobs.shard_documents(spark, data_dir)
    assert not any(
        name in get_physical_plan(result_df)
        for name in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
    rows = result_df.collect()
    docs = jobs.read_corpus_table(spark, data_dir).collect()
    assert_balanced_and_gapless(rows, 16)
    expected = [
        (doc.doc_id, len(doc.text.encode()) + 1, zlib.crc32(doc.text.encode()), "rows")
        for doc in docs
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
