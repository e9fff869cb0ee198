import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kerbline.operators import keyed, profiling
from kerbline.operators.as_of import as_of_join
from kerbline.operators.checks import DataQualityError, require_raises, require_unique
from kerbline.operators.numbering import with_row_number
from kerbline.operators.sequences import (
    Sequences,
    preceding_max,
    next_non_null,
    row_number,
    previous_non_null,
)
from kerbline.operators.skew import (
    HotKeys,
    hot_key_split_join,
    lookup_join,
    salted_join,
)
from kerbline.operators.unions import _to_bitmap_words, union_sizes
from kerbline.plans.executed import plan_summary
from kerbline.session import settings
from kerbline.sources.literals import literal_rows
from tests.support import assert_rows_equal, largest_task_share, get_physical_plan


@pytest.fixture
def unmerged_tasks(spark, as_if_large):
    """Disable AQE so that small shuffle partitions are not coalesced and task skew can be measured."""
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        yield


@pytest.fixture
def skewed_facts(spark):
    """Return a fact table where 60% of rows have key 0 and 10% have a null key."""
    key_expr = "CASE WHEN id % 10 < 6 THEN 0 WHEN id % 10 > 6 THEN id % 97 END AS key"
    return spark.range(6000, numPartitions=4).selectExpr("id", key_expr)


@pytest.fixture
def dimension(spark):
    return spark.range(60).selectExpr("int(id) AS key", "concat('name ', id) AS name")


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    rows = [(1, 1, "old"), (1, 2, None), (None, 1, "a"), (None, None, "b")]
    latest_df = keyed.latest_per_key(
        literal_rows(spark, rows, "key int, version int, text string"),
        ["key"],
        ["version"],
    )
    assert_rows_equal(latest_df, [(1, 2, None), (None, 1, "a")])


def test_upsert_updates_only_specified_columns_including_nulls(spark):
    schema = "id int, fare int, loaded int"
    target_df = literal_rows(spark, [(1, 10, None), (2, 20, 1)], schema)
    source_df = literal_rows(spark, [(1, None, 2), (3, 30, 2)], schema)
    assert_rows_equal(
        keyed.upsert(target_df, source_df, ["id"], ["fare"]),
        [(1, None, None), (2, 20, 1), (3, 30, 2)],
    )


def test_diff_by_key_uses_null_safe_equality(spark):
    left_df = literal_rows(
        spark, [(1, None), (2, None), (3, 3), (4, None)], "id int, v int"
    )
    right_df = literal_rows(spark, [(1, None), (2, 2), (3, 3), (5, 5)], "id int, v int")
    assert_rows_equal(
        keyed.diff_by_key(left_df, right_df, ["id"]),
        [(2, (None,), (2,)), (4, (None,), None), (5, None, (5,))],
    )


def test_failed_checks_raise(spark):
    require_unique(spark.range(3), ["id"], "ids")
    with pytest.raises(DataQualityError, match="broken 1 times"):
        require_unique(spark.range(3).selectExpr("id % 2 AS id"), ["id"], "ids")
    with pytest.raises(DataQualityError, match="should have been refused"):
        require_raises(lambda: None, KeyError, "doing nothing")


def test_row_numbers_are_consecutive_and_ties_span_partitions(
    skewed_facts, unmerged_tasks
):
    numbered_df = with_row_number(skewed_facts.select("key"), ["key"], "n")
    sorted_keys = sorted(
        (row.key for row in skewed_facts.collect()),
        key=lambda key: -1 if key is None else key,
    )
    assert_rows_equal(numbered_df.select("n", "key"), enumerate(sorted_keys, start=1))
    max_rows_per_file = (
        numbered_df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    )
    assert max_rows_per_file < 0.3 * len(sorted_keys)


def test_with_row_number_handles_empty_input(spark):
    assert with_row_number(spark.range(0), ["id"], "n").count() == 0


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(skewed_facts, dimension, as_if_large, how):
    assert_rows_equal(
        salted_join(skewed_facts, dimension, ["key"], how),
        skewed_facts.join(dimension, "key", how).collect(),
    )


def test_salting_reduces_skew_and_replicates_only_hot_keys(
    skewed_facts, dimension, unmerged_tasks
):
    assert largest_task_share(skewed_facts.join(dimension, "key", "left")) >= 0.6
    assert (
        largest_task_share(salted_join(skewed_facts, dimension, ["key"], "left")) < 0.3
    )
    replicated_counts = Counter(
        row.key
        for row in HotKeys.find(skewed_facts, ["key"])
        .replicate(skewed_facts, ["key"])
        .collect()
    )
    original_counts = Counter(row.key for row in skewed_facts.collect())
    assert {
        key
        for key in replicated_counts
        if replicated_counts[key] > original_counts[key]
    } == {0, None}


def test_salted_join_rejects_full_outer_join(skewed_facts, dimension):
    with pytest.raises(ValueError, match="full join"):
        salted_join(skewed_facts, dimension, ["key"], "full")


@pytest.mark.parametrize(("limit", "broadcasts"), [("10MB", 1), ("100", 0)])
def test_lookup_join_broadcasts_only_below_threshold(
    spark, skewed_facts, dimension, limit, broadcasts
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined_df = lookup_join(skewed_facts, dimension, ["key"])
        joined_df.collect()
    assert plan_summary(joined_df).broadcast_joins == broadcasts


def test_hot_key_split_join_matches_regular_join(skewed_facts, dimension):
    expected_df = skewed_facts.join(dimension, "key").selectExpr(
        "*", "IF(key IN (0, 8), 'hot', 'tail')"
    )
    assert_rows_equal(
        hot_key_split_join(skewed_facts, dimension, "key", [0, 8]),
        expected_df.collect(),
    )


def test_sequence_scan_matches_python_reference(spark, either_size):
    rng = random.Random(2)
    keys = rng.choices(
        ["hot", None, "warm", *"abcdefgh"], [50, 20, 15, *[1] * 8], k=3000
    )
    # Values are sparse, so most slices are all null and must carry forward a value from an earlier slice.
    rows = [
        (key, at - 1500, rng.randrange(99) if rng.random() < 0.01 else None)
        for at, key in enumerate(keys)
    ]
    df = literal_rows(
        spark, rng.sample(rows, len(rows)), "key string, at bigint, value int"
    )
    scanned_df = Sequences(df, ["key"], ["at"]).scan(
        df,
        n=row_number(),
        before=previous_non_null("value"),
        after=next_non_null("value"),
        best=preceding_max("value"),
    )

    expected = []
    for key in set(keys):
        key_rows = [row for row in rows if row[0] == key]
        non_null = [(at, value) for _, at, value in key_rows if value is not None]
        for row_num, row in enumerate(key_rows, start=1):
            preceding = [v for at, v in non_null if at < row[1]]
            following = [v for at, v in non_null if at > row[1]]
            expected.append(
                (
                    *row,
                    row_num,
                    [None, *preceding][-1],
                    [*following, None][0],
                    max(preceding, default=None),
                )
            )
    assert_rows_equal(scanned_df, expected)


def test_sequence_scan_distributes_hot_key_across_tasks(skewed_facts, unmerged_tasks):
    scanned_df = Sequences(skewed_facts, ["key"], ["id"]).scan(
        skewed_facts, n=row_number()
    )
    assert largest_task_share(scanned_df.where("n > 0")) < 0.35


def test_sequence_plan_does_not_grow_with_slice_count(spark, skewed_facts, as_if_large):
    def count_case_expressions(num_partitions: int) -> int:
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            sequences = Sequences(skewed_facts, ["key"], ["id"])
            assert sequences.is_sliced
            return get_physical_plan(
                sequences.scan(skewed_facts, n=row_number())
            ).count("CASE WHEN")

    assert count_case_expressions(16) == count_case_expressions(2)


def test_prepared_scan_gives_same_result_without_repeating_slice_lookup(
    skewed_facts, as_if_large
):
    sequences = Sequences(skewed_facts, ["key"], ["id"])
    baseline_df, prepared_df = (
        sequences.scan(df, n=row_number())
        for df in (skewed_facts, sequences.prepare(skewed_facts))
    )
    assert "lambdafunction" in get_physical_plan(
        baseline_df
    ) and "lambdafunction" not in get_physical_plan(prepared_df)
    assert prepared_df.columns == baseline_df.columns
    assert_rows_equal(prepared_df, baseline_df.collect())


def test_as_of_join_matches_brute_force_lookup(spark, either_size):
    ts_template = "TIMESTAMP_NTZ '2024-03-10 00:00:00' + ({}) * INTERVAL 1 MINUTE"
    facts_df = spark.range(3000).selectExpr(
        "id",
        "IF(id % 3 = 0, nullif(id % 7, 6), 0) AS key",
        ts_template.format("IF(id % 2 = 0, 150, id % 400)") + " AS at",
    )
    versions_df = spark.range(40).selectExpr(
        "id % 5 AS key",
        ts_template.format("50 + id * 10") + " AS since",
        "nullif(id % 4, 2) AS value",
    )
    expected, history = [], versions_df.collect()
    for fact in facts_df.collect():
        if candidates := [
            version
            for version in history
            if version.key == fact.key and version.since <= fact.at
        ]:
            expected.append(
                (*fact, *max(candidates, key=lambda version: version.since)[1:])
            )
    assert_rows_equal(as_of_join(facts_df, versions_df, "key", "at", "since"), expected)


def test_as_of_join_distributes_identical_key_and_timestamp_across_tasks(
    spark, unmerged_tasks
):
    ts_literal = "TIMESTAMP_NTZ '2024-01-15 08:00:00'"
    facts_df = spark.range(5000).selectExpr("id", "0L AS key", f"{ts_literal} AS at")
    joined_df = as_of_join(
        facts_df,
        spark.range(1).selectExpr("id AS key", f"{ts_literal} AS since"),
        "key",
        "at",
        "since",
    )
    assert joined_df.count() == 5000
    assert largest_task_share(joined_df) < 0.35


@pytest.mark.parametrize(
    ("heavy_rows", "room"),
    [(1, 100), (1, 2), (100, 100), (10**9, 100)],
    ids=["all_heavy", "more_heavy_than_room", "some_heavy", "none_heavy"],
)
def test_union_sizes_match_python_sets(spark, monkeypatch, heavy_rows, room):
    monkeypatch.setattr("kerbline.operators.unions._MAX_HEAVY_SETS", room)
    rng = random.Random(3)
    members = {
        set_id: set(rng.sample(range(400), 300 if set_id < 3 else 5))
        for set_id in range(90)
    }
    owner_sets = {
        (owner, rng.choice([0, 1, 2, rng.randrange(100)]))
        for owner in range(150)
        for _ in range(4)
    }
    unions = defaultdict(set)
    for owner, set_id in owner_sets:
        unions[owner] |= members.get(set_id, set())

    members_df = literal_rows(
        spark,
        [(set_id, item) for set_id in members for item in members[set_id]],
        "s int, item int",
    )
    sizes_df = union_sizes(
        literal_rows(spark, owner_sets, "owner int, s int"),
        members_df,
        ["owner"],
        ["s"],
        heavy_rows,
    )
    assert_rows_equal(
        sizes_df, [(owner, len(items)) for owner, items in unions.items() if items]
    )


@pytest.mark.parametrize("giant", [0, 1024], ids=["alone", "beside_a_giant_set"])
def test_large_sets_pack_densely_into_bitmap_words(spark, as_if_large, giant):
    small_sets = [(item // 2, item) for item in range(1024)]
    large_sets = [(1000 + item % 16, item) for item in range(1024)]
    members_df = literal_rows(
        spark,
        [*small_sets, *large_sets, *((-1, item) for item in range(giant))],
        "s int, item int",
    )
    # 64 consecutive bit positions span at most two bitmap words.
    assert _to_bitmap_words(members_df, ["s"]).where("s >= 1000").count() <= 2 * 16


def test_union_sizes_ignore_duplicates_null_sets_and_null_items(spark, either_size):
    members = [
        (1, 10),
        (1, 10),
        (1, 11),
        (1, None),
        (2, 11),
        (2, 12),
        (3, None),
        *[(None, 12), (None, 13)] * 3,
    ]
    owner_sets = [
        (1, 1),
        (1, 1),
        (1, 2),
        (2, None),
        (3, 3),
        (4, 9),
        (None, 2),
        (None, None),
    ]
    members_df = literal_rows(spark, members, "s int, item int")
    owner_sets_df = literal_rows(spark, owner_sets, "owner int, s int")
    assert_rows_equal(
        union_sizes(owner_sets_df, members_df, ["owner"], ["s"]), [(1, 3), (None, 2)]
    )
    assert_rows_equal(
        union_sizes(owner_sets_df, members_df.limit(0), ["owner"], ["s"]), []
    )


def test_frequent_keys_are_detected_in_high_cardinality_column(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 WHEN id % 10 != 2 THEN id END AS key"
    (frequent_key,) = profiling.frequent_keys(
        spark.range(200_000).selectExpr(key_expr), ["key"], share=0.01
    ).collect()
    assert frequent_key.key_value == -1
    assert frequent_key.rows_estimate == pytest.approx(2000, abs=200)
