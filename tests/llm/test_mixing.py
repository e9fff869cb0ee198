import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kerbline.llm import jobs
from kerbline.llm.frames import word_count
from kerbline.llm.mixing import (
    MixConfig,
    fixed_weights,
    mix_sources,
    plan_mix,
    prose_quality,
    cyclic_weights,
)
from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_rows_equal

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def expected_targets(sizes: dict) -> dict:
    """Compute targets from cyclic weights 1, 2, 3, capping each at 3x its source size and redistributing the excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: 1 + index % 3 for index, source in enumerate(sources)
    }, {}
    while weights:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped_sources}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_sources
        }
    return targets


def assert_meets_targets(rows, get_source) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[get_source(row)].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = int(target // sizes[source]) if sizes[source] else 0
        assert all(
            row.copies in (epochs, min(3, epochs + 1))
            and row.taken == row.copies * row.size
            for row in source_rows
        )


def test_job_meets_source_targets_within_tolerance(spark, data_dir, either_size):
    docs_by_id = {
        doc.doc_id: doc for doc in jobs.read_corpus_table(spark, data_dir).collect()
    }
    rows = jobs.source_mix(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [
            (doc_id, len(doc.text.encode().split()))
            for doc_id, doc in docs_by_id.items()
        ],
    )
    assert_meets_targets(rows, lambda row: docs_by_id[row.doc_id].source)


def test_edge_case_plan_is_independent_of_partitioning_and_matches_mix(spark):
    rows = [
        (None, None, None),
        (1, "", "empty"),
        (2, "a b\x0bc", "Z"),
        (3, "w " * 50_000, "é"),
        (4, "a b", None),
    ]
    rows += [(5, "x y z", "a")] * 3 + [
        (doc_id, "t " * 900, "\U0001f600") for doc_id in range(10, 70)
    ]
    docs_df = with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA))
    config = jobs.RECIPE
    plan_dfs = [
        plan_mix(
            docs_df.repartition(num_partitions),
            config,
            word_count("text"),
            prose_quality("text"),
        )
        for num_partitions in (1, 4)
    ]
    single_partition_rows, multi_partition_rows = (
        plan_df.drop("tags").collect() for plan_df in plan_dfs
    )
    assert_rows_equal(single_partition_rows, multi_partition_rows)
    assert_meets_targets(single_partition_rows, lambda row: row.source)
    mixed_df = mix_sources(docs_df, config, word_count("text"), prose_quality("text"))
    assert mixed_df.columns == docs_df.columns
    assert_rows_equal(
        mixed_df.select("doc_id"),
        [(row.doc_id,) for row in single_partition_rows for _ in range(row.copies)],
    )


def test_sampling_is_weighted_by_quality(spark):
    quality_expr = "array(1D, 3D, 0D, double('NaN'))[int(id % 4)] AS quality"
    docs_df = spark.range(20_000).selectExpr("id", "'web' AS source", quality_expr)
    config = MixConfig(fixed_weights({"web": 1}), share=0.2)
    sample_counts = Counter(
        row.quality
        for row in mix_sources(docs_df, config, F.lit(1), F.col("quality")).collect()
    )
    assert sample_counts.keys() == {1, 3} and sample_counts.total() == 4000
    # At sampling threshold t, a document with quality q is selected with probability 1 - exp(-q t).
    assert math.log(1 - sample_counts[3] / 5000) / math.log(
        1 - sample_counts[1] / 5000
    ) == pytest.approx(3, rel=0.12)


def test_unweighted_sources_and_empty_input_return_no_rows(spark):
    docs_df = table(spark, [(1, "a", "wanted"), (2, "b", "other")], DOCUMENT_SCHEMA)
    assert_rows_equal(
        mix_sources(docs_df, MixConfig(fixed_weights({"wanted": 5})), F.lit(1)),
        [(1, "a", "wanted")] * 2,
    )
    assert (
        plan_mix(docs_df.limit(0), MixConfig(cyclic_weights([1])), F.lit(1)).count()
        == 0
    )
