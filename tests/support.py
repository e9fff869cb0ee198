"""Test helpers for building small tables, simulating file streams and comparing results with reference SQL."""

import io
import math
import os
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.operators.skew import MIN_BYTES_SETTING
from kerbline.sources.parquet import table_path
from kerbline.sources.schemas import SCHEMAS

# Force small tables through the large-input code paths: disable broadcast joins and split hot keys.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    MIN_BYTES_SETTING: 0,
}


def get_sample_data_dir(name: str) -> str:
    """Return the path of the named sample dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def at(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting the date to 2024-01-15 if only a time is given."""
    return datetime.fromisoformat(text if "-" in text else f"2024-01-15 {text}")


def make_cdc_record(
    lsn: int,
    trip_id: int,
    op: str,
    fare: float | None = None,
    day: int = 15,
    was: float | None = None,
) -> dict:
    """Build a CDC record that changes a trip's fare from ``was`` to ``fare``, committed on ``day`` of January 2024."""
    before, after = (
        f and {"trip_id": trip_id, "pu_zone_id": 1, "fare": f, "status": "paid"}
        for f in (was, fare)
    )
    committed_at = datetime(2024, 1, day, 12)
    return dict(
        lsn=lsn,
        trip_id=trip_id,
        op=op,
        before_row=before,
        after_row=after,
        committed_at=committed_at,
    )


def write_rows(path: Path, table: str, rows: Iterable[Sequence | dict]) -> None:
    """Write rows of an input table to a single Parquet file. Columns missing from a dict are null."""
    schema = StructType.fromDDL(SCHEMAS[table])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def create_data_dir(directory: Path, **tables: Iterable[Sequence | dict]) -> str:
    """Create a data directory with the given input tables and return its path. All other tables are written empty."""
    for table in SCHEMAS:
        write_rows(
            Path(table_path(str(directory), table)), table, tables.get(table, [])
        )
    return str(directory)


def write_stream_file(
    input_dir: Path, table: str, rows: Iterable[Sequence | dict]
) -> None:
    """Write rows to a new Parquet file in a stream's input directory."""
    write_rows(input_dir / f"{len(list(input_dir.glob('*')))}.parquet", table, rows)


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*.parquet"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def parametrize_jobs(*cases: tuple[Callable, str]) -> pytest.MarkDecorator:
    """Parametrize a test over ``(job, expected)`` pairs, where ``expected`` is the job's reference SQL."""
    return pytest.mark.parametrize(
        ("job", "expected"), cases, ids=[job.__name__ for job, _ in cases]
    )


@cache
def _get_duckdb_connection(data_dir: str):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{table_path(data_dir, table)}')"
        )
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    return _get_duckdb_connection(data_dir).sql(sql).fetchall()


def collect_sorted_rows(data: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Collect rows as tuples in a deterministic sort order, nulls first."""
    rows = data.collect() if isinstance(data, DataFrame) else data
    return sorted(
        map(tuple, rows), key=lambda row: [_nulls_first_key(value) for value in row]
    )


def _nulls_first_key(value: object) -> tuple:
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (0, 0) if value is None else (1, value)


def _alike(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float | int):
        return (
            math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(found)
            and math.isnan(expected)
        )
    return found == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order. Floats are compared with a tolerance, as summation order can vary."""
    found = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for row, expected_row in zip(found, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_alike, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(found) == len(
        expected
    ), f"found {len(found)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    assert df.columns == _get_duckdb_connection(data_dir).sql(sql).columns
    assert_rows_equal(df, query_duckdb(data_dir, sql))
