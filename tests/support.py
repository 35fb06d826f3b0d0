"""Helpers for building small test tables and comparing results."""

import math
import os
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wanderlake.sources.schemas import LANDED_SCHEMAS, STORE_SCHEMAS

INLINE_TABLES = ("continents", "currencies", "tabs", "photos")
DEFAULT_TIMESTAMP = datetime(2023, 1, 1)

# Force multiple partitions and shuffle joins so that small inputs execute like large ones.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def sample_folder(name: str) -> str:
    """Return the directory of a sample crawl and store.

    The 'odd' dataset, a copy with more nulls and duplicates, is optional.
    """
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    data_dir = Path(os.environ["TEST_DATA_DIR"], name)
    if name == "odd" and not data_dir.is_dir():
        pytest.skip("TEST_DATA_DIR has no folder of odd tables")
    return str(data_dir)


def june(day: float) -> datetime:
    """Return a timestamp in June 2024; day 1.5 is noon on June 1."""
    return datetime(2024, 5, 31) + timedelta(days=day)


def make_record(record_id: int, day: float, city: str, **fields) -> dict:
    """Build a city record. Array columns are null unless provided."""
    base_fields = {
        "city": city,
        "country": "Examplia",
        "continent": "Europe",
        "city_rank": 1,
    }
    return {"record_id": record_id, "fetched_at": june(day), **base_fields, **fields}


def write_table(path: Path, table: str, rows: Iterable[dict]) -> None:
    """Write rows to Parquet using the table's schema.

    Rows of store tables get a default `id` and `created_on` if missing.
    """
    if table in STORE_SCHEMAS:
        rows = [
            {"id": n, "created_on": DEFAULT_TIMESTAMP, **row}
            for n, row in enumerate(rows, 1)
        ]
    schema = to_arrow_schema(
        StructType.fromDDL((LANDED_SCHEMAS | STORE_SCHEMAS)[table])
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write the tables to `data_dir` and return its path. Omitted tables are written empty."""
    for table in LANDED_SCHEMAS | STORE_SCHEMAS:
        if table not in INLINE_TABLES:
            write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read a table's rows, deduplicated on the first column."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return list({next(iter(row.values())): row for row in rows}.values())


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, counting duplicates and allowing float rounding."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    def values_match(a, b) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if both_floats else a == b

    actual = sorted(
        collect_tuples(actual) if isinstance(actual, DataFrame) else actual,
        key=sort_key,
    )
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql).arrow())


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the query result."""
    expected = run_sql(data_dir, sql)
    columns = [(field.name, field.type) for field in to_arrow_schema(df.schema)]
    assert columns == [(field.name, field.type) for field in expected.schema], columns
    assert_same_rows(df, [tuple(row.values()) for row in expected.to_pylist()])


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


@contextmanager
def settings(spark, values: dict[str, str]):
    """Override the Spark session config for the duration of a `with` block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
