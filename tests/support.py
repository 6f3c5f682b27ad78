"""Helpers to build small source tables and compare results. Names and addresses are fictional."""

from __future__ import annotations

import math
import re
import uuid
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quartercast import statements
from quartercast.sources.schemas import MONEY, SCHEMAS

TODAY = date(2026, 6, 24)
CUTOFF = date(2026, 6, 22)
ANN = "ann@example.com"
BOB = "bob@example.com"
LEAD = "lead@example.com"

# Default values for columns a test row omits. Only those in the table's schema are used.
DEFAULTS = {
    "business_unit": "BU1",
    "region_1": "WEST",
    "snapshot_date": TODAY,
    "staff_kind": "sales",
    "is_active": True,
    "is_incremental": True,
    "stage": 3,
    "period": "week",
    "change_type": "changed",
    "target_type": "usage",
    "date_grain": "Fiscal Quarter",
    "account_id": 1,
    "usage_date": CUTOFF,
    "loaded_at": datetime(2026, 6, 23, 3),
}

TEAM = [
    {"user_id": 1, "email": ANN, "chain": f"{ANN},{LEAD}", "level": 7},
    {"user_id": 2, "email": BOB, "chain": f"{BOB},{LEAD}", "level": 7},
    {"user_id": 3, "email": LEAD, "chain": LEAD, "level": 6},
]


def add_rows(source_dir: Path | str, table: str, rows: list[dict]) -> None:
    """Append rows to a source table as a new Parquet file."""
    schema = SCHEMAS[table]
    money_columns = {field.name for field in schema if field.dataType == MONEY}
    records = []
    for row in rows:
        assert row.keys() <= set(
            schema.names
        ), f"{table} has no {row.keys() - set(schema.names)}"
        decimals = {
            name: Decimal(str(row[name]))
            for name in money_columns
            if row.get(name) is not None
        }
        records.append(DEFAULTS | row | decimals)
    table_dir = Path(source_dir) / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")


def add_file_missing_column(
    source_dir: Path | str, table: str, column_name: str, file_name: str
) -> None:
    """Add a deliberately malformed file to a source table: one row that lacks a column."""
    arrow_table = pa.Table.from_pylist([DEFAULTS], to_arrow_schema(SCHEMAS[table]))
    pq.write_table(
        arrow_table.drop_columns(column_name),
        Path(source_dir, f"{table}.parquet", file_name),
    )


def write_sources(source_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables. ``usage_daily`` defaults to a single row on the cutoff date."""
    tables.setdefault("usage_daily", [{}])
    for table in SCHEMAS:
        add_rows(source_dir, table, tables.get(table, []))
    return str(source_dir)


def make_df(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it does not start a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_sequential_ids(id_column: str, *rows: dict) -> list[dict]:
    """Return the rows with sequential IDs in ``id_column``, starting at 1."""
    return [{id_column: row_id, **row} for row_id, row in enumerate(rows, 1)]


def column(
    df: DataFrame, value_columns: str | tuple[str, ...], by: str | tuple[str, ...]
) -> dict:
    """Collect one or more columns into a dict keyed on ``by``, which must be unique."""

    def get_values(row, names):
        return (
            row[names] if isinstance(names, str) else tuple(row[name] for name in names)
        )

    rows = df.collect()
    values_by_key = {
        get_values(row, by): get_values(row, value_columns) for row in rows
    }
    assert len(values_by_key) == len(rows), f"{by} is not unique"
    return values_by_key


def connect_duckdb(source_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(source_dir) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(table)
    return connection


def assert_matches_statement(
    df: DataFrame, name: str, source_dir: Path | str, today: date = TODAY
) -> None:
    """Assert that ``df`` has the named SQL statement's columns and rows, ignoring row order."""
    with connect_duckdb(source_dir) as connection:
        relation = connection.sql(
            statements.build_statement(name).replace(str(TODAY), str(today))
        )
        assert df.columns == relation.columns
        expected = relation.fetchall()
    assert_same_rows(df, expected)


def assert_same_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that rows match as multisets: doubles within a tolerance, other types exactly."""
    actual = list(zip(*(values.to_pylist() for values in df.toArrow().columns)))
    double_mask = [dtype == "double" for _, dtype in df.dtypes]
    sort_indices = sorted(range(len(double_mask)), key=double_mask.__getitem__)

    def sort_key(row):
        values = ((row[index], double_mask[index]) for index in sort_indices)
        return [
            () if v is None else (round(float(v), 5) if is_double else v,)
            for v, is_double in values
        ]

    assert len(actual) == len(expected)
    names = df.columns
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        for name, is_double, left, right in zip(
            names, double_mask, actual_row, expected_row
        ):
            use_tolerance = is_double and None not in (left, right)
            is_match = (
                math.isclose(left, right, rel_tol=1e-12)
                if use_tolerance
                else left == right
            )
            assert (
                is_match
            ), f"{name}: {left!r} is not {right!r} in row {actual_row[:4]}"


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert the plan has no Cartesian or nested loop joins, global windows or Python UDFs."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )
    assert not re.search(
        r"Window \[.*?AS \w+#\d+L?\](, \[[^\]]*(ASC|DESC)[^\]]*\])?$", plan, re.M
    )
