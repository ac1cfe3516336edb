"""Helpers for building test tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, TimestampType
from spendlens.sources.schemas import DECLARED_TABLES, Field

# Simulate large tables: disable broadcast joins and lower the AQE partition and skew thresholds.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build a declared table. Omitted columns are null; dates and amounts may be strings."""
    table = DECLARED_TABLES[name]
    rows = list(rows)
    assert all(set(row) <= set(table.columns) for row in rows)
    typed_rows = [
        {f.name: _coerce_value(row.get(f.name), f) for f in table.fields}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(table.schema))


def make_df(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(directory: Path, **tables: list[dict]) -> Path:
    """Write every declared table to the directory as Parquet; omitted tables are empty."""
    directory.mkdir(exist_ok=True)
    for name in DECLARED_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return directory


def read_rows(directory: Path, name: str) -> list[dict]:
    return pq.read_table(directory / f"{name}.parquet").to_pylist()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame as tuples, preserving row order."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def collect_column_by_key(df: DataFrame, key: str, column: str) -> dict:
    pairs = collect_rows(df, key, column)
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def assert_same_rows(
    found: Iterable[tuple], expected: Iterable[tuple], *, ordered=False
) -> None:
    """Assert that the rows are equal, comparing floating-point values with a tolerance."""
    found, expected = list(found), list(expected)
    if not ordered:
        found = sorted(found, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(found, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(found) == len(expected)


def run_sql(sql: str, directory: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in DECLARED_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{directory}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def get_executed_plan(df: DataFrame, *, run=False) -> str:
    """Return the physical plan; with ``run``, execute the query first to get the final AQE plan."""
    if run:
        df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def record_writes(monkeypatch, callback: Callable[[DataFrame], None]) -> None:
    """Pass each DataFrame, published or intermediate, to ``callback`` before its Parquet write."""
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, *args, **kwargs) -> None:
        callback(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _coerce_value(value: object, field: Field) -> object:
    if value is not None and isinstance(field.data_type, DecimalType):
        return Decimal(value)
    if isinstance(value, str) and isinstance(field.data_type, DateType):
        return date.fromisoformat(value)
    if isinstance(value, str) and isinstance(field.data_type, TimestampType):
        return datetime.fromisoformat(value).replace(tzinfo=UTC)
    return value


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row if not isinstance(value, float)]


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and expected is not None:
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-6)
    return found == expected
