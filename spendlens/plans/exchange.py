"""CSV import and export: ingest raw lines and export tables for BI tools."""

from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, xxhash64

from spendlens.functions.csv_dialect import render_record
from spendlens.operators import loading
from spendlens.scaling.joins import union_all
from spendlens.session import run_concurrently
from spendlens.sources.csv_files import parse_lines, write_csv
from spendlens.sources.output import Folder, Output, Release
from spendlens.sources.schemas import CONTRACTS, EXPORT_LINES, INVOICES, STORED_TABLES
from spendlens.sources.scratch import materialize
from spendlens.sources.tables import Source, read_source_csv_lines, open_tables

STATUS_LOADED = "loaded"
_DESTINATION_COL = "destination"

# Tables exported to BI tools by default.
EXPORTED_TABLES = (
    "cost_centers",
    "it_vendors",
    "contracts",
    "software_licenses",
    "license_usage_log",
)


def read_table_csv(
    spark: SparkSession, source: Source, *, table: str = CONTRACTS.name
) -> DataFrame:
    """Parse a table's raw CSV lines into typed rows and flag malformed lines."""
    table_spec = STORED_TABLES[table]
    lines = loading.lines_of(open_tables(spark, source).export_lines, table_spec)
    return parse_lines(lines, table_spec).select(
        "line_id", "readable", *table_spec.columns
    )


def conform_rows(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    *,
    table: str = INVOICES.name,
) -> DataFrame:
    """Parse and append a table's raw CSV lines, filling omitted columns with defaults.

    Malformed lines are written to ``TABLE_quarantine``. The load is idempotent: a hash of each
    processed line is stored, so the line is appended only once, whether it is redelivered alone or
    along with new data. Returns the typed rows for the entire source.
    """
    table_spec = STORED_TABLES[table]
    target = Output(spark, output)
    processed_table = f"{table}_taken_lines"
    lines = open_tables(spark, source, verify=[EXPORT_LINES.name]).export_lines
    lines = loading.lines_of(lines, table_spec).withColumn(
        "digest", xxhash64(*lines.columns)
    )
    dedup_keys = ["line_id", "digest"]
    is_first_load = processed_table not in target
    new_lines = (
        lines
        if is_first_load
        else lines.join(target.read(processed_table), dedup_keys, "left_anti")
    )

    def select_valid_rows(parsed_df: DataFrame) -> DataFrame:
        return parsed_df.filter("readable").select("line_id", *table_spec.columns)

    with target.release() as release:
        parsed_df = materialize(parse_lines(new_lines, table_spec, fill_defaults=True))
        increments = {
            table: select_valid_rows(parsed_df),
            f"{table}_quarantine": parsed_df.filter(~col("readable")).select(
                EXPORT_LINES.columns
            ),
            processed_table: parsed_df.select(dedup_keys),
        }
        run_concurrently(
            spark,
            {
                name: partial(release.accumulate, name, df)
                for name, df in increments.items()
            },
        )
    if is_first_load:
        return target.read(table)
    return select_valid_rows(parse_lines(lines, table_spec, fill_defaults=True))


def load_database(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    *,
    from_files: bool = False,
) -> DataFrame:
    """Load the eight stored tables from raw CSV lines and return each line's load status.

    Lines are read from ``export_lines``, or from the source's CSV files if ``from_files`` is set.
    The published tables satisfy all declared constraints and can be used as the source for any
    report. Rejected lines are written to ``quarantine`` with their file name, text and status.
    """
    with Output(spark, output).release() as release:
        if from_files:
            lines = read_source_csv_lines(spark, source)
        else:
            lines = open_tables(spark, source, verify=[EXPORT_LINES.name]).export_lines
        # Partition by destination table so that each load scans only its own lines.
        destination = when(
            col("table_name").isin(list(STORED_TABLES)), col("table_name")
        )
        lines = materialize(
            lines.withColumn(_DESTINATION_COL, destination),
            partition_by=_DESTINATION_COL,
        )
        unmatched_df = lines.filter(col(_DESTINATION_COL).isNull()).select(
            "line_id", "table_name", lit(loading.MALFORMED).alias("verdict")
        )
        status_df = release.replace(
            "verdicts", union_all([*_load_tables(lines, release), unmatched_df])
        )
        rejected_df = status_df.filter(col("verdict") != STATUS_LOADED).select(
            "line_id", "verdict"
        )
        release.replace(
            "quarantine", lines.drop(_DESTINATION_COL).join(rejected_df, "line_id")
        )
    return status_df


def export_table(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    *,
    tables: tuple[str, ...] = EXPORTED_TABLES,
) -> DataFrame:
    """Export each table to its own CSV folder and return the exported records."""
    source_tables = open_tables(spark, source, verify=tables)
    with Output(spark, output).release() as release:
        writes = {
            name: partial(write_csv, source_tables[name], release.reserve(name, "csv"))
            for name in tables
        }
        run_concurrently(spark, writes)
    return union_all(
        source_tables[name].select(
            lit(name).alias("table_name"),
            col(STORED_TABLES[name].key).alias("row_id"),
            render_record(source_tables[name].schema).alias("record"),
        )
        for name in tables
    )


def _load_tables(lines: DataFrame, release: Release) -> list[DataFrame]:
    """Write tables in foreign key dependency order and return each table's line statuses."""
    spark = lines.sparkSession

    def validate_lines(name: str) -> DataFrame:
        return materialize(
            loading.screen_lines(
                lines.filter(col(_DESTINATION_COL) == name), STORED_TABLES[name]
            )
        )

    staged_tables = run_concurrently(
        spark, {name: partial(validate_lines, name) for name in STORED_TABLES}
    )
    loaded_tables: dict[str, DataFrame] = {}

    def load_table(name: str) -> DataFrame:
        table_spec = STORED_TABLES[name]
        staged_df = staged_tables[name]
        rejected_df = materialize(
            loading.rejected_lines(staged_df, table_spec, loaded_tables)
        )
        valid_df = staged_df.join(rejected_df, "line_id", "left_anti")
        loaded_tables[name] = release.replace(name, valid_df.select(table_spec.columns))
        return (
            staged_df.select("line_id", lit(name), table_spec.key)
            .toDF("line_id", "table_name", "row_id")
            .join(rejected_df.withColumnRenamed("reason", "verdict"), "line_id", "left")
            .fillna(STATUS_LOADED, "verdict")
        )

    sorter = TopologicalSorter(
        {name: spec.foreign_keys.values() for name, spec in STORED_TABLES.items()}
    )
    sorter.prepare()
    status_dfs = []
    while ready := sorter.get_ready():
        status_dfs += run_concurrently(
            spark, {name: partial(load_table, name) for name in ready}
        ).values()
        sorter.done(*ready)
    return status_dfs
