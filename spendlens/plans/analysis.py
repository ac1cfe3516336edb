"""End-to-end analysis pipeline: profile the data, shift the dates and run the remaining modules."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from spendlens.operators import shifting
from spendlens.operators.rollups import BY_VENDOR, with_rollups
from spendlens.operators.shifting import SHIFT_YEARS, SHIFTED_COLUMNS
from spendlens.plans import (
    REPORTING_DATE,
    executive,
    exploration,
    finops,
    foundation,
    governance,
    hardware,
    procurement,
    software,
    views,
)
from spendlens.scaling.joins import union_all
from spendlens.session import run_concurrently
from spendlens.sources.output import Folder, Output, publish_idempotently
from spendlens.sources.schemas import STORED_TABLES
from spendlens.sources.scratch import scratch_scope
from spendlens.sources.tables import (
    Source,
    Tables,
    compute_source_fingerprint,
    is_read_from,
    open_tables,
)

# Ordered by module number, starting at 0.
MODULES = {
    "exploration": exploration.module_reports,
    "foundation": foundation.module_reports,
    "hardware": hardware.module_reports,
    "software": software.module_reports,
    "finops": finops.module_reports,
    "procurement": procurement.module_reports,
    "executive": executive.module_reports,
    "governance": governance.module_reports,
}

SHIFTED_REPORTING_DATE = REPORTING_DATE.replace(year=REPORTING_DATE.year + SHIFT_YEARS)


def shift_dates(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    *,
    years: int = SHIFT_YEARS,
) -> DataFrame:
    """Publish five stored tables with their dates shifted by ``years``, and return the new dates.

    Dates are always read from the unmodified source, so reruns are idempotent.
    """
    tables = open_tables(spark, source, verify=SHIFTED_COLUMNS)
    fingerprint = compute_source_fingerprint(spark, source, SHIFTED_COLUMNS)
    shifted_tables = _publish_shifted_tables(
        source, tables, fingerprint, Output(spark, output), years
    )
    return union_all(
        shifted_tables[name].unpivot(
            [
                lit(name).alias("table_name"),
                col(STORED_TABLES[name].key).alias("row_id"),
            ],
            columns,
            "column_name",
            "shifted_date",
        )
        for name, columns in SHIFTED_COLUMNS.items()
    )


def run_all_modules(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    *,
    as_of: date = SHIFTED_REPORTING_DATE,
    years: int = SHIFT_YEARS,
) -> DataFrame:
    """Publish the thirty reports of all eight modules, create the views, and return row counts.

    Exploration reads the source tables; the other modules read them with dates shifted by ``years``.
    Each module and the date shift publish to their own subfolder of ``output``. A restart skips
    steps already completed with the same input and settings, and runs the rest.
    """
    root = Output(spark, output).root
    source_tables = open_tables(spark, source, verify=STORED_TABLES)
    fingerprint = compute_source_fingerprint(spark, source, STORED_TABLES)
    idempotency_key = f"input {fingerprint}, shifted {years} years, as of {as_of}"
    first_module, *remaining_modules = MODULES

    def run_module(module: str, tables: Tables) -> dict[str, DataFrame]:
        build_reports = partial(MODULES[module], spark, tables, as_of)
        return publish_idempotently(
            Output(spark, f"{root}/{module}"), idempotency_key, build_reports
        )

    def run_exploration() -> dict[str, DataFrame]:
        return run_module(first_module, with_rollups(source_tables, BY_VENDOR))

    def shift_and_run_modules() -> tuple[Tables, dict[str, dict[str, DataFrame]]]:
        shifted = _publish_shifted_tables(
            source, source_tables, fingerprint, Output(spark, f"{root}/shifted"), years
        )
        preaggregated = software.with_newest_snapshots(with_rollups(shifted, BY_VENDOR))
        return shifted, run_concurrently(
            spark,
            {
                name: partial(run_module, name, preaggregated)
                for name in remaining_modules
            },
        )

    with scratch_scope(spark):
        # The date shift writes a copy, so exploration can read the source tables concurrently.
        results = run_concurrently(
            spark, {first_module: run_exploration, "later": shift_and_run_modules}
        )
    shifted_tables, published_reports = results["later"]
    published_reports[first_module] = results[first_module]
    views.create_views(spark, shifted_tables, as_of)
    return union_all(
        df.agg(
            lit(module_number).alias("module"),
            lit(report_name).alias("report"),
            count("*").alias("row_count"),
        )
        for module_number, module in enumerate(MODULES)
        for report_name, df in published_reports[module].items()
    )


def _publish_shifted_tables(
    source: Source, tables: Tables, fingerprint: str, output: Output, years: int
) -> Tables:
    """Publish the date-shifted tables and return all tables, reading shifted ones from ``output``."""
    for name in SHIFTED_COLUMNS:
        if is_read_from(output, source, name):
            raise ValueError(
                f"{name} would be shifted twice: {output.root} is source and output"
            )

    def build_shifted_tables() -> dict[str, DataFrame]:
        return {
            name: shifting.shift_dates(tables[name], columns, years)
            for name, columns in SHIFTED_COLUMNS.items()
        }

    published_tables = publish_idempotently(
        output, f"input {fingerprint}, shifted {years} years", build_shifted_tables
    )
    return tables.replacing(
        **{name: published_tables[name] for name in SHIFTED_COLUMNS}
    )
