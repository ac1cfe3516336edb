"""Refresh the datasets of all six dashboard pages for a given as-of date."""

from datetime import date, timedelta
from os import fspath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit
from pyspark.sql.types import StructType

from spendlens.functions.dates import first_of_month
from spendlens.operators.executive import kpi_summary
from spendlens.operators.rollups import BY_CENTER, BY_MONTH, BY_VENDOR, with_rollups
from spendlens.operators.usage import get_latest_and_peak_snapshots
from spendlens.plans import (
    REPORTING_DATE,
    dashboard,
    executive,
    exploration,
    finops,
    hardware,
    intake,
    procurement,
    software,
)
from spendlens.scaling.joins import union_all
from spendlens.sources.csv_folder import control_figures, publish_csv
from spendlens.sources.output import Folder, Output
from spendlens.sources.schemas import STORED_TABLES
from spendlens.sources.scratch import materialize, scratch_scope
from spendlens.sources.tables import Source, Tables, open_tables

# Datasets shown on each dashboard page.
PAGES = {
    "executive": [
        "kpi_summary",
        "capex_opex_split",
        "spend_by_year",
        "top_vendors",
        "budget_vs_actual",
    ],
    "hardware": [
        "warranty_status",
        "zombie_assets",
        "asset_breakdown",
        "capex_dashboard",
    ],
    "software": [
        "utilization_by_product",
        "shelfware",
        "renewal_radar",
        "licenses_by_category",
    ],
    "finops": [
        "monthly_cloud_burn",
        "cloud_spend_by_department",
        "budget_vs_actual",
        "untagged_costs",
    ],
    "procurement": [
        "notice_radar",
        "preferred_vendor_spend",
        "shadow_it_invoices",
        "spend_by_category",
    ],
    "savings": [
        "peak_utilization_savings",
        "savings_tracker",
        "renewal_radar",
        "offboarded_assets",
    ],
}

_KPI_DATASET = "kpi_summary"


def dashboard_refresh(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    *,
    as_of: date = REPORTING_DATE,
    csv_folder: Folder | None = None,
) -> DataFrame:
    """Load the tables from Parquet or CSV, publish all dashboard datasets and return row counts.

    All datasets are published in a single release, so pages never mix data from two refreshes.
    Datasets shared between pages are computed once. If ``csv_folder`` is set, each dataset is also
    written as CSV to a subfolder named after it, giving BI tools a stable path across refreshes.
    """
    with Output(spark, output).release(f"as of {as_of}") as release:
        tables = _preaggregate_tables(open_tables(spark, source, verify=STORED_TABLES))
        datasets = release.replace_all(_build_datasets(spark, tables, as_of))
        datasets[_KPI_DATASET] = release.replace(
            _KPI_DATASET, kpi_summary(tables, as_of, datasets)
        )
    if csv_folder:
        publish_csv(spark, fspath(csv_folder), datasets)
    return union_all(
        df.agg(count("*").alias("row_count")).select(
            explode(lit([page for page in PAGES if name in PAGES[page]])).alias("page"),
            lit(name).alias("dataset"),
            "row_count",
        )
        for name, df in datasets.items()
    )


def publish_bi_folder(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    *,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Publish tables and dashboard datasets as CSV to a fixed folder and return control totals.

    A snapshot as of the previous month-end is published first, so readers have data while the
    inbox is validated and loaded into ``OUTPUT.intake``. That snapshot is then overwritten with
    one for ``as_of`` that includes the loaded invoices.
    """
    folder = Output(spark, output).root
    tables = open_tables(spark, source, verify=STORED_TABLES)
    publish_snapshot(spark, tables, folder, first_of_month(as_of) - timedelta(days=1))
    intake.governed_invoice_load(spark, tables, f"{folder}.intake")
    updated_tables = tables.replacing(
        invoices=Output(spark, f"{folder}.intake").read("invoices")
    )
    return control_figures(
        spark, folder, publish_snapshot(spark, updated_tables, folder, as_of)
    )


def publish_snapshot(
    spark: SparkSession, source: Source, folder: Folder, as_of: date
) -> dict[str, StructType]:
    """Overwrite the stored tables and all datasets in a CSV folder and return their schemas."""
    with scratch_scope(spark):
        tables = open_tables(spark, source, verify=STORED_TABLES)
        preaggregated = _preaggregate_tables(tables)
        datasets = {name: tables[name] for name in STORED_TABLES} | _build_datasets(
            spark, preaggregated, as_of
        )
        datasets[_KPI_DATASET] = kpi_summary(preaggregated, as_of)
        publish_csv(spark, fspath(folder), datasets)
    return {name: df.schema for name, df in datasets.items()}


def _preaggregate_tables(tables: Tables) -> Tables:
    """Pre-aggregate the two largest tables once so that most datasets can reuse the results."""
    usage_snapshots = materialize(
        get_latest_and_peak_snapshots(tables.license_usage_log)
    )
    return with_rollups(
        tables.replacing(license_usage_log=usage_snapshots),
        BY_VENDOR,
        BY_CENTER,
        BY_MONTH,
    )


def _build_datasets(
    spark: SparkSession, tables: Tables, as_of: date
) -> dict[str, DataFrame]:
    """Build all datasets except the KPI summary, which aggregates some of them."""
    return {
        "capex_opex_split": dashboard.capex_opex_split(spark, tables),
        "spend_by_year": dashboard.spend_by_year(spark, tables),
        "top_vendors": exploration.top_vendors(spark, tables, top=20),
        "budget_vs_actual": executive.budget_vs_actual(spark, tables, as_of=as_of),
        "warranty_status": exploration.warranty_status(spark, tables, as_of=as_of),
        "zombie_assets": hardware.zombie_assets(spark, tables),
        "asset_breakdown": dashboard.asset_breakdown(spark, tables),
        "capex_dashboard": executive.capex_dashboard(spark, tables, as_of=as_of),
        "utilization_by_product": dashboard.utilization_by_product(spark, tables),
        "shelfware": software.shelfware(spark, tables),
        "renewal_radar": software.renewal_radar(spark, tables),
        "licenses_by_category": dashboard.licenses_by_category(spark, tables),
        "monthly_cloud_burn": dashboard.monthly_cloud_burn(spark, tables),
        "cloud_spend_by_department": dashboard.cloud_spend_by_department(spark, tables),
        "untagged_costs": finops.untagged_costs(spark, tables),
        "notice_radar": procurement.notice_radar(spark, tables, as_of=as_of),
        "preferred_vendor_spend": dashboard.preferred_vendor_spend(spark, tables),
        "shadow_it_invoices": dashboard.shadow_it_invoices(spark, tables),
        "spend_by_category": dashboard.spend_by_category(spark, tables),
        "peak_utilization_savings": dashboard.peak_utilization_savings(spark, tables),
        "savings_tracker": executive.savings_tracker(spark, tables),
        "offboarded_assets": hardware.offboarded_assets(spark, tables),
    }
