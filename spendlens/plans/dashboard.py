"""Dashboard datasets: KPIs, breakdowns and measures."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import (
    budgets,
    executive,
    finops,
    hardware,
    measures,
    procurement,
    software,
    spend,
    usage,
)
from spendlens.operators.rollups import BY_CENTER, BY_MONTH, BY_VENDOR
from spendlens.plans import REPORTING_DATE
from spendlens.sources.tables import Source, open_tables


def kpi_summary(
    spark: SparkSession, source: Source, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return a single row of spend, budget, license, hardware and contract KPIs."""
    return executive.kpi_summary(open_tables(spark, source), as_of)


def capex_opex_split(spark: SparkSession, source: Source) -> DataFrame:
    """Return CapEx and OpEx totals with their shares of total spend."""
    tables = open_tables(spark, source)
    return spend.capex_opex_split(
        tables.invoices, tables.it_vendors, tables.cost_centers
    )


def spend_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return the yearly gross spend trend."""
    return spend.spend_by_year(open_tables(spark, source).invoices_by(BY_MONTH))


def spend_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate gross spend by invoice category."""
    return spend.spend_by_category(open_tables(spark, source).invoices_by(BY_MONTH))


def spend_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate spend, shadow IT and vendor counts for every combination of four dimensions."""
    tables = open_tables(spark, source)
    return spend.spend_cube(tables.invoices, tables.it_vendors, tables.cost_centers)


def shadow_it_spend(
    spark: SparkSession, source: Source, *, by: tuple[str, ...] = ("cost_center_id",)
) -> DataFrame:
    """Aggregate spend on invoices with no contract reference."""
    return spend.shadow_it_spend(open_tables(spark, source).invoices, *by)


def shadow_it_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Return invoices with no contract reference, including their vendor and budget owner."""
    tables = open_tables(spark, source)
    return spend.shadow_it_invoices(
        tables.invoices, tables.it_vendors, tables.cost_centers
    )


def budget_utilization(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORTING_DATE,
    by: tuple[str, ...] = ("budget_owner",),
) -> DataFrame:
    """Return current-year spend as a share of the total budget."""
    tables = open_tables(spark, source)
    return budgets.budget_utilization(tables.cost_centers, tables.invoices, as_of, *by)


def asset_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize active hardware assets by condition and by category."""
    return hardware.asset_breakdown(open_tables(spark, source).hardware_assets)


def utilization_by_product(spark: SparkSession, source: Source) -> DataFrame:
    """Return current seat-weighted utilization for each software product."""
    tables = open_tables(spark, source)
    return usage.utilization_by_product(
        tables.software_licenses, tables.license_usage_log
    )


def licenses_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and cost of active licenses by category."""
    return software.licenses_by_category(open_tables(spark, source).software_licenses)


def peak_utilization_savings(
    spark: SparkSession, source: Source, *, by: tuple[str, ...] = ("cost_center_id",)
) -> DataFrame:
    """Estimate potential license savings based on all-time peak utilization."""
    tables = open_tables(spark, source)
    return usage.peak_utilization_savings(
        tables.software_licenses, tables.license_usage_log, *by
    )


def monthly_cloud_burn(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate cloud spend by month."""
    return finops.monthly_cloud_burn(open_tables(spark, source).invoices_by(BY_MONTH))


def cloud_spend_by_department(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate cloud spend by department."""
    tables = open_tables(spark, source)
    return finops.cloud_spend_by_department(
        tables.invoices_by(BY_CENTER), tables.cost_centers
    )


def preferred_vendor_spend(
    spark: SparkSession, source: Source, *, top: int = 20
) -> DataFrame:
    """Return the top preferred and top non-preferred vendors by paid spend."""
    tables = open_tables(spark, source)
    invoices = tables.invoices_by(BY_VENDOR)
    return procurement.preferred_vendor_spend(tables.it_vendors, invoices, top=top)


def dashboard_measure_model(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORTING_DATE,
    views: Sequence[measures.View] = measures.STANDARD_VIEWS,
) -> DataFrame:
    """Evaluate all dashboard measures using the slicers and relationships of each view."""
    return measures.evaluate(open_tables(spark, source), as_of, views)
