"""Data foundation: unified spend classification and shadow IT detection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import spend, taxonomy
from spendlens.operators.rollups import BY_VENDOR
from spendlens.sources.output import Folder, Output
from spendlens.sources.scratch import materialize
from spendlens.sources.tables import Source, Tables, open_tables

_INVOICE_STAR_TABLES = ["invoices", "it_vendors", "cost_centers"]


def master_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per invoice with its vendor, department and CapEx/OpEx type."""
    return spend.master_spend(_get_booked_invoices(open_tables(spark, source)))


def category_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find mismatches between invoice and vendor categories for data cleaning."""
    tables = open_tables(spark, source)
    return spend.category_mismatches(tables.invoices_by(BY_VENDOR), tables.it_vendors)


def master_spend_reviewed(spark: SparkSession, source: Source) -> DataFrame:
    """Return each invoice's final category, flagging vendor category mismatches for review."""
    return spend.master_spend_reviewed(_get_booked_invoices(open_tables(spark, source)))


def classified_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each invoice by IT tower, service, Run/Grow and CapEx/OpEx."""
    return spend.classified_spend(_get_booked_invoices(open_tables(spark, source)))


def spend_by_tower(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate IT spend by tower, Run/Grow and CapEx/OpEx."""
    tables = open_tables(spark, source)
    return spend.spend_by_tower(tables.invoices, tables.it_vendors, tables.cost_centers)


def shadow_it_vendors(spark: SparkSession, source: Source) -> DataFrame:
    """Return spend for vendors that have no contracts."""
    tables = open_tables(spark, source)
    invoices = tables.invoices_by(BY_VENDOR)
    return spend.shadow_it_vendors(invoices, tables.it_vendors, tables.contracts)


def module_reports(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> dict[str, DataFrame]:
    """Return this module's reports, keyed by name. None of them depends on ``as_of``."""
    tables = open_tables(spark, source)
    booked_invoices = materialize(_get_booked_invoices(tables))
    return {
        "master_spend": spend.master_spend(booked_invoices),
        "category_mismatches": category_mismatches(spark, tables),
        "master_spend_reviewed": spend.master_spend_reviewed(booked_invoices),
        "classified_spend": spend.classified_spend(booked_invoices),
        "spend_by_tower": spend.booked_spend_by_tower(booked_invoices),
        "shadow_it_vendors": shadow_it_vendors(spark, tables),
    }


def data_foundation_module(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Publish the spend tables and return review and shadow IT exposure by tower."""
    tables = open_tables(spark, source, verify=[*_INVOICE_STAR_TABLES, "contracts"])
    exposure = spend.tower_exposure(
        tables.invoices, tables.it_vendors, tables.cost_centers, tables.contracts
    )
    with Output(spark, output).release() as release:
        reports = module_reports(spark, tables) | {"tower_exposure": exposure}
        return release.replace_all(reports)["tower_exposure"]


def taxonomy_load_and_classify(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Merge new entries into the published ``taxonomy`` table and aggregate spend by service."""
    tables = open_tables(
        spark, source, verify=[*_INVOICE_STAR_TABLES, "taxonomy_entries"]
    )
    target = Output(spark, output)
    taxonomy_df = target.read("taxonomy") if "taxonomy" in target else None
    with target.release() as release:
        merged_df = taxonomy.merge_taxonomy_entries(
            tables.taxonomy_entries, taxonomy_df
        )
        taxonomy_df = release.replace("taxonomy", merged_df)
    return spend.spend_by_service(
        tables.invoices, tables.it_vendors, tables.cost_centers, taxonomy_df
    )


def _get_booked_invoices(tables: Tables) -> DataFrame:
    return spend.booked_invoices(
        tables.invoices, tables.it_vendors, tables.cost_centers
    )
