"""Pre-aggregated invoice rollups that avoid rescanning the invoices for each report in a job.

A rollup preserves the names of its grouping columns and of the summed ``amount_gross``. A report
that needs no other columns can use it in place of the invoices, provided it computes every metric
other than that sum through ``aggregate_metric``.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, trunc, when

from spendlens.functions.dates import month_of
from spendlens.functions.text import matches_any_label
from spendlens.session import run_concurrently
from spendlens.sources.scratch import materialize
from spendlens.sources.tables import Tables

BY_VENDOR = "vendor"
BY_CENTER = "center"
BY_MONTH = "month"

CLOUD_CATEGORY = "Cloud Services"

# Metric name -> (SQL aggregate over raw invoices, function that merges partial aggregates).
_METRICS = {
    "invoices": ("count(*)", F.sum),
    "priced_invoices": ("count(amount_gross)", F.sum),
    "payments": ("count(datediff(paid_date, due_date))", F.sum),
    "delay_days": ("sum(datediff(paid_date, due_date))", F.sum),
    "first_day": ("min(invoice_date)", F.min),
    "last_day": ("max(invoice_date)", F.max),
}


def aggregate_metric(df: DataFrame, name: str) -> Column:
    """Return the aggregate expression for a metric, whether ``df`` is raw invoices or a rollup."""
    invoice_expr, merge_fn = _METRICS[name]
    return (merge_fn(name) if name in df.columns else expr(invoice_expr)).alias(name)


def with_rollups(tables: Tables, *grains: str) -> Tables:
    """Return ``tables`` with a materialized invoice rollup for each grain."""
    tasks = {
        grain: partial(materialize, roll_up(tables.invoices, grain)) for grain in grains
    }
    return tables.with_rollups(run_concurrently(tables.invoices.sparkSession, tasks))


def roll_up(invoices: DataFrame, grain: str) -> DataFrame:
    """Aggregate invoices to one of three grains. A combined grain would barely reduce row count.

    * ``BY_VENDOR`` groups by vendor, category and status.
    * ``BY_CENTER`` groups by cost center, status, invoice year and category (cloud or null).
    * ``BY_MONTH`` groups by category, invoice month and whether ``contract_id`` is set.
    """
    group_keys = {
        BY_VENDOR: ["vendor_id", "category", "status"],
        BY_CENTER: [
            "cost_center_id",
            "status",
            trunc("invoice_date", "year").alias("invoice_date"),
            when(matches_any_label("category", CLOUD_CATEGORY), CLOUD_CATEGORY).alias(
                "category"
            ),
        ],
        BY_MONTH: [
            "category",
            month_of("invoice_date").alias("invoice_date"),
            (col("contract_id") * 0).alias("contract_id"),
        ],
    }
    return invoices.groupBy(group_keys[grain]).agg(
        F.sum("amount_gross").alias("amount_gross"),
        *(aggregate_metric(invoices, name) for name in _METRICS)
    )
