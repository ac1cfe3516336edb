"""Approximate aggregates that trade a small error for a single pass and fixed memory per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    year,
)

# 2^15 buckets give a standard error of 0.6% and near-exact counts at low cardinality.
SKETCH_BITS = 15

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

_DELAY_QUANTILES = {
    "p50_days_overdue": 0.5,
    "p90_days_overdue": 0.9,
    "p99_days_overdue": 0.99,
}


def approx_vendor_base(invoices: DataFrame) -> DataFrame:
    """Estimate distinct vendor, contract and cost center counts per year and category."""

    def estimate_distinct(column: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, SKETCH_BITS))

    return invoices.groupBy(year("invoice_date").alias("year"), "category").agg(
        count("*").alias("invoice_count"),
        estimate_distinct("vendor_id").alias("approx_vendors"),
        estimate_distinct("contract_id").alias("approx_contracts"),
        estimate_distinct("cost_center_id").alias("approx_cost_centers"),
    )


def approx_payment_quantiles(invoices: DataFrame) -> DataFrame:
    """Estimate payment delay quantiles in days per vendor. Early payments have negative delays."""
    delays = invoices.select(
        "vendor_id", datediff("paid_date", "due_date").alias("delay")
    )
    quantiles = percentile_approx(
        "delay", list(_DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        delays.filter(col("delay").isNotNull())
        .groupBy("vendor_id")
        .agg(
            count("*").alias("payment_count"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(_DELAY_QUANTILES)
            ],
        )
    )
