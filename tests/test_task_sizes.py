"""Test that stages buffering rows in memory scale task count, not task size, with the input."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id, when

from spendlens.operators import anomalies
from spendlens.scaling import sizing
from spendlens.scaling.repeats import find_duplicate_rows
from spendlens.sources.schemas import INVOICES
from tests.support import get_executed_plan, make_df, collect_rows


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)


def get_fixed_shuffle_partition_counts(df: DataFrame) -> set[int]:
    """Return the partition counts of shuffles that adaptive query execution cannot coalesce."""
    return set(
        map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_executed_plan(df)))
    )


@pytest.mark.parametrize("vendors", [10, 30])
def test_amount_anomalies_partition_count_scales_with_vendor_count(spark, vendors):
    baseline = {"invoice_date": date(2026, 1, 5), "amount_gross": 10, "currency": "EUR"}
    spike = baseline | {"invoice_date": date(2026, 2, 5), "amount_gross": 101}
    invoices = [
        invoice | {"invoice_id": 20 * vendor + n, "vendor_id": vendor}
        for vendor in range(vendors)
        for n, invoice in enumerate([spike, *[baseline] * 19])
    ]
    anomalies_df = anomalies.amount_anomalies(make_df(spark, "invoices", *invoices))
    assert get_fixed_shuffle_partition_counts(anomalies_df) == {
        max(13 * vendors // 5, spark.sparkContext.defaultParallelism)
    }
    actual = collect_rows(anomalies_df, "invoice_id", "history_count", "usual_amount")
    assert sorted(actual) == [(20 * vendor, 19, 10) for vendor in range(vendors)]


def test_hot_key_does_not_cause_partition_skew(spark, monkeypatch):
    original_spread, shuffled_dfs = sizing.spread, []

    def spy_on_spread(*args) -> DataFrame:
        shuffled_dfs.append(original_spread(*args))
        return shuffled_dfs[-1]

    monkeypatch.setattr(sizing, "spread", spy_on_spread)
    skewed_key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 8_000)
    duplicates_df = find_duplicate_rows(
        spark.range(0, 16_000, 1, 16).select(skewed_key.alias("value"))
    )
    assert sorted(collect_rows(duplicates_df)) == [
        (0, 8_000),
        *[(n, 2) for n in range(1, 8_000, 2)],
    ]
    partition_sizes_df = shuffled_dfs[0].groupBy(spark_partition_id()).count()
    assert max(row_count for _, row_count in collect_rows(partition_sizes_df)) < 2_000
