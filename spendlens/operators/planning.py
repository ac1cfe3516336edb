"""Monthly projection of known future costs, used as a budgeting baseline."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    last_day,
    least,
    lit,
    when,
)

from spendlens.functions.dates import first_of_month, month_of
from spendlens.functions.flags import null_to_false, is_active
from spendlens.functions.money import money_or_zero, ratio, total
from spendlens.operators.contracts import is_in_force
from spendlens.scaling.joins import union_all

PLANNED_MONTHS = 12
DAYS_PER_YEAR = 365

_CONTRACT_COST_COLUMNS = [
    "committed_cost",
    "locked_renewal_cost",
    "avoidable_renewal_cost",
]


def forward_cost_plan(
    centers: DataFrame,
    contracts: DataFrame,
    licenses: DataFrame,
    assets: DataFrame,
    as_of: date,
    *,
    months: int = PLANNED_MONTHS,
) -> DataFrame:
    """Project costs per cost center (active or not) and month, starting the month after ``as_of``.

    A contract in force accrues 1/365 of its annual value per day as ``committed_cost``. After its
    term, an auto-renewing contract accrues ``locked_renewal_cost`` if the notice deadline has
    passed, or ``avoidable_renewal_cost`` otherwise. Active licenses incur their annual cost in the
    renewal month, and active assets their purchase price in the end-of-life month. Until then, an
    asset's book value is expensed as daily straight-line ``depreciation``.
    """
    plan_months = [first_of_month(as_of, offset) for offset in range(1, months + 1)]

    def explode_months(df: DataFrame) -> DataFrame:
        return df.withColumn("month", explode(lit(plan_months)))

    def get_costs_due(df: DataFrame, date_col: str, cost: Column) -> DataFrame:
        costs = df.filter(is_active()).select(
            "cost_center_id", month_of(date_col).alias("month"), cost
        )
        return costs.filter(col("month").isin(plan_months))

    active_contracts = contracts.filter(is_in_force() & (col("end_date") >= as_of))
    depreciating_assets = assets.filter(is_active() & (col("end_of_life_date") > as_of))
    remaining_days = datediff("end_of_life_date", lit(as_of))
    book_value_days = col("current_book_value") * _month_overlap_days(
        lit(None), col("end_of_life_date")
    )
    line_items = [
        explode_months(centers.select("cost_center_id", lit(True).alias("is_center"))),
        explode_months(active_contracts).select(
            "cost_center_id", "month", *_contract_value_days(as_of)
        ),
        get_costs_due(
            licenses, "renewal_date", col("annual_cost").alias("license_renewal_cost")
        ),
        get_costs_due(
            assets, "end_of_life_date", col("purchase_price").alias("refresh_cost")
        ),
        explode_months(depreciating_assets).select(
            "cost_center_id",
            "month",
            (book_value_days.cast("double") / remaining_days).alias("depreciation"),
        ),
    ]
    return (
        union_all(line_items)
        .groupBy("cost_center_id", "month")
        .agg(
            bool_or("is_center").alias("is_center"),
            *[
                money_or_zero(ratio(F.sum(c), lit(DAYS_PER_YEAR), 2)).alias(c)
                for c in _CONTRACT_COST_COLUMNS
            ],
            total("license_renewal_cost").alias("license_renewal_cost"),
            total("refresh_cost").alias("refresh_cost"),
            coalesce(F.sum("depreciation"), lit(0.0)).alias("depreciation"),
        )
        .filter("is_center")
        .drop("is_center")
    )


def _contract_value_days(as_of: date) -> list[Column]:
    """Return annual value times days accrued in the month per cost type; divide after summing."""
    start = col("start_date")
    end = col("end_date")
    post_term_days = _month_overlap_days(greatest(start, date_add(end, 1)), lit(None))
    renewal_days = when(col("auto_renewal") == 1, post_term_days)
    is_locked = null_to_false(datediff(end, lit(as_of)) < col("notice_period_days"))
    day_counts = [
        _month_overlap_days(start, end),
        when(is_locked, renewal_days),
        when(~is_locked, renewal_days),
    ]
    return [
        (col("annual_value") * days).alias(name)
        for days, name in zip(day_counts, _CONTRACT_COST_COLUMNS)
    ]


def _month_overlap_days(start: Column, end: Column) -> Column:
    """Count the days of ``month`` from ``start`` to ``end`` inclusive; null means unbounded."""
    days = datediff(least(end, last_day("month")), greatest(start, "month")) + 1
    return greatest(days, lit(0))
