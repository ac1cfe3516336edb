"""Detect invoices far above their vendor's usual amount, such as cost spikes and entry errors.

The baseline is an exact median over the preceding months. The data is skewed (one vendor can have
a third of all invoices), so a vendor's amounts are never collected or fully sorted. A histogram
first locates the narrow band containing each median, and only the amounts in that band are sorted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    greatest,
    length,
    lit,
    month,
    sequence,
    shiftright,
    when,
    year,
)

from spendlens.operators.currency import currency_code
from spendlens.scaling.joins import skew_join
from spendlens.scaling.sizing import spread
from spendlens.sources.schemas import AMOUNT

HISTORY_MONTHS = 12
MIN_HISTORY = 10
SPIKE_FACTOR = 10

_ACCOUNT_KEYS = ["vendor_id", "code"]
_PERIOD_KEYS = [*_ACCOUNT_KEYS, "month"]


def amount_anomalies(
    invoices: DataFrame,
    *,
    months: int = HISTORY_MONTHS,
    min_history: int = MIN_HISTORY,
    factor: int = SPIKE_FACTOR,
) -> DataFrame:
    """Return invoices above ``factor`` times the median of at least ``min_history`` earlier ones.

    The history is the vendor's invoices in the same currency over the ``months`` calendar months
    before the invoice month. For an even count, the lower median is used. Only invoices with a
    date, a currency and a positive amount are considered.
    """
    amount = col("amount_gross")
    median_amount = col("usual_amount")
    valid_invoices = invoices.dropna(subset=["invoice_date", "currency"]).filter(
        amount > 0
    )
    valid_invoices = valid_invoices.withColumns(
        {
            "code": currency_code(),
            "month": year("invoice_date") * 12 + month("invoice_date"),
            "band": _amount_band(amount),
        }
    )
    medians = _compute_medians(
        valid_invoices,
        _find_median_bands(valid_invoices, months, min_history, factor),
        months,
    )
    return (
        skew_join(valid_invoices, medians, _PERIOD_KEYS)
        .filter(amount > median_amount * factor)
        .select(
            "invoice_id",
            "vendor_id",
            "cost_center_id",
            "invoice_date",
            "currency",
            amount,
            "history_count",
            median_amount,
            (amount - median_amount).cast(AMOUNT).alias("excess_amount"),
        )
    )


def _amount_band(amount: Column) -> Column:
    """Return the amount in cents, rounded down to its four most significant bits."""
    cents = (amount * 100).cast("bigint")
    low_bits = greatest(length(F.bin(cents)) - 4, lit(0))
    return call_function(
        "shiftleft", call_function("shiftright", cents, low_bits), low_bits
    )


def _find_median_bands(
    invoices: DataFrame, months: int, min_history: int, factor: int
) -> DataFrame:
    """Find each median's ``band`` and its ``rank`` within it, for months that could have a spike.

    The histogram has at most a few hundred bands per month, so each account fits in one task.
    Each histogram row is replicated for the next ``months`` months, so the invoices are counted
    first to size the partitions for the exploded rows.
    """
    is_history = col("later") > 0
    period_window = Window.partitionBy(*_PERIOD_KEYS)
    count_below = F.sum("count").over(period_window.orderBy("band")) - col("count")
    history_count = F.sum("count").over(period_window)
    histogram = invoices.groupBy(*_PERIOD_KEYS, "band").agg(
        count("*").alias("count"), F.max("amount_gross").alias("peak")
    )
    return (
        spread(histogram, invoices.count() * (months + 1), *_ACCOUNT_KEYS)
        .withColumn("later", explode(sequence(lit(0), lit(months))))
        .groupBy(*_ACCOUNT_KEYS, (col("month") + col("later")).alias("month"), "band")
        .agg(
            F.sum(when(is_history, col("count")).otherwise(0)).alias("count"),
            F.max(when(~is_history, col("peak"))).alias("peak"),
        )
        .withColumns(
            {
                "history_count": history_count,
                "rank": shiftright(history_count + 1, 1) - count_below,
                "peak": F.max("peak").over(period_window),
            }
        )
        .filter(
            col("rank").between(1, col("count")) & (col("history_count") >= min_history)
        )
        .filter(col("peak") * 100 > col("band") * factor)
        .select(*_PERIOD_KEYS, "band", "rank", "history_count")
    )


def _compute_medians(invoices: DataFrame, bands: DataFrame, months: int) -> DataFrame:
    """Compute each period's median (``usual_amount``) as the amount at ``rank`` within its band."""
    history_month = explode(sequence(col("month") - months, col("month") - 1))
    amounts = invoices.select(
        *_ACCOUNT_KEYS, col("month").alias("billed"), "band", "amount_gross"
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*_PERIOD_KEYS).orderBy("amount_gross")
    )
    return (
        skew_join(
            amounts,
            bands.withColumn("billed", history_month),
            [*_ACCOUNT_KEYS, "billed", "band"],
        )
        .groupBy(*_PERIOD_KEYS, "rank", "history_count", "amount_gross")
        .count()
        .withColumn("reached", cumulative_count)
        .filter(col("reached") >= col("rank"))
        .groupBy(*_PERIOD_KEYS, "history_count")
        .agg(F.min("amount_gross").alias("usual_amount"))
    )
