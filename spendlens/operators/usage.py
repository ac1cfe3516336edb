"""Current, average, peak and historical license utilization, derived from the usage log."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    desc,
    inline,
    lead,
    max_by,
    struct,
    when,
)

from spendlens.functions.flags import null_to_false, is_active
from spendlens.functions.money import decimal_lit, to_money, percent, ratio, total
from spendlens.operators.dimensions import with_vendor
from spendlens.scaling.picking import get_last_row_per_key

LOW_UTILIZATION_PCT = 50
LOW_AVERAGE_PCT = 80

# Order by snapshot date regardless of arrival order; the highest log ID breaks ties.
SNAPSHOT_ORDER = ["snapshot_date", "log_id"]


def is_underused(threshold_pct: int = LOW_UTILIZATION_PCT) -> Column:
    """Match rows whose ``utilization_pct`` is below the threshold."""
    return col("utilization_pct") < decimal_lit(threshold_pct)


def rightsizing_savings(threshold_pct: int = LOW_UTILIZATION_PCT) -> Column:
    """Return the unused share of annual cost, unrounded, for underused licenses; otherwise 0."""
    unused_share = (100 - col("utilization_pct")) * Decimal("0.01")
    return when(
        is_underused(threshold_pct), col("annual_cost") * unused_share
    ).otherwise(0)


def get_latest_snapshots(usage_log: DataFrame) -> DataFrame:
    """Return each license's latest snapshot. Null dates rank oldest; future dates are included."""
    return get_last_row_per_key(usage_log, ["license_id"], SNAPSHOT_ORDER)


def get_latest_and_peak_snapshots(usage_log: DataFrame) -> DataFrame:
    """Reduce the usage log to each license's latest snapshot and one with its peak utilization."""
    row = struct(*usage_log.columns)
    latest = max_by(row, struct(*SNAPSHOT_ORDER))
    peak = max_by(row, struct("utilization_pct", "log_id"))
    snapshots = usage_log.groupBy("license_id").agg(
        array_distinct(array(latest, peak)).alias("rows")
    )
    return snapshots.select(inline("rows"))


def get_daily_readings(usage_log: DataFrame, metric_col: str) -> DataFrame:
    """Return the last logged value of ``metric_col`` for each license and date.

    The result has at most one row per license per calendar day, regardless of metering frequency.
    """
    dated_snapshots = usage_log.filter(col("snapshot_date").isNotNull())
    return dated_snapshots.groupBy("license_id", "snapshot_date").agg(
        max_by(metric_col, "log_id").alias(metric_col)
    )


def get_current_usage(licenses: DataFrame, usage_log: DataFrame) -> DataFrame:
    """Inner-join active licenses to their latest snapshot, using the snapshot's seat counts."""
    active_licenses = licenses.filter(is_active()).drop("seats_purchased")
    return active_licenses.join(get_latest_snapshots(usage_log), "license_id")


def get_peak_usage(licenses: DataFrame, usage_log: DataFrame) -> DataFrame:
    """Return active licenses with their all-time peak ``utilization_pct``, or 0 if never metered."""
    peaks = usage_log.groupBy("license_id").agg(
        F.max("utilization_pct").alias("utilization_pct")
    )
    joined = licenses.filter(is_active()).join(peaks, "license_id", "left")
    return joined.fillna(0, "utilization_pct")


def license_avg_utilization(
    licenses: DataFrame, usage_log: DataFrame, *, threshold_pct: int = LOW_AVERAGE_PCT
) -> DataFrame:
    """Return licenses (active or not) with low mean utilization over all snapshots, lowest first."""
    usage_stats = usage_log.groupBy("license_id").agg(
        F.sum("seats_active").alias("seat_total"),
        count("seats_active").alias("readings"),
        F.min("seats_active").alias("fewest_seats"),
    )
    seat_total = col("seat_total")
    reading_count = col("readings")
    seats_purchased = col("seats_purchased").cast("bigint")
    return (
        licenses.join(usage_stats, "license_id")
        .select(
            "license_id",
            "product_name",
            "seats_purchased",
            ratio(seat_total, reading_count, 0)
            .cast("bigint")
            .alias("avg_active_seats"),
            (seats_purchased - col("fewest_seats")).alias("max_unused_seats"),
            percent(seat_total, reading_count * seats_purchased).alias(
                "utilization_pct"
            ),
        )
        .filter(is_underused(threshold_pct))
        .orderBy("utilization_pct", "license_id")
    )


def low_utilization_licenses(
    licenses: DataFrame,
    usage_log: DataFrame,
    vendors: DataFrame,
    *,
    threshold_pct: int = LOW_UTILIZATION_PCT
) -> DataFrame:
    """Return active licenses underused in their latest snapshot, lowest utilization first."""
    return (
        _get_underused_licenses_with_vendor(licenses, usage_log, vendors, threshold_pct)
        .select(
            "license_id",
            "vendor_name",
            "product_name",
            col("snapshot_date").alias("last_log_date"),
            "seats_purchased",
            "seats_active",
            "utilization_pct",
        )
        .orderBy("utilization_pct", "license_id")
    )


def renewal_radar(
    licenses: DataFrame,
    usage_log: DataFrame,
    vendors: DataFrame,
    *,
    threshold_pct: int = LOW_UTILIZATION_PCT
) -> DataFrame:
    """Return annual rightsizing savings for each underused license, regardless of renewal date."""
    return (
        _get_underused_licenses_with_vendor(licenses, usage_log, vendors, threshold_pct)
        .select(
            "license_id",
            "vendor_name",
            "product_name",
            "renewal_date",
            "utilization_pct",
            "annual_cost",
            to_money(rightsizing_savings(threshold_pct)).alias(
                "potential_annual_saving"
            ),
        )
        .orderBy(desc("potential_annual_saving"), "license_id")
    )


def peak_utilization_savings(
    licenses: DataFrame, usage_log: DataFrame, *group_cols: str
) -> DataFrame:
    """Sum savings on licenses with peak utilization below 50%, by license columns ``group_cols``.

    A license that was never metered contributes its full cost, so this metric differs from the
    ``renewal_radar`` total.
    """
    return (
        get_peak_usage(licenses, usage_log)
        .groupBy(*group_cols)
        .agg(total(rightsizing_savings()).alias("potential_annual_savings"))
    )


def utilization_by_product(licenses: DataFrame, usage_log: DataFrame) -> DataFrame:
    """Return seat-weighted current utilization per product, from snapshots with both seat counts."""
    seat_cols = ["seats_active", "seats_purchased"]
    return (
        get_current_usage(licenses, usage_log)
        .dropna(subset=seat_cols)
        .groupBy("product_name")
        .agg(*[F.sum(name).alias(name) for name in seat_cols])
        .withColumn(
            "utilization_pct", percent(col("seats_active"), col("seats_purchased"))
        )
    )


def sustained_low_utilization(
    licenses: DataFrame,
    usage_log: DataFrame,
    *,
    threshold_pct: int = LOW_UTILIZATION_PCT,
    min_snapshots: int = 3
) -> DataFrame:
    """Find streaks of at least ``min_snapshots`` low-utilization snapshots per active license.

    A reading that is null or at or above the threshold ends a streak; a date gap does not. The
    window runs over daily readings, so each partition has at most one row per calendar day.
    """
    active_licenses = licenses.filter(is_active()).select("license_id")
    license_window = Window.partitionBy("license_id").orderBy("snapshot_date")
    return (
        get_daily_readings(usage_log, "utilization_pct")
        .join(active_licenses, "license_id")
        .withColumn(
            "breaks_so_far",
            count_if(~null_to_false(is_underused(threshold_pct))).over(license_window),
        )
        .withColumn("is_newest", lead("snapshot_date").over(license_window).isNull())
        .filter(is_underused(threshold_pct))
        .groupBy("license_id", "breaks_so_far")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            count("*").alias("snapshot_count"),
            F.max("utilization_pct").alias("peak_utilization_pct"),
            bool_or("is_newest").alias("ongoing"),
        )
        .filter(col("snapshot_count") >= min_snapshots)
        .drop("breaks_so_far")
    )


def _get_underused_licenses_with_vendor(
    licenses: DataFrame, usage_log: DataFrame, vendors: DataFrame, threshold_pct: int
) -> DataFrame:
    underused = get_current_usage(licenses, usage_log).filter(
        is_underused(threshold_pct)
    )
    return with_vendor(underused, vendors, "vendor_name")
