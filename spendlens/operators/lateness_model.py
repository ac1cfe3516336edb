"""Predict whether an invoice will be paid after its due date.

The baseline is the vendor's late payment rate, shrunk toward its vendor category's rate when it
has few payments. The invoice's category and amount bucket each adjust the log-odds by one damped
Newton step of a logistic regression. All parameters are fitted from a single count table.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    lit,
    log,
    log2,
    when,
)

from spendlens.operators.category_model import category_label
from spendlens.operators.procurement import days_overdue, is_paid
from spendlens.scaling.joins import skew_join
from spendlens.sources.scratch import materialize, scratch_scope

# Pseudo-counts that shrink each rate toward its parent: vendor to category, category to overall.
VENDOR_SMOOTHING = 2.0
VENDOR_CATEGORY_SMOOTHING = 500.0

# Ridge penalty that limits the effect of rare categories and amount buckets.
EFFECT_DAMPING = 20.0


def was_late() -> Column:
    """Return whether an invoice was paid late, or null if it is unpaid or either date is null."""
    return when(is_paid(), days_overdue() > 0)


@dataclass(frozen=True)
class LatenessModel:
    """Model holding the overall late rate, each vendor's ``rate`` and per-feature effect tables."""

    overall_rate: float
    vendor_rates: DataFrame
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(cls, invoices: DataFrame, vendors: DataFrame) -> "LatenessModel":
        """Fit the model on paid invoices. If there are none, every predicted probability is 0.5."""
        features = _feature_columns()
        payment_counts = materialize(
            invoices.filter(was_late().isNotNull())
            .withColumns(features)
            .groupBy("vendor_id", *features)
            .agg(count("*").alias("paid"), count_if(was_late()).alias("late"))
        )
        overall_rate = payment_counts.agg(
            _smoothed_rate(F.sum("late"), F.sum("paid"), lit(0.5), 2.0)
        ).first()[0]
        vendor_rates = materialize(_vendor_rates(payment_counts, vendors, overall_rate))

        expected_late = col("paid") * col("rate")
        newton_step = F.sum(col("late") - expected_late) / (
            F.sum(expected_late * (1 - col("rate"))) + EFFECT_DAMPING
        )
        counts_with_rates = payment_counts.join(vendor_rates, "vendor_id")
        effects = {
            name: counts_with_rates.groupBy(name).agg(newton_step.alias("effect"))
            for name in features
        }
        return cls(overall_rate, vendor_rates, effects)

    def predict(self, invoices: DataFrame) -> DataFrame:
        """Add ``late_probability`` without reading ``status`` or ``paid_date``."""
        rate = coalesce("rate", lit(self.overall_rate))
        scored = invoices.join(self.vendor_rates, "vendor_id", "left").withColumns(
            {"log_odds": log(rate / (1 - rate)), **_feature_columns()}
        )
        for feature, effects in self.effects.items():
            scored = (
                skew_join(scored, effects, feature, "left")
                .withColumn("log_odds", col("log_odds") + coalesce("effect", lit(0.0)))
                .drop("effect")
            )
        probability = 1 / (1 + exp(-col("log_odds")))
        return scored.select(*invoices.columns, probability.alias("late_probability"))


def backtest(invoices: DataFrame, vendors: DataFrame, cutoff: date) -> DataFrame:
    """Train on invoices dated before ``cutoff`` and score those dated on or after it."""
    with scratch_scope(invoices.sparkSession) as scope:
        model = LatenessModel.fit(
            invoices.filter(col("invoice_date") < cutoff), vendors
        )
        scored = model.predict(invoices.filter(col("invoice_date") >= cutoff))
        outcome = was_late().alias("was_late")
        return scope.keep(scored.select("invoice_id", outcome, "late_probability"))


def _feature_columns() -> dict[str, Column]:
    return {
        "category_trait": coalesce(category_label(), lit("")),
        "size_trait": floor(log2(F.abs("amount_gross") + 1)),
    }


def _smoothed_rate(
    late_count: Column, paid_count: Column, prior: Column, weight: float
) -> Column:
    return (coalesce(late_count, lit(0)) + prior * weight) / (
        coalesce(paid_count, lit(0)) + weight
    )


def _vendor_rates(
    payment_counts: DataFrame, vendors: DataFrame, overall_rate: float
) -> DataFrame:
    """Compute the smoothed late rate for every vendor in ``vendors`` or with payment history."""
    late_count = col("late")
    paid_count = col("paid")
    vendor_counts = (
        payment_counts.groupBy("vendor_id")
        .agg(F.sum(paid_count).alias("paid"), F.sum(late_count).alias("late"))
        .join(
            vendors.select("vendor_id", category_label().alias("trade")),
            "vendor_id",
            "full",
        )
    )
    category_rates = vendor_counts.groupBy("trade").agg(
        _smoothed_rate(
            F.sum(late_count),
            F.sum(paid_count),
            lit(overall_rate),
            VENDOR_CATEGORY_SMOOTHING,
        ).alias("trade_rate")
    )
    rate = _smoothed_rate(
        late_count,
        paid_count,
        coalesce("trade_rate", lit(overall_rate)),
        VENDOR_SMOOTHING,
    )
    return skew_join(vendor_counts, category_rates, "trade", "left").select(
        "vendor_id", rate.alias("rate")
    )
