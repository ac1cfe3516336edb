"""Predict an invoice's category from its vendor and the words in its description.

A label's score is its smoothed count for the vendor multiplied by its lift for the description.
This is Bayes' rule, assuming vendor and description are independent. Words within a description
are strongly correlated, so their lifts are averaged, weighted by how informative each word is.

The model consists of count tables. It grows with the number of vendors, words and labels, and is
never collected to the driver.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    trim,
    try_divide,
    xxhash64,
)

from spendlens.functions.flags import null_to_false
from spendlens.functions.text import empty_to_null
from spendlens.scaling.joins import skew_join
from spendlens.sources.scratch import materialize, scratch_scope

# Smoothing pseudo-counts, distributed across labels in proportion to the label priors.
VENDOR_SMOOTHING = 2.0
WORD_SMOOTHING = 10.0

# These columns fully determine a prediction. "wording" is the hash of a description's word set.
_FEATURE_KEYS = ["vendor_id", "wording"]


def category_label() -> Column:
    """Return the trimmed, lowercased category, or null if it is blank."""
    return empty_to_null(lower(trim("category")))


@dataclass(frozen=True)
class CategoryModel:
    """Classifier holding each label's prior ``share``, vendor ``count`` and word weight ``pull``."""

    shares: DataFrame
    vendors: DataFrame
    words: DataFrame

    @classmethod
    def fit(cls, invoices: DataFrame, vendors: DataFrame) -> "CategoryModel":
        """Fit the model on invoices that have a category."""
        labelled = invoices.withColumn("label", category_label()).dropna(subset="label")
        vendor_label_counts = materialize(
            labelled.groupBy("vendor_id", "label").count()
        )
        label_priors = materialize(
            vendor_label_counts.groupBy("label")
            .agg(F.sum("count").alias("uses"))
            .withColumn(
                "share", col("uses") / vendor_label_counts.agg(F.sum("count")).scalar()
            )
            .drop("uses")
        )
        word_label_counts = (
            labelled.withColumn("word", explode(_words()))
            .groupBy("word", "label")
            .count()
        )
        return cls(
            label_priors,
            vendor_label_counts.unionByName(
                _impute_cold_start_counts(vendor_label_counts, vendors)
            ).join(label_priors, "label"),
            materialize(
                _compute_word_label_weights(
                    materialize(word_label_counts.join(label_priors, "label"))
                )
            ),
        )

    def predict(self, invoices: DataFrame, *passthrough_columns: Column) -> DataFrame:
        """Return ``invoice_id``, the ``passthrough_columns`` and ``predicted_category``.

        The prediction ignores ``category`` and is null only if there was no training data. It is
        computed once per distinct vendor and word set.
        """
        tokenized = materialize(
            invoices.select(
                "invoice_id", *passthrough_columns, "vendor_id", _words().alias("words")
            ).withColumn("wording", xxhash64("words"))
        )
        distinct_features = materialize(tokenized.select(_FEATURE_KEYS).distinct())
        predictions = self._best_labels(
            distinct_features, materialize(self._lifts(tokenized))
        )
        return skew_join(tokenized, predictions, _FEATURE_KEYS, "left").drop(
            *_FEATURE_KEYS, "words"
        )

    def _best_labels(self, features: DataFrame, lifts: DataFrame) -> DataFrame:
        """Return the highest-scoring label for each vendor and word set.

        Only labels that can score highest are evaluated: those the vendor has used, the best label
        for the word set alone, and the most frequent label overall.
        """
        smoothing = VENDOR_SMOOTHING * col("share")
        lift = coalesce("lift", lit(1.0))
        vendor_candidates = features.join(self.vendors, "vendor_id").join(
            lifts, ["wording", "label"], "left"
        )
        best_by_prior = self.shares.agg(F.min(_label_sort_key(smoothing))).scalar()
        best_by_word_set = (
            lifts.join(self.shares, "label")
            .groupBy("wording")
            .agg(F.min(_label_sort_key(smoothing * lift)).alias("bid"))
        )
        fallback_candidates = skew_join(features, best_by_word_set, "wording", "left")
        return (
            vendor_candidates.select(
                *_FEATURE_KEYS,
                _label_sort_key((col("count") + smoothing) * lift).alias("bid")
            )
            .union(
                fallback_candidates.select(*_FEATURE_KEYS, least("bid", best_by_prior))
            )
            .groupBy(*_FEATURE_KEYS)
            .agg(F.min("bid").label.alias("predicted_category"))
        )

    def _lifts(self, tokenized: DataFrame) -> DataFrame:
        """Compute ``lift`` per word set and label, relative to labels never seen with its words."""
        word_sets = tokenized.select("wording", "words").distinct()
        exploded_words = word_sets.select("wording", explode("words").alias("word"))
        label_weights = (
            skew_join(exploded_words, self.words, "word")
            .groupBy("wording", "label")
            .agg(F.sum("pull").alias("pull"), F.sum("floor").alias("floor"))
        )
        lift = 1 + try_divide(
            "pull", F.sum("floor").over(Window.partitionBy("wording"))
        )
        return label_weights.select("wording", "label", lift.alias("lift"))


def backtest(invoices: DataFrame, vendors: DataFrame, cutoff: date) -> DataFrame:
    """Train on labelled invoices dated before ``cutoff`` and predict all remaining invoices."""
    is_before_cutoff = col("invoice_date") < cutoff
    holdout = invoices.filter(
        ~null_to_false(is_before_cutoff) | category_label().isNull()
    )
    with scratch_scope(invoices.sparkSession) as scope:
        model = CategoryModel.fit(invoices.filter(is_before_cutoff), vendors)
        return scope.keep(
            model.predict(holdout, category_label().alias("actual_category"))
        )


def _words() -> Column:
    """Tokenize the full description into distinct words, ignoring digits such as order numbers."""
    tokens = regexp_extract_all(lower("description"), lit(r"\p{L}+"), 0)
    return sort_array(array_distinct(tokens))


def _label_sort_key(score: Column) -> Column:
    """Build a sort key that orders labels by descending score.

    Casting to single precision masks rounding differences caused by summation order, so ties are
    broken by label.
    """
    return struct((-score).cast("float").alias("rank"), "label")


def _impute_cold_start_counts(
    vendor_label_counts: DataFrame, vendors: DataFrame
) -> DataFrame:
    """Impute label counts for vendors without history from their vendor category's average."""
    vendor_categories = vendors.select("vendor_id", category_label().alias("trade"))
    category_sizes = vendor_categories.groupBy("trade").agg(
        F.count("*").alias("vendors")
    )
    average_counts = (
        vendor_label_counts.join(vendor_categories, "vendor_id")
        .groupBy("trade", "label")
        .agg(F.sum("count").alias("uses"))
        .join(category_sizes, "trade")
        .withColumn("count", col("uses") / col("vendors"))
    )
    cold_start_vendors = vendor_categories.join(
        vendor_label_counts, "vendor_id", "left_anti"
    )
    return skew_join(cold_start_vendors, average_counts, "trade").select(
        vendor_label_counts.columns
    )


def _compute_word_label_weights(word_label_counts: DataFrame) -> DataFrame:
    """Compute the weight (``pull``) of each observed word and label pair.

    Each word is weighted by the KL divergence of its label distribution from the priors, so
    uninformative words get zero weight. The smoothing term (``floor``) is the same for all labels
    and is split across the word's rows.
    """
    count, word_total = col("count"), col("uses")
    divergence = F.sum(count * log(count / col("share"))) / F.sum(count) - log(
        F.sum(count)
    )
    word_stats = word_label_counts.groupBy("word").agg(
        F.sum(count).alias("uses"), F.round(divergence, 9).alias("divergence")
    )
    weight = col("divergence") / (word_total + WORD_SMOOTHING)
    return word_label_counts.join(word_stats, "word").select(
        "word",
        "label",
        (weight * count / col("share")).alias("pull"),
        (weight * WORD_SMOOTHING * count / word_total).alias("floor"),
    )
