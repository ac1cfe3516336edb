"""Quality filtering with heuristic rules and a calibrated classifier over hashed n-grams.

The rules reject texts that are too short or too repetitive. The rest are scored by logistic
regression on word and character n-grams. Platt scaling converts the margin to a probability,
which is compared with a fixed threshold.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    lit,
    regexp_count,
    size,
    split,
    struct,
)

from spendlens.llm.quality_model import (
    Features,
    QualityModel,
    TrainingConfig,
    fit_classifier,
)
from spendlens.llm.texts import Texts, Words, lengths_to_offsets, map_texts

REPEAT_WORDS = 5


@dataclass(frozen=True)
class Thresholds:
    min_words: int = 10
    max_repeat_percent: int = 20
    min_probability: float = 0.5


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    thresholds: Thresholds = Thresholds(),
    features: Features = Features(),
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a classifier on documents that have a ``quality`` label and pass the heuristic rules.

    The model only affects texts that pass the rules, so it is fitted and calibrated on those alone.
    Null labels and ids are skipped. Duplicate ids count once, using the minimum label and text.
    With no examples, every text has probability 0.5; with a single class, the probability is close
    to that class's label.
    """
    passes_rules = ~_fails_rules(_text_metrics_column(), thresholds)
    return fit_classifier(documents, labels, passes_rules, features, training)


def assess_quality(
    documents: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return ``doc_id``, quality metrics and filter results for every row, regardless of its id.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words covered by repeated 5-grams. ``base_failed`` flags texts that fail
    the heuristic rules, including null and empty texts. ``kept`` flags texts that pass the rules
    and whose ``probability`` of good quality meets the threshold.
    """
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    texts = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
    return _with_quality_verdict(texts, model, thresholds).select(
        "doc_id",
        "measures.n_words",
        "measures.word_chars",
        regexp_count("text", lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        (size(lines) - size(array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
        "measures.n_repeat_words",
        "base_failed",
        "kept",
        "probability",
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return all columns of the rows that pass ``assess_quality``, without a shuffle."""
    nested_df = documents.select("text", struct("*").alias("document"))
    return (
        _with_quality_verdict(nested_df, model, thresholds)
        .filter("kept")
        .select("document.*")
    )


def _with_quality_verdict(
    df: DataFrame, model: QualityModel, thresholds: Thresholds
) -> DataFrame:
    probability = map_texts(
        lambda texts: pa.array(model.probabilities(texts)), "text", "double"
    )
    meets_threshold = col("probability") >= thresholds.min_probability
    return (
        df.withColumns({"measures": _text_metrics_column(), "probability": probability})
        .withColumn("base_failed", _fails_rules(col("measures"), thresholds))
        .withColumn("kept", ~col("base_failed") & meets_threshold)
    )


def _fails_rules(metrics: Column, thresholds: Thresholds) -> Column:
    n_words = metrics["n_words"]
    n_repeats = metrics["n_repeat_words"]
    is_repetitive = 100 * n_repeats > thresholds.max_repeat_percent * n_words
    return (n_words < thresholds.min_words) | is_repetitive


def _text_metrics_column() -> Column:
    return map_texts(
        _compute_text_metrics,
        "text",
        "n_words bigint, word_chars bigint, n_repeat_words bigint",
    )


def _compute_text_metrics(texts: Texts) -> pa.Array:
    words = texts.words()
    n_words = np.diff(words.bounds)
    char_offsets = lengths_to_offsets(words.data & 0xC0 != 0x80)[
        words.offsets[words.bounds]
    ]
    return pa.record_batch(
        {
            "n_words": n_words,
            "word_chars": np.diff(char_offsets) - n_words,
            "n_repeat_words": np.diff(
                lengths_to_offsets(_is_repeated(words))[words.bounds]
            ),
        }
    ).to_struct_array()


def _is_repeated(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text.

    N-grams are compared exactly, extending the prefix by one word per iteration. Prefixes that are
    unique within their text are pruned, so later iterations process few candidates.
    """
    vocabulary, word_ids = words.encoded()
    group_ids, starts = words.runs(REPEAT_WORDS)
    for offset in range(REPEAT_WORDS):
        group_ids, _ = pd.factorize(
            group_ids * len(vocabulary) + word_ids[starts + offset]
        )
        is_duplicate = np.bincount(group_ids)[group_ids] > 1
        group_ids = group_ids[is_duplicate]
        starts = starts[is_duplicate]
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[starts[:, None] + np.arange(REPEAT_WORDS)] = True
    return is_repeated
