import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from spendlens.llm import jobs
from spendlens.llm.quality import assess_quality, drop_low_quality, train_quality_model
from spendlens.llm.quality_model import Features, TrainingConfig, calibrate
from spendlens.llm.texts import Texts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, get_executed_plan, read_rows, collect_rows

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = list(zip(*(words[offset:] for offset in range(5))))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_quality_rules_match_reference_on_boundary_cases(spark):
    phrase = "one two three four five"
    texts = [generate_text(n, n) for n in (9, 10)] + [
        "a a a a a",
        "a a a a a a",
        "x\n\nx\n \n \nx\r\n<#|x",
    ]
    texts += [f"{phrase} {generate_text(n, n)} {phrase}" for n in (39, 40)] + [
        f"{phrase} {phrase.upper()}"
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    docs_df = make_documents_df(spark, rows)
    model = train_quality_model(docs_df, make_labels_df(spark, []))
    expected = [(doc_id, text, reference_metrics(text)) for doc_id, text in rows]
    actual = collect_rows(
        assess_quality(docs_df, model), "doc_id", *METRIC_COLUMNS, "kept", "probability"
    )
    assert_same_rows(
        actual,
        [(doc_id, *metrics, not metrics[-1], 0.5) for doc_id, _, metrics in expected],
    )

    filtered_df = drop_low_quality(docs_df, model)
    assert get_executed_plan(filtered_df).count("over_batch(") == 2
    assert filtered_df.columns == docs_df.columns
    passing_rows = [
        (doc_id, text, "extra") for doc_id, text, metrics in expected if not metrics[-1]
    ]
    assert_same_rows(collect_rows(filtered_df, "doc_id", "text", "kept"), passing_rows)
    assert assess_quality(make_documents_df(spark, []), model).count() == 0


def test_model_is_accurate_and_calibrated_on_held_out_documents(spark, sample):
    docs_df, labels_df = (
        jobs.read_table(spark, str(sample), name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    model = train_quality_model(
        docs_df,
        labels_df.filter(~is_held_out),
        training=TrainingConfig(task_examples=150),
    )
    predictions_df = assess_quality(docs_df, model).join(
        labels_df.filter(is_held_out), "doc_id"
    )
    columns = ["kept", "base_failed", "probability", "quality"]
    predicted, failed_rules, probability, quality = np.array(
        collect_rows(predictions_df, *columns)
    ).T
    assert (predicted == quality).mean() > 0.96
    passed_rules = failed_rules == 0
    assert ((probability - quality)[passed_rules] ** 2).mean() < quality[
        passed_rules
    ].var() / 4
    unseen_language_text = (
        "Это обычный текст на языке, которого нет среди примеров, и он остаётся."
    )
    assert model.probabilities(Texts.of(pa.array([unseen_language_text]))) > 0.5


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["é😀 ab ab", None, "x", generate_text(1, 20)]
    batch_vectors = Features().vectors(pa.array(texts))
    for text, (buckets, values) in zip(texts, batch_vectors):
        _, expected_buckets, expected_values = Features().of(
            Texts.of(pa.array([text], pa.string()))
        )
        assert (buckets.tolist(), values.tolist()) == (
            expected_buckets.tolist(),
            expected_values.tolist(),
        )
        assert values @ values == pytest.approx(1 if text else 0)


def test_calibration_recovers_sigmoid_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = rng.random(len(margins)) < 1 / (1 + np.exp(1 - 3 * margins))
    assert calibrate(margins, labels.astype(float)) == pytest.approx((3, -1), abs=0.1)


def test_training_skips_invalid_labels_and_respects_max_examples(spark):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS[:6], *((n, generate_text(n, 20)) for n in range(20))]
    )
    labels = [(n, 1) for n in [*range(20), 3, 555]] + [(None, 0), (4, None), (5, 7)]
    model = train_quality_model(
        docs_df, make_labels_df(spark, labels), training=TrainingConfig(max_examples=8)
    )
    assert model.probabilities(Texts.of(pa.array(["any"]))) == pytest.approx(
        (8 + 1) / (8 + 2)
    )
    model = train_quality_model(
        docs_df, make_labels_df(spark, [*labels, (900, 0), (901, 0), (903, 0)])
    )
    assert model.probabilities(Texts.of(pa.array(["any"]))) == pytest.approx(
        (20 + 1) / (20 + 2)
    )


def test_quality_report_matches_reference(spark, small_sample):
    expected = [
        (row["doc_id"], *reference_metrics(row["text"]))
        for row in read_rows(small_sample, "documents")
    ]
    report_df = jobs.quality_report(spark, str(small_sample))
    assert_same_rows(collect_rows(report_df, "doc_id", *METRIC_COLUMNS), expected)
