from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean

import pytest
from pyspark.sql.functions import col, when

from spendlens import open_tables
from spendlens.operators.category_model import CategoryModel
from spendlens.plans import predictions
from tests.support import (
    assert_same_rows,
    collect_column_by_key,
    make_df,
    read_rows,
    collect_rows,
    write_tables,
)

CUTOFF = date(2026, 1, 1)


def is_earlier(invoice: dict) -> bool:
    return invoice["invoice_date"] is not None and invoice["invoice_date"] < CUTOFF


def label_of(invoice: dict) -> str | None:
    return (invoice["category"] or "").strip(" ").lower() or None


def lateness_of(invoice: dict) -> bool | None:
    paid_date = invoice["paid_date"]
    due_date = invoice["due_date"]
    if (invoice["status"] or "").lower() != "paid" or None in (paid_date, due_date):
        return None
    return paid_date > due_date


def group_outcomes_by_vendor(
    invoices: list[dict], get_outcome
) -> dict[int | None, list]:
    """Group non-null outcomes of pre-cutoff invoices by vendor; the None key holds all of them."""
    outcomes = defaultdict(list)
    for invoice in filter(is_earlier, invoices):
        if get_outcome(invoice) is not None:
            outcomes[invoice["vendor_id"]].append(get_outcome(invoice))
            outcomes[None].append(get_outcome(invoice))
    return outcomes


def test_distinct_counts_are_within_five_percent(spark, source):
    groups = defaultdict(list)
    for row in read_rows(source, "invoices"):
        groups[
            row["invoice_date"] and row["invoice_date"].year, row["category"]
        ].append(row)
    actual = collect_rows(predictions.approx_vendor_base(spark, source))
    assert len(actual) == len(groups)
    for year, category, invoice_count, *estimates in actual:
        assert invoice_count == len(groups[year, category])
        for estimate, column in zip(
            estimates, ["vendor_id", "contract_id", "cost_center_id"]
        ):
            exact_count = len({row[column] for row in groups[year, category]} - {None})
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_quantiles_are_observed_delays_within_rank_tolerance(spark, source):
    delays = defaultdict(list)
    for row in read_rows(source, "invoices"):
        if row["paid_date"] and row["due_date"]:
            delays[row["vendor_id"]].append((row["paid_date"] - row["due_date"]).days)
    actual = collect_rows(predictions.approx_payment_quantiles(spark, source))
    assert len(actual) == len(delays)
    for vendor, n, *quantiles in actual:
        vendor_delays = sorted(delays[vendor])
        assert n == len(vendor_delays) and quantiles == sorted(quantiles)
        for delay, q in zip(quantiles, [0.5, 0.9, 0.99]):
            assert delay in vendor_delays
            assert bisect_left(vendor_delays, delay) <= (q + 0.005) * n + 1
            assert bisect_right(vendor_delays, delay) >= (q - 0.005) * n - 1


def test_every_non_training_invoice_gets_a_known_category(spark, source):
    invoices = read_rows(source, "invoices")
    predictions_df = predictions.invoice_category_model(spark, source)
    actual = collect_rows(predictions_df)
    assert_same_rows(
        [row[:2] for row in actual],
        [
            (i["invoice_id"], label_of(i))
            for i in invoices
            if not (is_earlier(i) and label_of(i))
        ],
    )
    assert {row[2] for row in actual} <= set(
        group_outcomes_by_vendor(invoices, label_of)[None]
    )


def test_category_model_beats_vendor_majority_baseline_on_holdout(spark, sample):
    invoices = read_rows(sample, "invoices")
    majority_labels = {
        vendor: Counter(sorted(labels)).most_common(1)[0][0]
        for vendor, labels in group_outcomes_by_vendor(invoices, label_of).items()
    }
    predictions_df = predictions.invoice_category_model(spark, sample)
    predicted = collect_column_by_key(
        predictions_df, "invoice_id", "predicted_category"
    )
    held_out = [i for i in invoices if i["invoice_id"] in predicted and label_of(i)]
    accuracy = fmean(predicted[i["invoice_id"]] == label_of(i) for i in held_out)
    baseline_labels = [
        majority_labels.get(i["vendor_id"], majority_labels[None]) for i in held_out
    ]
    baseline_accuracy = fmean(
        label == label_of(i) for label, i in zip(baseline_labels, held_out)
    )
    assert len(held_out) > 1000 and accuracy > baseline_accuracy + 0.05


def test_description_outweighs_vendor_and_unseen_vendor_falls_back_to_vendor_category(
    spark,
):
    def make_invoices(*specs):
        columns = ["vendor_id", "description", "category"]
        rows = [dict(zip(columns, spec), invoice_id=n) for n, spec in enumerate(specs)]
        return make_df(spark, "invoices", *rows)

    train_rows = [(1, "monthly fibre", "Telecom")] * 40 + [
        (2, "monthly laptop", "Hardware")
    ] * 60
    train_rows += [(1, "monthly laptop", "Hardware")] * 10
    vendors_df = make_df(
        spark, "it_vendors", *[{"vendor_id": n, "category": "Carrier"} for n in (1, 3)]
    )
    model = CategoryModel.fit(make_invoices(*train_rows), vendors_df)
    cases = [
        (1, None),
        (1, "filler " * 5000 + "LAPTOP"),
        (3, "unheard of"),
        (9, "fibre"),
        (9, ""),
    ]
    predicted = collect_column_by_key(
        model.predict(make_invoices(*cases)), "invoice_id", "predicted_category"
    )
    assert predicted == dict(
        enumerate(["telecom", "hardware", "telecom", "telecom", "hardware"])
    )


def test_every_invoice_on_or_after_cutoff_gets_a_probability(spark, source):
    held_out = [
        i
        for i in read_rows(source, "invoices")
        if i["invoice_date"] and not is_earlier(i)
    ]
    actual = collect_rows(predictions.late_payment_model(spark, source))
    assert_same_rows(
        [row[:2] for row in actual],
        [(i["invoice_id"], lateness_of(i)) for i in held_out],
    )
    assert all(0 <= probability <= 1 for _, _, probability in actual)


def test_late_payment_model_beats_vendor_late_rate_baseline_on_holdout(spark, sample):
    invoices = read_rows(sample, "invoices")
    late_rates = {
        vendor: fmean(labels)
        for vendor, labels in group_outcomes_by_vendor(invoices, lateness_of).items()
    }
    predictions_df = predictions.late_payment_model(spark, sample)
    late_probs = collect_column_by_key(predictions_df, "invoice_id", "late_probability")
    held_out = [
        i
        for i in invoices
        if i["invoice_id"] in late_probs and lateness_of(i) is not None
    ]
    brier_score = fmean(
        (late_probs[i["invoice_id"]] - lateness_of(i)) ** 2 for i in held_out
    )
    baseline_probs = [
        late_rates.get(i["vendor_id"], late_rates[None]) for i in held_out
    ]
    baseline_brier_score = fmean(
        (prob - lateness_of(i)) ** 2 for prob, i in zip(baseline_probs, held_out)
    )
    assert len(held_out) > 1000 and brier_score < baseline_brier_score


def test_models_return_defaults_without_training_rows(spark, tmp_path):
    invoice = {
        "invoice_id": 1,
        "vendor_id": 1,
        "invoice_date": "2026-01-01",
        "category": " SaaS",
    }
    source = write_tables(tmp_path, invoices=[invoice])
    assert collect_rows(predictions.late_payment_model(spark, source)) == [
        (1, None, 0.5)
    ]
    assert collect_rows(predictions.invoice_category_model(spark, source)) == [
        (1, "saas", None)
    ]


@pytest.mark.parametrize(
    "plan, prediction, answers",
    [
        (predictions.invoice_category_model, "predicted_category", ["category"]),
        (predictions.late_payment_model, "late_probability", ["status", "paid_date"]),
    ],
)
def test_no_label_leakage_from_scored_invoices(
    spark, small_sample, plan, prediction, answers
):
    tables = open_tables(spark, small_sample)
    masked_columns = {
        name: when(col("invoice_date") < CUTOFF, col(name)) for name in answers
    }
    masked_tables = tables.replacing(
        invoices=tables.invoices.withColumns(masked_columns)
    )
    assert_same_rows(
        collect_rows(plan(spark, masked_tables), "invoice_id", prediction),
        collect_rows(plan(spark, tables), "invoice_id", prediction),
    )
