import pytest

from spendlens import Output
from spendlens.operators import merging
from spendlens.plans import governance, quality
from spendlens.sources.schemas import INBOX, INVOICES, STORED_TABLES
from tests import one_by_one
from tests.support import (
    assert_same_rows,
    collect_column_by_key,
    make_df,
    read_rows,
    collect_rows,
)

CENTER = {
    "cost_center_id": 1,
    "department_name": "Ops",
    "annual_budget": 1,
    "is_active": 1,
}
VENDOR = {"vendor_id": 1, "vendor_name": "V"}


def make_submission(submission_id: int, invoice_id: int | None, **overrides) -> dict:
    metadata = {
        "submission_id": submission_id,
        "batch_id": submission_id,
        "submitted_at": "2026-01-01",
    }
    return (
        metadata
        | {"invoice_id": invoice_id, "vendor_id": 1, "cost_center_id": 1}
        | overrides
    )


def to_invoice_tuples(rows) -> list[tuple]:
    return [tuple(row[name] for name in INVOICES.columns) for row in rows]


def test_domain_check_matches_reference_violations(spark, source):
    expected = {
        (table.name, row[table.key], *violation)
        for table in [*STORED_TABLES.values(), INBOX]
        for row in read_rows(source, table.name)
        for violation in one_by_one.find_rule_violations(row, table)
    }
    assert_same_rows(collect_rows(quality.check_domains(spark, source)), expected)


def test_invoice_batches_commit_atomically(spark, awkward, tmp_path):
    verdicts = governance.governed_invoice_batches(spark, awkward, tmp_path)
    commit_status = collect_column_by_key(verdicts, "batch_id", "committed")
    submissions = one_by_one.deduplicate_and_sort_submissions(
        read_rows(awkward, "invoice_inbox")
    )
    output = Output(spark, tmp_path)
    assert_same_rows(
        collect_rows(output.read("accepted_invoices")),
        [tuple(row.values()) for row in submissions if commit_status[row["batch_id"]]],
    )
    errors = collect_column_by_key(
        output.read("failed_batches"), "batch_id", "error_message"
    )
    assert set(errors) == {
        batch_id for batch_id, committed in commit_status.items() if not committed
    }
    assert all(errors.values())


@pytest.mark.parametrize("ids", [[2, 1], [2, 2], [None]])
def test_strict_insert_rejects_existing_duplicate_and_null_keys(spark, ids):
    existing = make_df(spark, "invoices", {"invoice_id": 1})
    incoming = make_df(spark, "invoices", *[{"invoice_id": key} for key in ids])
    with pytest.raises(merging.KeyConflictError):
        merging.insert_strict(existing, incoming, key="invoice_id")


def test_strict_insert_adds_new_keys(spark):
    existing, incoming = (
        make_df(spark, "invoices", {"invoice_id": key}) for key in (1, 2)
    )
    merged = merging.insert_strict(existing, incoming, key="invoice_id")
    assert sorted(collect_rows(merged, "invoice_id")) == [(1,), (2,)]
