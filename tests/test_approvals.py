from spendlens.plans import governance
from tests.support import assert_same_rows, collect_rows, write_tables


def test_routed_submissions_match_accepted_submissions(spark, source):
    routed_rows = collect_rows(
        governance.invoice_approval_routing(spark, source),
        "submission_id",
        "approver_id",
        "approver_name",
    )
    accepted = governance.validate_invoices(spark, source).filter("accepted")
    assert_same_rows(
        [row[:1] for row in routed_rows], set(collect_rows(accepted, "submission_id"))
    )
    assert all(row[1:] != (None, None) for row in routed_rows)


def test_routes_by_pln_amount_and_escalates_without_eligible_approver(spark, tmp_path):
    # The employees are synthetic test data.
    employees = [
        (1, 1, "Controller", "Newer", "2020-01-01", 1),
        (2, 1, "controller", "Senior", "2010-01-01", 1),
        (3, 1, "Controller", "Gone", "2000-01-01", 0),
        (4, 1, "Controller", "Undated", None, 1),
        (5, 1, "Head of Unit", "Head One", None, 1),
        (6, 2, "Head of Unit", "Head Two", None, 1),
        (7, 3, "Buyer", "Owner One", None, 1),
    ]
    columns = [
        "employee_id",
        "cost_center_id",
        "job_title",
        "last_name",
        "hire_date",
        "is_active",
    ]
    limits = [("Controller", 99), ("CONTROLLER", 10_000), ("Head of Unit", 50_000)]
    limits += [("Buyer", 100), ("Buyer", None)]
    cases = {
        (1, "10000", "PLN"): ("Senior", False),
        (1, "10000.01", "PLN"): ("Head One", False),
        (1, "2500.01", "EUR"): ("Head One", False),
        (1, "1", "USD"): ("Owner One", True),
        (1, "-50000.01", "PLN"): ("Owner One", True),
        (1, None, "PLN"): ("Owner One", True),
        (2, "5", "PLN"): ("Head Two", False),
        (3, "5", "PLN"): ("Central Finance", True),
    }
    inbox = [
        {"submission_id": n, "invoice_date": "2026-01-05"}
        | dict(zip(["cost_center_id", "amount_gross", "currency"], case))
        for n, case in enumerate(cases)
    ]
    source = write_tables(
        tmp_path,
        invoice_inbox=inbox * 2,
        cost_centers=[{"cost_center_id": n, "is_active": 1} for n in (1, 2, 3)],
        employees=[dict(zip(columns, employee)) for employee in employees],
        budget_owners=[
            {"cost_center_id": 1, "employee_id": 7},
            {"cost_center_id": 3, "employee_id": 3},
        ],
        approval_limits=[
            {"limit_id": n, "job_title": title, "limit_pln": limit}
            for n, (title, limit) in enumerate(limits)
        ],
        exchange_rates=[
            {
                "rate_id": 1,
                "currency": "EUR",
                "rate_date": "2026-01-02",
                "rate_to_pln": 4,
            }
        ],
    )
    routed = governance.invoice_approval_routing(spark, source).orderBy("submission_id")
    assert collect_rows(routed, "approver_name", "escalated") == list(cases.values())
