"""Route invoices that pass validation to an authorized approver."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    get,
    lit,
    lower,
    max_by,
    min_by,
    sort_array,
    struct,
)

from spendlens.functions.flags import is_active
from spendlens.functions.text import empty_to_null
from spendlens.operators.currency import convert_to_pln
from spendlens.operators.gate import distinct_submissions, is_open
from spendlens.scaling.joins import skew_join
from spendlens.sources.tables import Tables

BUDGET_OWNER = "Budget Owner"
FALLBACK_APPROVER = "Central Finance"


def route_approvals(tables: Tables) -> DataFrame:
    """Return one row per valid submission with its assigned approver.

    An invoice or credit note is assigned to the active employee in its cost center whose job title
    has the lowest approval limit covering the absolute PLN amount. Ties are broken by earliest hire
    date. If no limit is sufficient, or the amount or exchange rate is unknown, it is ``escalated``
    to the cost center's budget owner, or to central finance if the owner is missing or inactive.
    """
    invoice_columns = [
        "submission_id",
        "invoice_id",
        "cost_center_id",
        "currency",
        "amount_gross",
    ]
    center_approvers = (
        tables.cost_centers.filter(is_open())
        .select("cost_center_id")
        .join(
            _get_approvers_by_center(tables.employees, tables.approval_limits),
            "cost_center_id",
            "left",
        )
        .join(
            _get_budget_owners(tables.employees, tables.budget_owners),
            "cost_center_id",
            "left",
        )
    )
    eligible_signers = F.filter(
        "signers", lambda signer: signer["limit_pln"] >= F.abs("amount_pln")
    )
    signer = get(eligible_signers, 0)
    null_value = lit(None)
    fallback_approver = _approver_struct(
        lit(FALLBACK_APPROVER), null_value, lit(FALLBACK_APPROVER), null_value
    )
    converted = convert_to_pln(tables.invoice_inbox, tables.exchange_rates).select(
        *invoice_columns, "amount_pln"
    )
    return (
        skew_join(distinct_submissions(converted), center_approvers, "cost_center_id")
        .withColumn(
            "approver", coalesce(signer["approver"], "owner", fallback_approver)
        )
        .select(
            *invoice_columns,
            "amount_pln",
            "approver.*",
            signer["limit_pln"].alias("limit_pln"),
            signer.isNull().alias("escalated"),
        )
    )


def _get_approvers_by_center(employees: DataFrame, limits: DataFrame) -> DataFrame:
    """Return a ``signers`` array per cost center, with one approver per limit in ascending order.

    Job titles match case-insensitively. The latest limit for a title applies, and a null limit
    revokes its approval authority.
    """
    title = lower("job_title").alias("title")
    current_limits = limits.groupBy(title).agg(
        max_by("limit_pln", "limit_id").alias("limit_pln")
    )
    seniority = struct(coalesce("hire_date", lit(date.max)), "employee_id")
    return (
        skew_join(
            employees.filter(is_active()).select("*", title),
            current_limits.dropna(),
            "title",
        )
        .groupBy("cost_center_id", "limit_pln")
        .agg(
            min_by(_employee_approver_struct(col("job_title")), seniority).alias(
                "approver"
            )
        )
        .groupBy("cost_center_id")
        .agg(sort_array(collect_list(struct("limit_pln", "approver"))).alias("signers"))
    )


def _get_budget_owners(employees: DataFrame, owners: DataFrame) -> DataFrame:
    active_employees = employees.filter(is_active()).drop("cost_center_id")
    owner = _employee_approver_struct(lit(BUDGET_OWNER)).alias("owner")
    return owners.join(active_employees, "employee_id").select("cost_center_id", owner)


def _employee_approver_struct(role: Column) -> Column:
    name = empty_to_null(concat_ws(" ", "first_name", "last_name"))
    return _approver_struct(role, col("employee_id"), name, col("email"))


def _approver_struct(
    role: Column, employee_id: Column, name: Column, email: Column
) -> Column:
    return struct(
        role.alias("approver_role"),
        employee_id.cast("bigint").alias("approver_id"),
        name.alias("approver_name"),
        email.cast("string").alias("approver_email"),
    )
