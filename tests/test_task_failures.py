"""Test that retrying a task after a mid-execution failure does not change the results."""

import pytest
from pyspark import TaskContext

from spendlens import Tables, open_tables
from spendlens.plans import exchange, governance
from tests.support import assert_same_rows, collect_rows


def inject_task_failures(tables: Tables) -> Tables:
    """Wrap the tables so each task reading one fails its first attempt after emitting its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost by the test")

    return Tables(
        lambda name: tables[name].mapInArrow(fail_first_attempt, tables[name].schema)
    )


@pytest.mark.parametrize(
    "plan",
    [
        governance.cost_center_history,
        exchange.conform_rows,
    ],
)
def test_task_retries_do_not_drop_or_duplicate_rows(spark, awkward, plan):
    tables = open_tables(spark, awkward)
    assert_same_rows(
        collect_rows(plan(spark, inject_task_failures(tables))),
        collect_rows(plan(spark, tables)),
    )
