import pyarrow.parquet as pq
import pytest

from spendlens.llm import __main__ as command_line
from spendlens.llm import jobs
from tests.llm.corpus import inject_task_failures
from tests.support import assert_same_rows, read_rows, collect_rows


def test_cli_writes_report(spark, small_sample, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "start_session", lambda _: spark)
    command_line.main(["page_texts", str(small_sample), str(tmp_path / "texts")])
    assert len(pq.read_table(tmp_path / "texts")) == len(
        read_rows(small_sample, "pages")
    )


@pytest.mark.parametrize("report", [jobs.contamination_report, jobs.shard_plan])
def test_task_retries_do_not_change_results(spark, small_sample, monkeypatch, report):
    read_table = jobs.read_table
    expected = collect_rows(report(spark, str(small_sample)))
    monkeypatch.setattr(
        jobs, "read_table", lambda *args: inject_task_failures(read_table(*args))
    )
    assert_same_rows(collect_rows(report(spark, str(small_sample))), expected)
