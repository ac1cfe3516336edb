"""Tests that batch jobs publish atomically, overwrite on rerun, and resume after a failure."""

import csv
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, year

from spendlens import Output, open_tables
from spendlens.operators.shifting import SHIFTED_COLUMNS
from spendlens.plans import (
    analysis,
    foundation,
    governance,
)
from spendlens.sources.output import Release
from spendlens.sources.scratch import materialize, new_scratch_path
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_rows,
    write_tables,
)


def inject_failure_after_write(monkeypatch, table_name: str) -> None:
    original_replace = Release.replace

    def replace_then_fail(self, name, df):
        result = original_replace(self, name, df)
        if name == table_name:
            raise InterruptedError("stopped by the test")
        return result

    monkeypatch.setattr(Release, "replace", replace_then_fail)


def add_five_years(day: date | None) -> date | None:
    if day is None or day.year > 9994:
        return None
    return date(
        day.year + 5, day.month, 28 if (day.month, day.day) == (2, 29) else day.day
    )


def reference_shifted_rows(source: Path, name: str) -> list[dict]:
    date_cols = SHIFTED_COLUMNS.get(name, [])
    return [
        row | {c: add_five_years(row[c]) for c in date_cols}
        for row in read_rows(source, name)
    ]


def test_shift_dates_is_idempotent_and_changes_only_dates(spark, awkward, tmp_path):
    for _ in range(2):
        analysis.shift_dates(spark, awkward, tmp_path)
    for name in SHIFTED_COLUMNS:
        expected = [
            tuple(row.values()) for row in reference_shifted_rows(awkward, name)
        ]
        assert_same_rows(collect_rows(Output(spark, tmp_path).read(name)), expected)
    with pytest.raises(ValueError, match="shifted twice"):
        analysis.shift_dates(spark, [tmp_path, awkward], tmp_path)


def test_shift_dates_detects_source_changes(spark, tmp_path):
    for day in (1, 2):
        log = [{"log_id": 1, "license_id": 1, "snapshot_date": date(2020, 1, day)}]
        source = write_tables(tmp_path / "source", license_usage_log=log)
        shifted = analysis.shift_dates(spark, source, tmp_path / "output")
        assert collect_rows(shifted, "shifted_date") == [(date(2025, 1, day),)]


def test_alert_rerun_overwrites_only_requested_date(spark, awkward, empty, tmp_path):
    governance.governance_module(spark, awkward, tmp_path)
    before = collect_rows(Output(spark, tmp_path).read("contract_alerts"))
    alert_date = before[0][0]
    governance.governance_module(
        spark, empty, tmp_path, first_day=alert_date, last_day=alert_date
    )
    after = collect_rows(Output(spark, tmp_path).read("contract_alerts"))
    assert_same_rows(after, [row for row in before if row[0] != alert_date])


def test_taxonomy_load_never_overwrites_existing_keys(spark, tmp_path):
    initial_entries = [{"entry_id": 5, "invoice_category": "SaaS", "it_tower": "Kept"}]
    new_entries = [
        {"entry_id": 1, "invoice_category": "SAAS", "it_tower": "Ignored"},
        {"entry_id": 2, "invoice_category": "SaaS ", "it_tower": "Added"},
        {"entry_id": 3, "invoice_category": None, "it_tower": "Skipped"},
    ]
    for run_index, entries in enumerate([initial_entries, new_entries, new_entries]):
        source = write_tables(tmp_path / str(run_index), taxonomy_entries=entries)
        foundation.taxonomy_load_and_classify(spark, source, tmp_path / "output")
    taxonomy = Output(spark, tmp_path / "output").read("taxonomy")
    assert_same_rows(
        collect_rows(taxonomy, "invoice_category", "it_tower"),
        [("SaaS", "Kept"), ("SaaS ", "Added")],
    )


def test_partitioned_table_is_read_in_declared_column_order(spark, awkward, tmp_path):
    invoices = open_tables(spark, awkward).invoices.withColumn(
        "year", year("invoice_date")
    )
    invoices.write.partitionBy("year", "is_capex").parquet(str(tmp_path / "invoices"))
    partitioned = open_tables(spark, tmp_path, verify=["invoices"]).invoices
    assert_same_rows(collect_rows(partitioned), collect_rows(invoices.drop("year")))


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No table invoices"):
        open_tables(spark, tmp_path)["invoices"]


def test_release_cleans_up_only_its_own_scratch_tables(spark, tmp_path):
    external_df = materialize(spark.range(3))
    with Output(spark, tmp_path).release() as release:
        release_df = materialize(spark.range(3))
        release.replace("numbers", release_df.join(external_df, "id"))
    assert not any(
        Path(urlparse(file).path).exists() for file in release_df.inputFiles()
    )
    assert external_df.count() == Output(spark, tmp_path).read("numbers").count() == 3


def test_concurrent_writer_that_commits_last_fails(spark, tmp_path):
    with pytest.raises(FileExistsError), Output(
        spark, tmp_path
    ).release() as slow_release:
        slow_release.replace("winner", spark.range(1).select(lit("slow").alias("name")))
        with Output(spark, tmp_path).release() as fast_release:
            fast_release.replace(
                "winner", spark.range(1).select(lit("fast").alias("name"))
            )
    assert collect_rows(Output(spark, tmp_path).read("winner")) == [("fast",)]


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "scratch"
        )
