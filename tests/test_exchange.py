import random
import re
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from spendlens import Output, open_tables
from spendlens.plans import exchange, quality
from spendlens.sources import csv_files
from spendlens.sources.csv_files import parse_lines
from spendlens.sources.csv_records import read_lines
from spendlens.sources.schemas import CONTRACTS, INVOICES, STORED_TABLES
from tests import one_by_one
from tests.awkward_data import BAD_FIELDS
from tests.plain_csv import parse_line, render_field
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    read_rows,
    collect_rows,
    settings,
)


def reference_parsed_lines(
    source: Path, table, *, fill_defaults: bool
) -> dict[int, dict | None]:
    return {
        line["line_id"]: parse_line(
            table, line["header_line"], line["line_text"], fill_defaults=fill_defaults
        )
        for line in read_rows(source, "export_lines")
        if line["table_name"] == table.name
    }


def to_expected_row(line_id: int, row: dict | None, table) -> tuple:
    return (line_id, row is not None, *[row and row[name] for name in table.columns])


def force_input_splits(spark, num_splits: int):
    """Force file scans to use roughly ``num_splits`` input splits, regardless of file size."""
    conf = {
        "spark.sql.files.minPartitionNum": num_splits,
        "spark.sql.files.openCostInBytes": 1,
    }
    return settings(spark, conf)


def test_contract_parsing_matches_reference_parser(spark, source):
    expected = reference_parsed_lines(source, CONTRACTS, fill_defaults=False)
    assert_same_rows(
        collect_rows(exchange.read_table_csv(spark, source)),
        [to_expected_row(line_id, row, CONTRACTS) for line_id, row in expected.items()],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_edge_case_fields_match_reference_parser_for_every_type(spark, ansi):
    columns = ["contract_id", "auto_renewal", "total_value", "end_date", "status"]
    cases = [(name, text) for name in columns for text in BAD_FIELDS]
    cases.append(("status", '"' + 'long "" field, ' * 50_000 + '"'))
    lines = [
        {"line_id": line_id, "header_line": header, "line_text": text}
        for line_id, (header, text) in enumerate(cases)
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = parse_lines(make_df(spark, "export_lines", *lines), CONTRACTS)
        actual = collect_rows(parsed, "line_id", "readable", *CONTRACTS.columns)
    expected = [
        to_expected_row(
            line_id, parse_line(CONTRACTS, *case, fill_defaults=False), CONTRACTS
        )
        for line_id, case in enumerate(cases)
    ]
    assert_same_rows(actual, expected)


def test_conform_rows_is_idempotent_and_quarantines_malformed_lines(
    spark, source, tmp_path
):
    parsed = reference_parsed_lines(source, INVOICES, fill_defaults=True)
    expected = [(line_id, *row.values()) for line_id, row in parsed.items() if row]
    for _ in range(2):
        assert_same_rows(
            collect_rows(exchange.conform_rows(spark, source, tmp_path)), expected
        )
    output = Output(spark, tmp_path)
    assert_same_rows(collect_rows(output.read("invoices")), expected)
    malformed_ids = [(line_id,) for line_id, row in parsed.items() if row is None]
    assert_same_rows(
        collect_rows(output.read("invoices_quarantine"), "line_id"), malformed_ids
    )


def test_conform_rows_appends_second_source(spark, awkward, small_sample, tmp_path):
    counts = [
        exchange.conform_rows(spark, s, tmp_path).count()
        for s in (awkward, small_sample)
    ]
    assert Output(spark, tmp_path).read("invoices").count() == sum(counts)


def test_incremental_load_appends_only_new_lines(spark, tmp_path):
    landing_dir = tmp_path / "export_lines"
    output_dir = tmp_path / "output"
    landing_dir.mkdir()
    base_line = {
        "table_name": "invoices",
        "file_name": "a.csv",
        "header_line": "invoice_id",
    }
    for file_index, ids in enumerate([(1, 2), (3,)]):
        lines = [base_line | {"line_id": n, "line_text": "7"} for n in ids]
        pq.write_table(
            make_arrow_table("export_lines", lines),
            landing_dir / f"{file_index}.parquet",
        )
        exchange.conform_rows(spark, tmp_path, output_dir)
    assert sorted(
        collect_rows(Output(spark, output_dir).read("invoices"), "line_id")
    ) == [(1,), (2,), (3,)]


def test_load_database_matches_row_by_row_reference(spark, source, tmp_path):
    lines = read_rows(source, "export_lines")
    verdicts, loaded_rows = one_by_one.load_lines(lines)

    assert_same_rows(
        collect_rows(exchange.load_database(spark, source, tmp_path)), verdicts
    )

    output = Output(spark, tmp_path)
    for name in STORED_TABLES:
        assert_same_rows(
            collect_rows(output.read(name)),
            [tuple(row.values()) for row in loaded_rows[name]],
        )
    rejected = {
        line_id: verdict for line_id, _, _, verdict in verdicts if verdict != "loaded"
    }
    assert_same_rows(
        collect_rows(output.read("quarantine")),
        [
            (*row.values(), rejected[row["line_id"]])
            for row in lines
            if row["line_id"] in rejected
        ],
    )
    assert quality.check_foreign_keys(spark, tmp_path).isEmpty()


def test_loading_from_files_cascades_rejections_to_children(spark, tmp_path):
    files = {
        "cost_centers": [
            "cost_center_id,department_name,annual_budget",
            "1,Ops,5",
            "2,NULL,5",
        ],
        "it_vendors": ["vendor_name,vendor_id", '"Two\nlines",1', "Again,1"],
        "software_licenses": ["license_id,vendor_id,cost_center_id", "1,1,1", "2,1,2"],
        "license_usage_log": ["log_id,license_id", "1,1", "2,2", "3"],
    }
    for name, lines in files.items():
        (tmp_path / f"{name}.csv").write_text("\r\n".join(lines))
    verdicts = exchange.load_database(
        spark, tmp_path, tmp_path / "output", from_files=True
    )
    assert collect_rows(verdicts.orderBy("line_id"), "table_name", "verdict") == [
        ("cost_centers", "loaded"),
        ("cost_centers", "domain"),
        ("it_vendors", "loaded"),
        ("it_vendors", "duplicate"),
        ("license_usage_log", "loaded"),
        ("license_usage_log", "orphan"),
        ("license_usage_log", "malformed"),
        ("software_licenses", "loaded"),
        ("software_licenses", "orphan"),
    ]
    vendors = open_tables(spark, tmp_path / "output").it_vendors
    assert collect_rows(vendors, "vendor_name", "preferred") == [("Two\nlines", 0)]


def test_exported_records_follow_csv_dialect(spark, source, tmp_path):
    expected = [
        (name, row[STORED_TABLES[name].key], ",".join(map(render_field, row.values())))
        for name in exchange.EXPORTED_TABLES
        for row in read_rows(source, name)
    ]
    assert_same_rows(
        collect_rows(exchange.export_table(spark, source, tmp_path)), expected
    )
    for name in exchange.EXPORTED_TABLES:
        [table_uri] = Output(spark, tmp_path).folders(name)
        contents = [
            file.read_bytes().decode()
            for file in Path(urlparse(table_uri).path).glob("*.csv")
        ]
        header = ",".join(STORED_TABLES[name].columns) + "\r\n"
        assert contents and all(
            text.startswith(header) and text.endswith("\r\n") for text in contents
        )


@pytest.mark.parametrize("shape", ["local", "one partition", "empty first partition"])
def test_every_file_has_one_header_regardless_of_partitioning(spark, tmp_path, shape):
    df = {
        "local": spark.sql("VALUES (7), (8), (9) AS numbers (id)"),
        "one partition": spark.range(7, 10).coalesce(1),
        "empty first partition": spark.range(0, 10, 1, 5).filter("id > 6"),
    }[shape]
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": 1}):
        csv_files.write_csv(df, str(tmp_path / "numbers"))
    files = [file.read_text().splitlines() for file in tmp_path.glob("numbers/*.csv")]
    assert all(lines[:1] == ["id"] for lines in files)
    assert sorted(line for lines in files for line in lines[1:]) == ["7", "8", "9"]


def test_export_overwrites_previous_export_and_round_trips_across_splits(
    spark, awkward, small_sample, tmp_path
):
    exchange.export_table(spark, small_sample, tmp_path)
    with force_input_splits(spark, 12):
        exchange.export_table(spark, awkward, tmp_path, tables=tuple(STORED_TABLES))
        imported = open_tables(spark, tmp_path)
        for name in STORED_TABLES:
            expected = [tuple(row.values()) for row in read_rows(awkward, name)]
            assert_same_rows(collect_rows(imported[name]), expected)


@pytest.mark.parametrize("splits", [1, 7, 25])
def test_multiline_records_stay_intact_across_input_splits(spark, tmp_path, splits):
    records = ['1,"a\r\n\r\nb"', "2,plain", '3,"x\n""y""\n"', '"4\n","\n"', "", "5,end"]
    (tmp_path / "a.csv").write_bytes("\r\n".join(["\ufeffid,text", *records]).encode())
    (tmp_path / "b.csv").write_bytes(b"other\nunix\n")
    with force_input_splits(spark, splits):
        lines = read_lines(spark, {"notes": [str(tmp_path)]}).orderBy("line_id")
        actual = collect_rows(lines, "header_line", "line_text")
    assert actual == [*[("id,text", record) for record in records], ("other", "unix")]


# The lines are intentionally malformed.
@pytest.mark.parametrize("line", ["one,Acme", '1,"never closed\r\n2,Next'])
def test_importing_malformed_line_raises_error_with_file_name(spark, tmp_path, line):
    (tmp_path / "it_vendors.csv").write_text(f"vendor_id,vendor_name\r\n{line}\r\n")
    with pytest.raises(PySparkException, match="Unreadable line in .*it_vendors.csv"):
        open_tables(spark, tmp_path).it_vendors.select("vendor_name").collect()


@pytest.mark.parametrize("size, splits", [(1_000, 1), (200_000, 13)])
def test_unterminated_quote_rejects_only_affected_line(spark, tmp_path, size, splits):
    lines = [f"{n},Plain" for n in range(size)]
    # The second line is intentionally truncated.
    lines[1], lines[-5], lines[-2] = (
        '1,"Cut sho',
        f'{size - 5},"Two\nlines"',
        f'{size - 2},"A, B"',
    )
    (tmp_path / "it_vendors.csv").write_text(
        "\n".join(["vendor_id,vendor_name", *lines])
    )
    with force_input_splits(spark, splits):
        verdicts = exchange.load_database(
            spark, tmp_path, tmp_path / "output", from_files=True
        )
    counts = dict(collect_rows(verdicts.groupBy("verdict").count()))
    assert counts == {"loaded": size - 1, "malformed": 1}
    quoted_vendors = open_tables(spark, tmp_path / "output").it_vendors.filter(
        "vendor_name != 'Plain'"
    )
    assert sorted(collect_rows(quoted_vendors, "vendor_name")) == [
        ("A, B",),
        ("Two\nlines",),
    ]


def test_random_quoting_matches_backtracking_reference_parser(spark, tmp_path):
    rng = random.Random(1)
    field_pattern = r'(?:"(?:[^"]|"")*"|[^",\n]*)'
    lines = [
        rng.choice(['"', '"', '","', ',"', '",', '""', "a", 'a"', ",", ""])
        for _ in range(600)
    ]
    expected, start = [], 0
    while start < len(lines):
        candidates = (
            "\n".join(lines[start:end]) for end in range(start + 1, len(lines) + 1)
        )
        expected.append(
            next(
                (
                    r
                    for r in candidates
                    if re.fullmatch(f"{field_pattern},{field_pattern}", r)
                ),
                lines[start],
            )
        )
        start += expected[-1].count("\n") + 1
    (tmp_path / "a.csv").write_text("".join(f"{line}\n" for line in ["x,y", *lines]))
    with force_input_splits(spark, 9):
        actual = collect_rows(
            read_lines(spark, {"a": [str(tmp_path)]}).orderBy("line_id"), "line_text"
        )
    assert [record for [record] in actual] == expected
