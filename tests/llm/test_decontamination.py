import random
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from spendlens.llm import bloom, jobs
from spendlens.llm.decontamination import (
    MatchingConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    generate_text,
)
from tests.support import NO_BROADCAST_CONF, assert_same_rows, collect_rows, settings

RESULT_COLUMNS = ["doc_id", "n_words", "n_hit", "items", "contaminated"]


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_decontamination(
    rows: list[tuple], items: list[tuple], matching: MatchingConfig
) -> list[tuple]:
    def matches_window(span: list[str], window: list[str]) -> bool:
        shingle_size = min(matching.shingle_words, len(window))
        offsets = range(len(window) - shingle_size + 1)
        match_count = sum(
            span[i : i + shingle_size] == window[i : i + shingle_size] for i in offsets
        )
        return 100 * match_count >= matching.containment_percent * len(offsets)

    windows = [
        (item_id, words[i : i + matching.window_words])
        for item_id, words in (
            (item_id, split_normalized_words(text)) for item_id, text in items
        )
        for i in range(max(len(words) - matching.window_words + 1, bool(words)))
    ]
    results = []
    for doc_id, words in (
        (doc_id, split_normalized_words(text)) for doc_id, text in rows
    ):
        matched_positions, matched_item_ids = set(), set()
        for item_id, window in windows:
            for start in range(len(words) - len(window) + 1):
                if matches_window(words[start : start + len(window)], window):
                    matched_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_item_ids - {None}),
                is_contaminated,
            )
        )
    return results


@pytest.mark.parametrize(
    "matching",
    [MatchingConfig(6, 2), MatchingConfig(7, 1, 80), MatchingConfig(9, 3, 50)],
)
def test_join_matches_brute_force_with_frequent_shingles(spark, matching):
    rng = random.Random(1)

    def generate_repetitive_text(word_limit: int) -> str:
        return " ".join(
            rng.choices(
                ["a", "B,", "c", "é"], [4, 3, 2, 1], k=rng.randrange(word_limit)
            )
        )

    rows = [(n, generate_repetitive_text(60)) for n in range(60)]
    items = [(n, f"é c é {generate_repetitive_text(12)}") for n in range(12)]
    with settings(spark, NO_BROADCAST_CONF):
        result = find_contamination(
            make_documents_df(spark, rows), make_benchmark_df(spark, items), matching
        )
        assert_same_rows(
            collect_rows(result, *RESULT_COLUMNS),
            reference_decontamination(rows, items, matching),
        )


def test_contamination_boundary_cases(spark):
    words = [f"w{n}" for n in range(20)]
    window = " ".join(words[3:16])
    padding = " pad" * 247
    items = [
        (10, " ".join(words)),
        (9, window),
        (9, window),
        (2, "Short item"),
        (None, "unnamed"),
    ]
    items += [(3, None), (4, " ?! "), (5, "one")]
    rows = [
        (1, window + padding),
        (2, f"pad {window}{padding}"),
        (3, " ".join(words[:12])),
    ]
    rows += [
        (4, "_".join(words).upper()),
        (5, "short, ITEM unnamed"),
        (None, window),
        (None, window),
    ]
    expected = [
        (1, 260, 13, [9, 10], True),
        (2, 261, 13, [9, 10], False),
        (3, 12, 0, [], False),
        (4, 20, 20, [9, 10], True),
        (5, 3, 3, [2], True),
        *[(None, 13, 13, [9, 10], True)] * 2,
        (6, 200_013, 13, [9, 10], False),
        (903, 1, 1, [5], True),
        *(
            (doc_id, len(split_normalized_words(text)), 0, [], False)
            for doc_id, text in EDGE_CASE_ROWS
            if doc_id != 903
        ),
    ]
    rows += [(6, f"{generate_text(6, 200_000)} {window}"), *EDGE_CASE_ROWS]
    result = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert_same_rows(collect_rows(result, *RESULT_COLUMNS), expected)


def test_only_contaminated_rows_are_dropped(spark):
    item = generate_text("item", 20)
    clean_rows = [(1, "clean"), (1, "clean"), (None, "clean"), (2, None)]
    documents = make_documents_df(spark, [*clean_rows, (1, item), (None, item)])
    result = drop_contaminated(documents, make_benchmark_df(spark, [(1, item)]))
    assert result.columns == documents.columns
    assert_same_rows(collect_rows(result, "doc_id", "text"), clean_rows)


def test_empty_tables(spark):
    rows = [(1, "some words")]
    result = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, [])
    )
    assert collect_rows(result, *RESULT_COLUMNS) == [(1, 2, 0, [], False)]
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).count()
        == 0
    )


@pytest.mark.parametrize("max_words, false_share", [(1 << 22, 0.002), (16, 1)])
def test_bloom_filter_has_no_false_negatives(
    spark, monkeypatch, max_words, false_share
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    members, non_members = np.random.default_rng(0).integers(
        2**64, size=(2, 5000), dtype=np.uint64
    )
    bloom_filter = bloom.BloomFilter.of(
        spark.createDataFrame(pa.table({"h": members.view(np.int64)}))
    )
    assert len(bloom_filter.words.value) <= max_words
    assert (
        bloom_filter.may_contain(members).all()
        and bloom_filter.may_contain(non_members).mean() <= false_share
    )


def test_contamination_report_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{sample}/{name}.parquet'")
        expected = connection.sql(jobs.CONTAMINATION_REPORT_SQL).fetchall()
    assert any(row[-1] for row in expected)
    assert_same_rows(
        collect_rows(jobs.contamination_report(spark, str(sample))), expected
    )
