"""Tests for secret detection and redaction. All credentials are fake."""

import random
import re
from collections import Counter
from hashlib import sha256
from math import log2

import pytest
from pyspark.sql.functions import col

from spendlens.llm import jobs
from spendlens.llm.secret_scan import (
    CLASSES,
    find_secrets,
    peak_entropy,
    redact_secrets,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_same_rows, get_executed_plan, read_rows, collect_rows

SAMPLE_API_KEY = "q7Zk2LpX9vRt4NcW8sYb3HdM"
SAMPLE_HEX_SECRET = "9f86d081884c7d659a2feaa0"
SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def reference_spans(text: str | None) -> list[tuple]:
    patterns = [
        ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, regex, group, min_length in patterns
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(secrets_df) -> list[tuple]:
    return [
        (doc_id, [tuple(span.values()) for span in spans])
        for doc_id, spans in collect_rows(secrets_df)
    ]


def test_pattern_spans_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        *"=: \"'\n😀é",
        "token",
        "API_Key",
        "ſecret",
        "Passwd=",
        "abc",
        SAMPLE_HEX_SECRET,
        SAMPLE_HEX_SECRET[:12],
        "AKIA",
        "Z" * 8,
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(60)))) for n in range(400)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (500, "token=token: abcdefg"),
        (501, f"😀{SAMPLE_HEX_SECRET} " * 3000),
    ]
    actual = collect_spans(find_secrets(make_documents_df(spark, rows), classes=[]))
    assert_same_rows(actual, [(doc_id, reference_spans(text)) for doc_id, text in rows])


@pytest.mark.parametrize("characters", CLASSES)
def test_sliding_window_entropy_matches_reference(spark, characters):
    rng, width = random.Random(2), characters.window

    def entropy(window: str) -> float:
        return -sum(n / width * log2(n / width) for n in Counter(window).values())

    alphabets = [characters.alphabet[-rng.randint(1, 64) :] for _ in range(60)] + ["a"]
    candidates = [
        "".join(rng.choices(alphabet, k=rng.randint(width, 90)))
        for alphabet in alphabets
    ]
    expected = []
    for doc_id, candidate in enumerate(candidates):
        entropies = [
            entropy(candidate[i : i + width]) for i in range(len(candidate) - width + 1)
        ]
        expected.append(
            (
                doc_id,
                max(entropies),
                next((e for e in entropies if e >= 2.9), max(entropies)),
            )
        )
    text_col = col("text")
    entropy_df = make_documents_df(spark, enumerate(candidates)).select(
        "doc_id",
        peak_entropy(text_col, characters),
        peak_entropy(text_col, characters, enough=2.9),
    )
    assert_same_rows(collect_rows(entropy_df), expected)


def test_detects_high_entropy_strings_unless_allowlisted(spark):
    allowlisted = [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "docs/why-big-jumps-vex/2024/fjord",
        "THE_QUICK_BROWN_FOX_JUMPS",
        "31415926535897932384626",
        "1b4e28ca-7f90-43d6-a53f-c0567cca4279",
        f"sha384-{SAMPLE_API_KEY}",
        f"EXAMPLE{SAMPLE_API_KEY}",
    ]
    secrets = [
        f"é {SAMPLE_API_KEY}.",
        "z" * 50 + SAMPLE_API_KEY + "z" * 50,
        SAMPLE_HEX_SECRET.upper(),
        f"token=example{SAMPLE_API_KEY}",
    ]
    docs_df = make_documents_df(
        spark, enumerate([*secrets, SAMPLE_API_KEY[:19], "aB3" * 20, *allowlisted])
    )
    assert {
        doc_id: spans for doc_id, spans in collect_spans(find_secrets(docs_df)) if spans
    } == {
        0: [("entropy_base64", 2, 26)],
        1: [("entropy_base64", 0, 124)],
        2: [("entropy_hex", 0, 24)],
        3: [("assign", 0, 37)],
    }
    unfiltered = collect_spans(find_secrets(docs_df, allow_list=[]))
    assert sorted(doc_id for doc_id, spans in unfiltered if not spans) == [4, 5]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    rows = [
        (1, f'😀 token = "{SAMPLE_HEX_SECRET}" é {SAMPLE_API_KEY}'),
        (2, f"{SAMPLE_API_KEY} end"),
        (3, SAMPLE_HEX_SECRET),
    ]
    expected = [(1, '😀 <SECRET>" é <SECRET>'), (2, "<SECRET> end"), (3, "<SECRET>")]
    docs_df = make_documents_df(spark, rows + EDGE_CASE_ROWS)
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(redacted_df, "doc_id", "text"), expected + EDGE_CASE_ROWS
    )
    assert collect_rows(redact_secrets(make_documents_df(spark, []))) == []


def test_secrets_report_matches_reference_without_python_udf_or_shuffle(spark, sample):
    report_df = jobs.secrets_report(spark, str(sample))
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(report_df))
    expected = []
    for row in read_rows(sample, "documents"):
        spans = reference_spans(row["text"])
        counts = Counter(kind for kind, _, _ in spans)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        digest = sha256(serialized_spans.encode()).hexdigest()
        expected.append(
            (
                row["doc_id"],
                counts["assign"],
                counts["access"],
                counts["hex"],
                digest,
                serialized_spans,
            )
        )
    actual = [
        (*row[:5], re.sub(",?entropy[^,]*", "", row[5]).lstrip(","))
        for row in collect_rows(report_df)
    ]
    assert_same_rows(actual, expected)
