import random
from itertools import combinations

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from spendlens.llm import jobs
from spendlens.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    read_rows,
    collect_rows,
    settings,
)


def reference_simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    bits = "".join(
        str(int(2 * column.count("1") > len(hashes))) for column in zip(*hashes)
    )
    return int(bits or "0", 2)


def reference_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(union := components[a] | components[b], union)
    return components


def cluster_by_hamming_distance(
    fingerprints, max_distance: int
) -> dict[int, frozenset]:
    pairs = combinations(set(fingerprints), 2)
    return reference_connected_components(
        fingerprints, [(a, b) for a, b in pairs if (a ^ b).bit_count() <= max_distance]
    )


def expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = cluster_by_hamming_distance([value for _, value in fingerprints], 3)
    fingerprints_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, v in fingerprints_with_id
                    if v in groups[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_linked_components_match_hamming_distance_clusters(spark, distance):
    rng = random.Random(distance)
    fingerprints = {0, 2**63, 2**64 - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(6):
            fingerprints.add(
                value := value
                ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            )
    fingerprints |= {value ^ rng.getrandbits(10) << 27 for _ in range(300)}
    signed_fingerprints = pa.array(sorted(fingerprints), pa.uint64()).view(pa.int64())
    edges = collect_rows(
        link_fingerprints(
            spark.createDataFrame(pa.table({"f": signed_fingerprints})), distance
        )
    )
    actual = reference_connected_components(
        fingerprints, [(a % 2**64, b % 2**64) for a, b in edges]
    )
    assert actual == cluster_by_hamming_distance(fingerprints, distance)


def test_groups_match_reference_for_duplicates_and_edge_cases(spark):
    original = generate_text("original", 1500)
    rows = [
        *EDGE_CASE_ROWS,
        (1, original.upper()),
        *((n, original) for n in range(10, 60)),
    ]
    rows += [(n, f"{original} edit{n}") for n in range(60, 70)]
    with settings(spark, NO_BROADCAST_CONF):
        groups_df = near_duplicate_groups(make_documents_df(spark, rows))
        actual = collect_rows(groups_df, "doc_id", "fingerprint", "component_id")
    assert_same_rows(
        [
            (doc_id, value % 2**64, component_id)
            for doc_id, value, component_id in actual
        ],
        expected_groups(rows),
    )
    assert {
        component_id for doc_id, _, component_id in actual if doc_id in range(10, 70)
    } == {10}


def test_deduplication_keeps_one_complete_row_per_group(spark):
    a, b, c, d = (generate_text(seed, 50) for seed in "abcd")
    rows = [
        (5, a),
        (5, a),
        (5, f"{a} "),
        (7, a),
        (None, a),
        (5, b),
        (None, c),
        (None, c),
        (9, d),
    ]
    rows += [(21, None), (20, " ")]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = [
        (doc_id, text.strip(), extra)
        for doc_id, text, extra in collect_rows(
            deduplicated_df, "doc_id", "text", "key"
        )
    ]
    assert_same_rows(
        actual,
        [(*row, "extra") for row in [(5, a), (5, b), (None, c), (9, d), (20, "")]],
    )


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_simhash_report_matches_reference(spark, small_sample):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(small_sample, "documents")
    ]
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected_groups(rows)
    ]
    assert_same_rows(
        collect_rows(jobs.simhash_groups(spark, str(small_sample))), expected
    )
