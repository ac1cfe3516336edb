import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spendlens.llm import jobs
from spendlens.llm.genetic import Island
from spendlens.llm.packing import SearchConfig, migrate, pack, build_sequences
from spendlens.llm.texts import Texts
from spendlens.llm.tokens import Encoder, tokenize_into_pieces
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_same_rows, read_rows, collect_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
BYTE_LEVEL_TOKENIZER_PATH = TOKENIZER_DIR / jobs.TOKENIZER_NAME


def load_reference_tokenizer(path: Path) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return tokenizer


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = load_reference_tokenizer(BYTE_LEVEL_TOKENIZER_PATH)
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = sorted(range(len(ids), 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    return pieces


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    pieces_by_sequence = defaultdict(list)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df, "sequence_id", "offset", "length")
    ):
        pieces_by_sequence[sequence_id].append((offset, length))
    for offsets, lengths in (zip(*pieces) for pieces in pieces_by_sequence.values()):
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= capacity
    return len(pieces_by_sequence)


def generate_triplet_items(num_bins: int) -> np.ndarray:
    """Generate ``num_bins`` triplets of lengths that each sum to 1,000, a hard case for best fit."""
    rng, lengths = random.Random(5), []
    for _ in range(num_bins):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        lengths += [first, second, 1000 - first - second]
    return np.array(lengths)


@pytest.mark.parametrize("name", [jobs.TOKENIZER_NAME, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer = load_reference_tokenizer(TOKENIZER_DIR / name)
    encoder = Encoder((TOKENIZER_DIR / name).read_text())
    fragments = [
        *"aZ1.' \n\t\r\x1c\x85\xa0é漢😀\u2003\u3000—",
        "'s",
        "'ll",
        " the",
        "<|endoftext|>",
    ]

    @given(
        st.lists(
            st.lists(st.sampled_from(fragments), max_size=12).map("".join), min_size=1
        )
    )
    @settings(max_examples=150, deadline=None, database=None)
    def assert_token_ids_match(texts):
        ids, bounds = encoder.encode(Texts.of(pa.array(texts)))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, bounds[1:-1])
        ] == expected

    assert_token_ids_match()


def test_crossover_injects_fuller_bin_and_reinserts_displaced_items():
    island = Island(np.array([5, 4, 3, 3, 3, 2]), 10, np.random.default_rng(0))
    recipient = np.array([0, 0, 1, 1, 1, 2])
    donor = np.array([0, 1, 0, 2, 3, 0])
    child = island.cross(recipient, donor)
    assert child[0] == child[2] == child[5] != child[1] == child[3] == child[4]


def test_evolution_improves_on_initial_population():
    island = Island(generate_triplet_items(60), 1000, np.random.default_rng(0))
    initial_population = island.found(6)
    [best, *_] = island.evolve(initial_population, 6, 200)
    assert np.bincount(best, island.lengths).max() <= 1000
    assert island.cost(best) < min(map(island.cost, initial_population))
    assert island.cost(best)[0] <= 62 < 68 <= island.cost(initial_population[0])[0]


def test_migration_copies_elites_to_next_island_in_ring(spark):
    population_df = spark.createDataFrame(
        [(0, 0), (0, 1), (2, 0)], "island int, place int"
    )
    migrated_df = migrate(population_df, SearchConfig(islands=3, elites=1))
    assert_same_rows(
        collect_rows(migrated_df), [(0, 0), (1, 0), (0, 1), (2, 0), (0, 0)]
    )


def test_island_model_beats_best_fit_across_multiple_pools(spark):
    lengths = generate_triplet_items(300)
    best_fit_bins = (
        Island(lengths, 1000, np.random.default_rng(0)).found(2)[0].max() + 1
    )
    packed_df = pack(
        spark.createDataFrame(pa.table({"length": lengths})),
        1000,
        SearchConfig(pool_pieces=450),
    )
    assert sorted(length for [length] in collect_rows(packed_df, "length")) == sorted(
        lengths
    )
    assert validate_and_count_sequences(packed_df, 1000) <= 310 < 340 <= best_fit_bins


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [*EDGE_CASE_ROWS, (1, " the" * 63), (2, " the" * 64), (3, " the" * 127)]
    packed_df = pack(
        tokenize_into_pieces(
            make_documents_df(spark, rows),
            str(BYTE_LEVEL_TOKENIZER_PATH),
            capacity=64,
            end_id=2,
        ),
        64,
    )
    expected = expected_pieces(rows, 64)
    assert_same_rows(
        collect_rows(packed_df, "doc_id", "piece", "start", "length", "ids"), expected
    )
    recovered = [
        (p["doc_id"], p["piece"], ids[4 * p["offset"] :][: 4 * p["length"]])
        for ids, pieces in collect_rows(build_sequences(packed_df), "ids", "pieces")
        for p in pieces
        if len(ids) <= 4 * 64
    ]
    assert_same_rows(
        recovered,
        [(doc_id, piece_index, ids) for doc_id, piece_index, _, _, ids in expected],
    )


def test_empty_input_produces_no_sequences(spark):
    assert pack(jobs.tokenized(make_documents_df(spark, [])), 1024).count() == 0


@pytest.mark.parametrize("length", [None, 11])
def test_pack_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(Exception, match="must be from 1 to 10"):
        pack(spark.createDataFrame([(length,)], "length int").coalesce(1), 10)


def test_packing_plan_preserves_pieces_and_is_near_optimal(spark, small_sample):
    plan_df = jobs.packing_plan(spark, str(small_sample))
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(small_sample, "documents")
    ]
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows, 1024)
    ]
    assert_same_rows(
        collect_rows(plan_df, "doc_id", "piece", "start", "length", "ids_crc32"),
        expected,
    )
    assert (
        validate_and_count_sequences(plan_df, 1024)
        <= sum(piece[3] for piece in expected) / 1024 + 2
    )
