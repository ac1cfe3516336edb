"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance ``r`` if and only if some value is within ``r // 2``
bits of one and ``r - r // 2`` bits of the other. Each distinct fingerprint therefore emits all its
variants within half the radius, rounded up, and fingerprints whose variants collide are linked.

Variants are shuffled by *cell*, a bucket id obtained by XOR-folding their bits. For a radius of 3,
a fingerprint's 2,081 variants fall into only a few dozen cells, so one row per cell is shuffled
and then expanded into its variants.
"""

from functools import reduce
from itertools import combinations, repeat
from math import ceil, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    shiftrightunsigned,
    struct,
)
from xxhash import xxh64_intdigest

from spendlens.llm.identity import (
    IDENTITY_COLUMNS,
    select_with_identity,
    identity_key,
    select_distinct_documents,
)
from spendlens.llm.texts import Texts, map_texts, concat_ranges
from spendlens.scaling.components import connected_components
from spendlens.scaling.joins import skew_join
from spendlens.sources.scratch import materialize

BITS = 64
HASH_SEED = 42
# Target number of variants per cell, used to choose the number of cells.
CELL_VARIANTS = 1 << 20

_MIN_CELL_BITS = 8
_SHINGLES_PER_STEP = 1 << 17
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of a text as a bigint.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64
    of more than half of the space-joined shingles, including duplicates. A text shorter than one
    shingle is treated as a single shingle. Null text or text with no words has fingerprint zero.
    """
    return map_texts(
        lambda texts: _compute_fingerprints(texts, shingle_words), text, "bigint"
    )


def near_duplicate_groups(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``is_first`` per row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and each
    connected component is a group. Texts with no words are linked like any others. ``is_first``
    marks the group's canonical document: the one with the smallest id, which is also the
    ``component_id``. Null ids sort last, ties are broken by ``text_hash``, and duplicate rows get
    the same result.
    """
    fingerprints = materialize(
        select_with_identity(documents).select(
            *IDENTITY_COLUMNS, fingerprint("text", shingle_words).alias("node")
        )
    )
    sort_key = struct(
        col("doc_id").isNull().alias("unnamed"), identity_key().alias("identity")
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        link_fingerprints(nodes.select("node"), max_distance)
    )
    min_keys = (
        nodes.join(components, "node")
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    canonical_ids = nodes.join(
        skew_join(components, min_keys, "component"), "node", "left"
    ).select("node", coalesce("leader", "first")["identity"].alias("leader"))
    return skew_join(fingerprints, canonical_ids, "node").select(
        *IDENTITY_COLUMNS,
        col("node").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
        (identity_key() == col("leader")).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return one row, with all columns, for the canonical document of each near-duplicate group."""
    groups = near_duplicate_groups(
        documents, shingle_words=shingle_words, max_distance=max_distance
    )
    return select_distinct_documents(documents, groups.filter("is_first"))


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``(a, b)`` that connect fingerprints within Hamming distance ``max_distance``.

    ``fingerprints`` must have a single column of distinct values. The edges form star graphs with
    the same connected components as the full set of close pairs, so the cost of a dense cluster is
    linear in its size.
    """
    bit_flips = [
        bits
        for distance in range(ceil(max_distance / 2) + 1)
        for bits in combinations(range(BITS), distance)
    ]
    n_variants = max(fingerprints.count(), 1) * len(bit_flips)
    cell_bits = max(_MIN_CELL_BITS, ceil(log2(n_variants / CELL_VARIANTS)))
    masks_by_delta: dict[int, list[int]] = {}
    for bits in bit_flips:
        cell_delta = reduce(int.__xor__, (1 << bit % cell_bits for bit in bits), 0)
        masks_by_delta.setdefault(cell_delta, []).append(sum(1 << bit for bit in bits))

    bit_chunks = (
        shiftrightunsigned("owner", shift) for shift in range(0, BITS, cell_bits)
    )
    base_cell = reduce(Column.bitwiseXOR, bit_chunks).bitwiseAND((1 << cell_bits) - 1)
    # Fix the partition count, because AQE sizes partitions before the variants are expanded.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        fingerprints.toDF("owner")
        .select("owner", explode(lit(list(masks_by_delta))).alias("step"))
        .withColumn("cell", base_cell.bitwiseXOR(col("step")))
        .repartition(n_partitions, "cell")
        .groupBy("cell")
        .applyInArrow(
            lambda cell: _link_cell(cell, masks_by_delta, max_distance),
            "a long, b long",
        )
        .distinct()
    )


def _compute_fingerprints(texts: Texts, shingle_words: int) -> pa.Array:
    words = texts.lowered().words()
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    rows = np.repeat(np.arange(len(texts)), n_shingles)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    lengths = np.minimum(n_words, shingle_words)
    bit_counts = np.zeros((len(texts), 8, 8))
    for batch_start in range(0, len(rows), _SHINGLES_PER_STEP):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_STEP)
        shingles = words.joined(starts[batch], lengths[rows[batch]]).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            byte_counts = np.bincount(
                rows[batch] * 256 + values, minlength=len(texts) * 256
            )
            bit_counts[:, byte_index] += byte_counts.reshape(-1, 256) @ _BITS_OF_BYTE
    majority = 2 * bit_counts.reshape(-1, BITS) > n_shingles[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def _link_cell(
    cell: pa.Table, masks_by_delta: dict[int, list[int]], max_distance: int
) -> pa.Table:
    """Expand a cell's rows into variants and link the fingerprints whose variants collide.

    For each variant, one fingerprint within ``max_distance // 2`` bits is chosen as the hub. Every
    other fingerprint with that variant is close to the hub, so linking each one only to the hub
    preserves connectivity.
    """
    fingerprints = cell["owner"].to_numpy().view(np.uint64)
    deltas = cell["step"].to_numpy()
    inner_balls, full_balls = [], []
    for delta in np.unique(deltas).tolist():
        rows, masks = np.flatnonzero(deltas == delta), np.array(
            masks_by_delta[delta], np.uint64
        )
        full_balls.append((rows, masks))
        inner_balls.append((rows, masks[np.bitwise_count(masks) <= max_distance // 2]))

    def expand_variants(
        balls: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.concatenate(
                [(fingerprints[rows, None] ^ masks).ravel() for rows, masks in balls]
            ),
            np.concatenate([rows.repeat(len(masks)) for rows, masks in balls]),
        )

    inner_variants, inner_rows = expand_variants(inner_balls)
    hub_variants, first_indices = np.unique(inner_variants, return_index=True)
    variants, rows = expand_variants(full_balls)
    matches = pd.Index(hub_variants).get_indexer(variants)
    hubs = inner_rows[first_indices][matches[matches >= 0]]
    neighbors = rows[matches >= 0]
    a, b = np.divmod(np.unique(hubs * len(fingerprints) + neighbors), len(fingerprints))
    is_close = (a != b) & (
        np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
    )
    return _build_star_edges(
        fingerprints[a[is_close]].view(np.int64),
        fingerprints[b[is_close]].view(np.int64),
    )


def _build_star_edges(a: np.ndarray, b: np.ndarray) -> pa.Table:
    """Return edges linking the smallest node of each connected component to its other nodes."""
    nodes, endpoints = np.unique(np.stack([a, b]), return_inverse=True)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_leaf = root != np.arange(len(nodes))
    return pa.table({"a": nodes[root[is_leaf]], "b": nodes[is_leaf]})
