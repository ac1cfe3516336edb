"""Bin-pack document pieces into as few training sequences as possible.

Full-length pieces skip the search. The rest are sorted by length and assigned round-robin to pools
of bounded size, so that every pool has the length distribution of the whole corpus. Each pool is
optimized by an island-model grouping genetic algorithm. An epoch is one Spark stage; between epochs
a shuffle migrates each island's elites to the next island in its pool.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    arrays_zip,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from spendlens.llm.genetic import Island
from spendlens.llm.ranking import with_rank
from spendlens.sources.scratch import materialize

_INDIVIDUAL_SCHEMA = (
    "pool bigint, island int, lengths array<int>, packing array<int>, "
    "place int, bins bigint, evenness bigint"
)


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. ``offspring`` is per island per epoch; ``elites`` migrate between epochs."""

    pool_pieces: int = 4096
    islands: int = 3
    population: int = 6
    elites: int = 2
    epochs: int = 3
    offspring: int = 20
    seed: int = 0


def pack(
    pieces_df: DataFrame, capacity: int, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    The job fails if ``length`` is null or not between 1 and ``capacity``. No pool uses more
    sequences than best-fit decreasing would. Duplicate rows are packed separately. Existing
    ``sequence_id`` and ``offset`` columns are overwritten; other columns are preserved.
    """
    validated_length = when(
        col("length").between(1, capacity), col("length")
    ).otherwise(raise_error(f"The length of a piece must be from 1 to {capacity}"))
    items_df = materialize(
        pieces_df.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("item"),
            validated_length.cast("int").alias("length"),
            struct("*").alias("piece"),
        )
    )
    is_full = col("length") == capacity
    full_length_df = items_df.filter(is_full).select(
        "piece.*",
        col("item").alias("sequence_id"),
        lit(0).cast("bigint").alias("offset"),
    )
    short_df = items_df.filter(~is_full)
    pools_df = _assign_pools(short_df.select("item", "length"), config.pool_pieces)
    offsets_df = _assign_sequence_offsets(
        pools_df.join(_find_best_packings(pools_df, capacity, config), "pool")
    )
    return full_length_df.union(
        short_df.join(offsets_df, "item").select("piece.*", "sequence_id", "offset")
    )


def build_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and ``pieces`` metadata."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )


def migrate(individuals_df: DataFrame, config: SearchConfig) -> DataFrame:
    """Copy each island's elites to the next island in its pool's ring topology."""
    source_island = col("island")
    target_islands = when(
        col("place") < config.elites,
        array(source_island, (source_island + 1) % config.islands),
    ).otherwise(array(source_island))
    return individuals_df.withColumn("island", explode(target_islands))


def _assign_pools(items_df: DataFrame, max_pool_size: int) -> DataFrame:
    pool_id = col("rank") % ceil(col("group_size") / max_pool_size)
    return (
        with_rank(items_df, ["length", "item"])
        .groupBy(pool_id.alias("pool"))
        .agg(sort_array(collect_list(struct("length", "item"))).alias("members"))
        .select(
            "pool",
            col("members.item").alias("items"),
            col("members.length").alias("lengths"),
        )
    )


def _find_best_packings(
    pools_df: DataFrame, capacity: int, config: SearchConfig
) -> DataFrame:
    """Return the best ``packing`` found across all islands for each ``pool``."""
    # Set the partition count explicitly, or AQE would coalesce these small, CPU-heavy partitions.
    num_partitions = int(pools_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    island_id = explode(sequence(lit(0), lit(config.islands - 1)))
    individuals_df = pools_df.select("pool", island_id.alias("island"), "lengths")
    for epoch in range(config.epochs):
        migrated_df = migrate(individuals_df, config) if epoch else individuals_df
        island_groups = migrated_df.repartition(
            num_partitions, "pool", "island"
        ).groupBy("pool", "island")
        individuals_df = island_groups.applyInArrow(
            _make_breed_fn(capacity, config, epoch), _INDIVIDUAL_SCHEMA
        )
    best_packing = min_by("packing", struct("bins", "evenness", "island"))
    return (
        individuals_df.filter(col("place") == 0)
        .groupBy("pool")
        .agg(best_packing.alias("packing"))
    )


def _make_breed_fn(capacity: int, config: SearchConfig, epoch: int):
    def breed(individuals: pa.Table) -> pa.Table:
        pool_id, island_id, lengths = (
            individuals[name][0] for name in ("pool", "island", "lengths")
        )
        # Fix the seed and parent order so that task retries produce the same packings.
        rng = np.random.default_rng(
            [config.seed, pool_id.as_py(), island_id.as_py(), epoch]
        )
        island = Island(lengths.values.to_numpy(), capacity, rng)
        if epoch:
            input_packings = (
                packing.values.to_numpy() for packing in individuals["packing"]
            )
            parents = sorted(input_packings, key=np.ndarray.tobytes)
        else:
            parents = island.found(config.population)
        packings = island.evolve(parents, config.population, config.offspring)
        bin_counts, evenness = zip(*map(island.cost, packings))
        base_table = individuals.select(["pool", "island", "lengths"]).take(
            [0] * len(packings)
        )
        return (
            base_table.append_column("packing", pa.array(packings))
            .append_column("place", pa.array(range(len(packings)), pa.int32()))
            .append_column("bins", pa.array(bin_counts))
            .append_column("evenness", pa.array(evenness))
        )

    return breed


def _assign_sequence_offsets(packings_df: DataFrame) -> DataFrame:
    """Return ``item``, ``sequence_id`` and ``offset``. A sequence's id is its smallest item id."""
    items_df = packings_df.select(
        "pool", inline(arrays_zip("items", "lengths", "packing"))
    )
    running_window = Window.partitionBy("pool", "bin").orderBy("item")
    return items_df.toDF("pool", "item", "length", "bin").select(
        "item",
        F.min("item").over(running_window).alias("sequence_id"),
        (F.sum("length").over(running_window) - col("length")).alias("offset"),
    )
