"""Distributed generation of within-group row pairs that have different owners."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from spendlens.scaling.joins import skew_join

BLOCK_ROWS = 1_000

_GRID_CELL_KEYS = ["_group", "_row_block", "_column_block"]


def generate_cross_owner_pairs(
    df: DataFrame, *, group: Column, owner: str, key: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return structs ``a`` and ``b`` for each pair of rows in a group that have different owners.

    ``a`` has the lower ``key``. Rows with a null group are excluded.

    A plain self-join would generate all pairs of a large group in one task, and would compare the
    dominant owner's rows with each other only to discard them. Instead, the left side of the join
    excludes the dominant owner. Each left row pairs with at least half of its group, so the work
    is proportional to the output size. The join is partitioned into a grid of cells with about
    ``block_rows`` rows per side; a small group fits in a single cell.
    """
    members = df.select(
        group.alias("_group"), key, owner, struct(*df.columns).alias("row")
    )
    members = members.filter(col("_group").isNotNull())
    members_with_grid = skew_join(
        members, _compute_block_grids(members, owner, block_rows), "_group"
    )
    is_dominant = col(owner) == col("dominant_owner")

    def hash_to_block(num_blocks_col: str) -> Column:
        return pmod(xxhash64(key), num_blocks_col)

    def explode_blocks(num_blocks_col: str) -> Column:
        return explode(sequence(lit(0), col(num_blocks_col) - 1))

    def prefix_columns(prefix: str) -> list[Column]:
        # Keep key and owner as top-level columns: Spark cannot prune struct fields across explode.
        return [col(name).alias(f"{prefix}_{name}") for name in (key, owner, "row")]

    left_df = members_with_grid.filter(~is_dominant).select(
        "_group",
        hash_to_block("row_blocks").alias("_row_block"),
        explode_blocks("column_blocks").alias("_column_block"),
        *prefix_columns("seeker"),
    )
    right_df = members_with_grid.select(
        "_group",
        explode_blocks("row_blocks").alias("_row_block"),
        hash_to_block("column_blocks").alias("_column_block"),
        *prefix_columns("partner"),
        is_dominant.alias("partner_is_dominant"),
    )

    # Set the partition count explicitly because AQE coalesces partitions by input size,
    # while a cell's output is far larger than its input.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left_row = col("seeker_row")
    right_row = col("partner_row")
    left_is_first = col(f"seeker_{key}") < col(f"partner_{key}")
    return (
        left_df.repartition(num_partitions, *_GRID_CELL_KEYS)
        .join(right_df.repartition(num_partitions, *_GRID_CELL_KEYS), _GRID_CELL_KEYS)
        .filter(col(f"seeker_{owner}") != col(f"partner_{owner}"))
        .filter(col("partner_is_dominant") | left_is_first)
        .select(
            when(left_is_first, left_row).otherwise(right_row).alias("a"),
            when(left_is_first, right_row).otherwise(left_row).alias("b"),
        )
    )


def _compute_block_grids(members: DataFrame, owner: str, block_rows: int) -> DataFrame:
    """Return the most frequent owner and the grid size for each group with multiple owners."""
    return (
        members.groupBy("_group", owner)
        .count()
        .groupBy("_group")
        .agg(
            max_by(owner, struct("count", owner)).alias("dominant_owner"),
            ceil((F.sum("count") - F.max("count")) / block_rows).alias("row_blocks"),
            ceil(F.sum("count") / block_rows).alias("column_blocks"),
        )
        .filter(col("row_blocks") > 0)
    )
