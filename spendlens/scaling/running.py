"""Running aggregates over keys that are too large for one task.

A window sorts all rows of a key in one task. To avoid that, the rows are first split into evenly
sized range partitions. The window runs within each partition, and its result is merged with the
key's aggregate from the other partitions, joined in from a table of per-partition totals.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    least,
    spark_partition_id,
)

from spendlens.sources.scratch import materialize

RANGE_PARTITION_COL = "_slice"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate function and a null-safe function that merges two of its partial results."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, lambda left, right: coalesce(left + right, left, right))
MAX = MergeableAggregate(F.max, greatest)
MIN = MergeableAggregate(F.min, least)


def assign_range_partitions(
    df: DataFrame, order: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition ``df`` by ``order`` and materialize it with a ``RANGE_PARTITION_COL`` ID.

    ``order`` lists the key columns first, then the sort columns. Range boundaries are sampled, so
    they adapt to any data distribution, and a small key stays in one partition. Materializing
    ensures that every later step sees the same boundaries.
    """
    partitioned_df = (
        df.repartitionByRange(num_partitions, *order)
        if num_partitions
        else df.repartitionByRange(*order)
    )
    return materialize(
        partitioned_df.withColumn(RANGE_PARTITION_COL, spark_partition_id())
    )


def with_running_aggregate(
    partitioned_df: DataFrame,
    output_col: str,
    agg: MergeableAggregate,
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    backwards: bool = False,
) -> DataFrame:
    """Add the aggregate of ``value`` over the key's earlier rows, or later ones if ``backwards``.

    The current row is excluded, and the result is null where no other row contributes.
    ``partitioned_df`` must come from ``assign_range_partitions`` by ``keys`` and ``order``.
    """

    def preceding_window(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> WindowSpec:
        direction = desc if backwards else asc
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(direction, order_cols)
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    group_cols = [*keys, RANGE_PARTITION_COL]
    totals_df = partitioned_df.groupBy(*group_cols).agg(
        agg.aggregate(value).alias("_total")
    )
    prior_totals_df = totals_df.select(
        *group_cols,
        agg.aggregate(col("_total"))
        .over(preceding_window(keys, [RANGE_PARTITION_COL]))
        .alias("_carried"),
    ).filter(col("_carried").isNotNull())
    local_aggregate = agg.aggregate(value).over(preceding_window(group_cols, order))
    return (
        partitioned_df.join(prior_totals_df, group_cols, "left")
        .withColumn(output_col, agg.merge(col("_carried"), local_aggregate))
        .drop("_carried")
    )
