"""Distributed row numbering for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from spendlens.sources.scratch import materialize


def with_rank(
    df: DataFrame, order: Sequence[str], group_col: str | None = None
) -> DataFrame:
    """Add ``rank``, a zero-based row number by ``order`` within each group, and ``group_size``.

    Without ``group_col``, all rows form one group. Null keys form their own group. Ties are broken
    once, when the rows are materialized in sorted, evenly sized range partitions. A row's rank is
    its position within its group in that partition plus the group's row count in earlier
    partitions, so the window only processes one row per group and partition.
    """
    keyed_df = df.withColumn("_group", struct(col(group_col) if group_col else lit(0)))
    sort_cols = [group_col, *order] if group_col else order
    sorted_df = materialize(
        keyed_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy("_group")
    preceding_count = F.sum("rows").over(group_window.orderBy("_slice")) - col("rows")
    partition_offsets = (
        sorted_df.groupBy("_group", "_slice")
        .agg(count("*").alias("rows"), F.min("_place").alias("first_place"))
        .select(
            "_group",
            "_slice",
            (preceding_count - col("first_place")).alias("_shift"),
            F.sum("rows").over(group_window).alias("group_size"),
        )
    )
    rank = col("_place") + col("_shift")
    return sorted_df.join(partition_offsets, ["_group", "_slice"]).select(
        *df.columns, rank.alias("rank"), "group_size"
    )
