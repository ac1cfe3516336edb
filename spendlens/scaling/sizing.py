"""Sizing shuffle partitions by row count.

Adaptive query execution (AQE) coalesces shuffle partitions by compressed size. Narrow rows take a
few bytes compressed but hundreds in a hash table or a sort, so a coalesced partition can need
gigabytes of memory. AQE does not coalesce a shuffle with an explicit partition count.
"""

from math import ceil

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def spread(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition up to ``row_count`` rows by ``keys``, at most about ``ROWS_PER_TASK`` per task."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(parallelism, ceil(row_count / ROWS_PER_TASK)), *keys)
