"""Duplicate detection for mostly distinct data in which one row may occur millions of times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from spendlens.scaling import sizing

_NUM_HASH_BUCKETS = 1_024


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return each row that occurs more than once, with its ``count``.

    An eager first pass counts rows in a fixed number of hash buckets to choose the partition count
    and detect skewed buckets. Rows in those buckets are salted with their input partition ID and
    aggregated in two stages, so no single task receives every copy of a hot row.
    """
    bucket = pmod(xxhash64(*df.columns), _NUM_HASH_BUCKETS)
    count = col("count")
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total = sum(bucket_sizes.values())
    skewed_buckets = [
        n
        for n, size in bucket_sizes.items()
        if size > total / _NUM_HASH_BUCKETS + sizing.ROWS_PER_TASK
    ]
    # An empty ``isin`` would constant-fold the salt key, causing a second shuffle.
    is_skewed = array_contains(lit(skewed_buckets).cast("array<bigint>"), bucket)
    salted_df = df.withColumn("_share", when(is_skewed, spark_partition_id()))
    return (
        sizing.spread(salted_df, total, *salted_df.columns)
        .groupBy(salted_df.columns)
        .count()
        .filter((count > 1) | col("_share").isNotNull())
        .groupBy(df.columns)
        .agg(F.sum(count).alias("count"))
        .filter(count > 1)
    )
