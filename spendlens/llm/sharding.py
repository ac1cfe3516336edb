"""Sharding that preserves the corpus's source distribution by proportional stratified interleaving.

Each source's rows are shuffled by a seeded hash and spaced evenly over the interval from 0 to 1.
Sorting all rows by that fraction interleaves the sources proportionally, so any contiguous range
matches the overall distribution, whether it is a full shard or just its first thousand rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    md5,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from spendlens.llm.ranking import with_rank
from spendlens.sources.scratch import materialize

_PHASES = 1 << 30
# JSON drops microseconds by default, but rows that differ only in those need distinct digests.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def assign_shards(
    df: DataFrame,
    n_shards: int,
    *,
    source: str = "source",
    key: str = "doc_id",
    seed: int = 0
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its zero-based row number within the shard.

    Shard sizes differ by at most one row. The result depends on the keys, sources and seed, not on
    partitioning. Null sources and keys are treated as ordinary values, and rows with duplicate keys
    each get their own slot. Other columns go through two sorts, so pass only small ones. Existing
    ``shard`` and ``slot`` columns are replaced. With fewer rows than shards, some shards are empty.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    # Materialize first to avoid computing the input twice: for range sampling and for the sort.
    hashed_df = materialize(
        df.drop("shard", "slot").select(
            struct("*").alias("row"),
            col(source).alias("source"),
            xxhash64(lit(seed), key).alias("draw"),
        )
    )
    # Give each source its own phase offset so small sources do not all land in the middle shard.
    phase = pmod(xxhash64(lit(seed), "source"), _PHASES) / _PHASES
    fractions_df = with_rank(hashed_df, ["draw"], "source").select(
        "row", "source", ((col("rank") + phase) / col("group_size")).alias("fraction")
    )
    position = col("rank")
    total_rows = col("group_size")
    shard = _floor_divide(position * n_shards, total_rows)
    shard_start = _floor_divide(shard * total_rows + n_shards - 1, lit(n_shards))
    return with_rank(fractions_df, ["fraction", "source"]).select(
        "row.*",
        shard.cast("int").alias("shard"),
        (position - shard_start).alias("slot"),
    )


def write_shards(
    documents: DataFrame,
    output_dir: str,
    n_shards: int,
    *,
    source: str = "source",
    seed: int = 0
) -> None:
    """Write full documents to new ``shard=N`` Parquet partitions, with file names in slot order.

    Only digests are ranked; the documents are joined back afterwards. Duplicate rows are preserved.
    """
    keyed_df = documents.drop("shard", "slot").select(
        md5(to_json(struct("*"), _TIMESTAMP_FORMAT_OPTIONS)).alias("digest"),
        col(source).alias("source"),
        struct("*").alias("document"),
    )
    assignments = assign_shards(
        keyed_df.drop("document"), n_shards, key="digest", seed=seed
    )
    sharded_df = keyed_df.dropDuplicates(["digest"]).join(assignments, "digest")
    sorted_df = sharded_df.select("document.*", "shard", "slot").orderBy(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _floor_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
