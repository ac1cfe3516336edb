"""Join and union helpers that allow Spark to split skewed partitions.

Every table except the taxonomy grows with the business, so none has a broadcast hint. Spark
broadcasts a join side that is below its size threshold. Otherwise it shuffles, and adaptive query
execution (AQE) splits skewed partitions evenly.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest


def skew_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that AQE can split skewed partitions regardless of the surrounding query plan.

    AQE optimizes a skewed join only if both inputs come directly from a shuffle and no downstream
    operator relies on the join's partitioning. Next to an aggregation or another join on the
    same key, a plain join shares that operator's partitioning and sends a hot key to one task.
    ``greatest(key, key)`` equals the key, but the planner treats it as a different expression
    and adds dedicated shuffles for the join.
    """
    key_aliases = {
        key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    conditions = [
        greatest(key, key) == greatest(alias, alias)
        for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def find_existing_keys(
    stored_df: DataFrame, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Return the distinct ``key`` values present in both ``stored_df`` and ``lookup_df``.

    With the large stored table on the left, a small ``lookup_df`` is broadcast and the stored keys
    are only scanned. Swapping the sides would shuffle all stored keys.
    """
    matched_keys = skew_join(
        stored_df.select(key), lookup_df.select(key).distinct(), key, "left_semi"
    )
    return matched_keys.distinct()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Do not join or group the result by a key that all inputs were just joined or grouped by. Spark
    4.1 then plans no shuffle, but loses the partitioning if it reuses an exchange below the union.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
