"""Boolean flag expressions. Stored values other than 0 or 1, including null, match neither."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit


def is_active() -> Column:
    """Match rows whose ``is_active`` flag is 1."""
    return col("is_active") == 1


def is_inactive() -> Column:
    """Match rows whose ``is_active`` flag is 0."""
    return col("is_active") == 0


def null_to_false(condition: Column) -> Column:
    """Coalesce a null condition to false, for non-nullable flags."""
    return coalesce(condition, lit(False))
