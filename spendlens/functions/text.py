"""Case-insensitive label matching. Whitespace and accents are significant."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif


def matches_any_label(column: Column | str, *labels: str) -> Column:
    """Check whether the text equals any of ``labels``. Return null for null input."""
    return lower(column).isin([label.lower() for label in labels])


def contains_any_keyword(column: Column | str, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any of ``keywords`` as a substring."""
    text = lower(column)
    return reduce(
        or_, (text.contains(keyword.lower()) for keyword in keywords), lit(False)
    )


def empty_to_null(column: Column | str) -> Column:
    """Replace empty strings with null, leaving whitespace-only strings unchanged."""
    return nullif(column, lit(""))
