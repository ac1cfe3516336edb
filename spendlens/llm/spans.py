"""Column expressions over arrays of spans, which are structs with a ``start`` and an ``end``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    call_function,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used inside a lambda."""
    return transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of ``values`` using ``combine``.

    Uses the Hillis-Steele algorithm, which doubles the stride at each step, because appending to
    an array one element at a time would take quadratic time.
    """

    def apply_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        steps = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(steps, array, apply_step)

    return let(values, scan)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them sorted by start."""

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        starts = transform(
            sorted_spans,
            lambda span, i: when(
                (i == 0) | (span["start"] > get(max_ends, i - 1)), span["start"]
            ),
        )
        ends = transform(
            max_ends,
            lambda end, i: when(
                coalesce(get(sorted_spans, i + 1)["start"] > end, lit(True)), end
            ),
        )
        return zip_with(
            array_compact(starts),
            array_compact(ends),
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    bounds = transform(
        spans, lambda s: struct(s["start"].alias("start"), s["end"].alias("end"))
    )
    return let(
        sort_array(bounds),
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: merge(sorted_spans, max_ends),
        ),
    )
