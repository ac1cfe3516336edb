"""Assemble the WARC records of each HTTP transaction into one nested row.

A capture is a response or revisit record. Its companions (request and metadata records) are linked
to it by concurrent-to IDs. Link direction varies by crawler and records may span files, so links
are joined in both directions. These joins use only IDs: a full response is shuffled once to group
it with its companions, and at most once more to join it to its revisits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from spendlens.scaling.joins import skew_join, union_all
from spendlens.sources.scratch import materialize

CAPTURE_TYPES = ("response", "revisit")
COMPANION_TYPES = ("request", "metadata")


def assemble_captures(records: DataFrame, records_per_row: int = 1000) -> DataFrame:
    """Group records by ``capture_id`` into ``response``, ``requests``, ``metadata``, ``original``.

    Nested records retain all input columns. The required ``read_records`` columns are ``file``,
    ``position``, ``record_type``, ``record_id``, ``concurrent_to`` and ``refers_to``.

    A request or metadata record is assigned to every directly linked capture. If there is none, it
    falls back to the first capture of a linked record, e.g. when metadata references only the
    request. If still unmatched, it gets its own row with a null response. ``original`` is the
    response that a revisit refers to, if present in the input. Records are deduplicated by ID,
    keeping the first by file and position. Records of other types or with a null ID are dropped.

    To bound row size, a capture with more than ``records_per_row`` request and metadata records is
    split into rows of roughly that size, numbered by ``part``. The response is in part 0.
    """
    valid_records = records.filter(
        col("record_type").isin(*CAPTURE_TYPES, *COMPANION_TYPES)
        & col("record_id").isNotNull()
    )
    deduped = _deduplicate_records(valid_records)
    record_type = col("record.record_type")
    keyed = deduped.select(col("record_id").alias("capture_id"), "record")
    assignments = _split_large_captures(
        _map_companions_to_captures(deduped.select("record.*")), records_per_row
    )
    companions = skew_join(
        deduped.filter(record_type.isin(*COMPANION_TYPES)),
        assignments,
        "record_id",
        "left",
    ).select(coalesce("capture_id", "record_id").alias("capture_id"), "part", "record")
    revisits = keyed.filter(record_type == "revisit").select(
        "capture_id", col("record.refers_to").alias("record_id")
    )
    originals = skew_join(
        materialize(revisits.dropna()),
        deduped.filter(record_type == "response"),
        "record_id",
    ).select("capture_id", "record")
    return _nest_capture_records(
        union_all(
            [keyed.filter(record_type.isin(*CAPTURE_TYPES)), companions, originals]
        )
    )


def _deduplicate_records(records: DataFrame) -> DataFrame:
    """Return the first ``record`` for each ``record_id``, comparing only duplicated IDs."""
    indexed = materialize(
        records.select(
            monotonically_increasing_id().alias("row"), struct("*").alias("record")
        )
    ).withColumn("record_id", col("record.record_id"))
    duplicate_ids = indexed.groupBy("record_id").count().filter(col("count") > 1)
    duplicates = skew_join(
        indexed.select("record_id", "record.file", "record.position", "row"),
        materialize(duplicate_ids),
        "record_id",
        "left_semi",
    )
    first_rows = duplicates.groupBy("record_id").agg(
        F.min(struct("file", "position", "row"))["row"].alias("row")
    )
    rows_to_drop = materialize(
        duplicates.select("row").join(first_rows, "row", "left_anti")
    )
    return indexed.join(rows_to_drop, "row", "left_anti").select("record_id", "record")


def _nest_capture_records(capture_records: DataFrame) -> DataFrame:
    """Nest ``record`` values by ``capture_id`` and ``part``, treating a null part as 0."""

    def sort_key(record: Column) -> Column:
        return struct(
            record["file"].alias("file"), record["position"].alias("position")
        )

    def get_sorted_records(record_type: str) -> Column:
        return array_sort(
            F.filter("records", lambda record: record["record_type"] == record_type),
            lambda a, b: when(sort_key(a) < sort_key(b), -1)
            .when(sort_key(a) > sort_key(b), 1)
            .otherwise(0),
        )

    def get_capture_record(same_id: bool) -> Column:
        def is_match(record: Column) -> Column:
            matches_capture_id = record["record_id"] == col("capture_id")
            return record["record_type"].isin(*CAPTURE_TYPES) & (
                matches_capture_id == same_id
            )

        return get(F.filter("records", is_match), 0)

    return (
        capture_records.fillna(0, "part")
        .groupBy("capture_id", "part")
        .agg(collect_list("record").alias("records"))
        .select(
            "capture_id",
            "part",
            get_capture_record(same_id=True).alias("response"),
            get_sorted_records("request").alias("requests"),
            get_sorted_records("metadata").alias("metadata"),
            get_capture_record(same_id=False).alias("original"),
        )
    )


def _map_companions_to_captures(records: DataFrame) -> DataFrame:
    """Map each request or metadata ``record_id`` to its associated ``capture_id`` values."""
    forward_links = records.select("record_id", explode("concurrent_to").alias("other"))
    links = forward_links.union(forward_links.select("other", "record_id"))
    is_capture = col("record_type").isin(*CAPTURE_TYPES)
    companions = records.filter(~is_capture).select("record_id")
    captures = records.filter(is_capture).select(
        col("record_id").alias("other"), col("record_id").alias("capture_id")
    )
    companion_links = skew_join(links, companions, "record_id", "left_semi")
    resolved = materialize(
        skew_join(companion_links, captures, "other", "left").distinct()
    )
    direct = resolved.filter(col("capture_id").isNotNull()).select(
        "record_id", "capture_id"
    )
    unresolved = materialize(
        resolved.filter(col("capture_id").isNull()).drop("capture_id")
    )
    endpoint_ids = unresolved.select(
        explode(array("record_id", "other")).alias("record_id")
    ).distinct()
    first_capture = F.min("capture_id").alias("capture_id")
    endpoint_captures = skew_join(direct, endpoint_ids, "record_id", "left_semi")
    capture_lookup = endpoint_captures.groupBy("record_id").agg(first_capture)
    unassigned = skew_join(unresolved, capture_lookup, "record_id", "left_anti")
    indirect = skew_join(
        unassigned, capture_lookup.toDF("other", "capture_id"), "other"
    )
    return direct.union(materialize(indirect.groupBy("record_id").agg(first_capture)))


def _split_large_captures(assignments: DataFrame, records_per_row: int) -> DataFrame:
    oversized = (
        assignments.groupBy("capture_id").count().filter(col("count") > records_per_row)
    )
    part = pmod(xxhash64("record_id"), ceil(col("count") / records_per_row))
    return skew_join(assignments, oversized, "capture_id", "left").select(
        *assignments.columns, part.alias("part")
    )
