"""Reading CSV records across input splits, with support for multiline quoted fields.

A line *opens* a multiline record if it ends inside a quoted field. The record extends to the next
line that does not stay inside quotes. If that line closes it properly and the total field count
matches the header, the lines are merged into one record. Otherwise the opening line is malformed:
it is emitted on its own and parsing resumes at the next line, so no other lines are lost.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    when,
)

from spendlens.functions import csv_dialect
from spendlens.scaling.joins import union_all
from spendlens.scaling.running import (
    MAX,
    MIN,
    RANGE_PARTITION_COL,
    SUM,
    with_running_aggregate,
)
from spendlens.sources.schemas import EXPORT_LINES
from spendlens.sources.scratch import materialize

_FILE_WINDOW_ARGS = {"keys": ["file_name"], "order": ["line_id"]}


def read_lines(spark: SparkSession, paths: Mapping[str, Sequence[str]]) -> DataFrame:
    """Read each table's CSV records, excluding headers, with the ``export_lines`` schema."""
    return (
        read_records(spark, paths)
        .filter(~col("is_header"))
        .select(EXPORT_LINES.columns)
    )


def read_records(spark: SparkSession, paths: Mapping[str, Sequence[str]]) -> DataFrame:
    """Like ``read_lines``, but include each file's header line, flagged by ``is_header``.

    ``line_id`` increases in read order.
    """
    lines_df = _read_numbered_lines(spark, paths)
    metadata_cols = ["line_id", "table_name", "file_name", "header_line", "is_header"]
    records_df = lines_df.select(*metadata_cols, "value")
    if not lines_df.filter("opens").isEmpty():
        line_to_record_df = materialize(
            _find_multiline_records(lines_df).select(
                explode(sequence("line_id", "last")).alias("line_id"),
                col("line_id").alias("first"),
            )
        )
        sorted_lines = sort_array(collect_list(struct("line_id", "value")))
        multiline_df = (
            records_df.join(line_to_record_df, "line_id")
            .groupBy("first", *metadata_cols[1:])
            .agg(array_join(sorted_lines.value, "\n"))
        )
        records_df = records_df.join(line_to_record_df, "line_id", "left_anti").union(
            multiline_df
        )
    return records_df.select(
        *metadata_cols, _strip_trailing_cr("value").alias("line_text")
    )


def _read_numbered_lines(
    spark: SparkSession, paths: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Read all physical lines and assign each a consecutive ``line_id``.

    The lines are materialized to keep their input splits stable.
    """
    text_df = union_all(
        spark.read.text(list(files), lineSep="\n").select(
            lit(name).alias("table_name"),
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias(RANGE_PARTITION_COL),
            "value",
        )
        for name, files in paths.items()
    )
    opens_record = col("value").contains('"') & csv_dialect.ends_inside_quotes(
        col("value")
    )
    lines_df = materialize(
        text_df.withColumns(
            {"place": monotonically_increasing_id(), "opens": opens_record}
        )
    )
    # These windows process only one row per input split.
    file_window = Window.partitionBy("file_name").orderBy(RANGE_PARTITION_COL)
    split_offset = F.sum("lines").over(
        Window.orderBy("file_name", RANGE_PARTITION_COL)
    ) - col("lines")
    splits_df = materialize(
        lines_df.groupBy("file_name", RANGE_PARTITION_COL)
        .agg(
            count("*").alias("lines"),
            F.min("place").alias("first_place"),
            min_by("value", "place").alias("first_line"),
        )
        .select(
            "file_name",
            RANGE_PARTITION_COL,
            "first_place",
            split_offset.alias("earlier_lines"),
            _strip_trailing_cr(first("first_line").over(file_window)).alias(
                "header_line"
            ),
        )
    )
    index_in_split = col("place") - col("first_place")
    return lines_df.join(splits_df, ["file_name", RANGE_PARTITION_COL]).withColumns(
        {
            "line_id": col("earlier_lines") + index_in_split,
            "is_header": (col(RANGE_PARTITION_COL) == 0) & (index_in_split == 0),
        }
    )


def _find_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Return the first (``line_id``) and ``last`` line ID of each multiline record.

    A line such as a lone quote could both close one record and open another. In a chain of such
    overlapping candidates, the first consumes the second's opening line, so only every other
    candidate is kept.
    """
    candidates_df = materialize(_find_multiline_candidates(lines_df))
    closing_lines_df = candidates_df.select(
        col("last").alias("line_id"), lit(True).alias("also_closes")
    )
    chain_start_id = when(col("also_closes").isNull(), col("line_id"))
    chained_df = with_running_aggregate(
        candidates_df.join(closing_lines_df, "line_id", "left"),
        "chain",
        MAX,
        chain_start_id,
        **_FILE_WINDOW_ARGS
    ).withColumn("chain", coalesce(chain_start_id, "chain"))
    indexed_df = with_running_aggregate(
        chained_df, "before", SUM, lit(1), keys=["chain"], order=["line_id"]
    )
    return indexed_df.filter(coalesce("before", lit(0)) % 2 == 0)


def _find_multiline_candidates(lines_df: DataFrame) -> DataFrame:
    """Return the opening lines that have a valid closing line, with its ID in ``last``.

    Only lines containing a quote need to be checked.
    """
    line = _strip_trailing_cr("value")
    continuation = concat(lit('"'), line)
    missing_delimiters = csv_dialect.count_delimiters(
        col("header_line")
    ) - csv_dialect.count_delimiters(line)
    quoted_lines_df = lines_df.filter(
        col("value").contains('"') & ~col("is_header")
    ).select(
        "file_name",
        RANGE_PARTITION_COL,
        "line_id",
        "opens",
        csv_dialect.ends_inside_quotes(continuation).alias("stays_open"),
        csv_dialect.is_valid_record(continuation).alias("closes"),
        csv_dialect.count_delimiters(continuation).alias("added"),
        missing_delimiters.alias("lacking"),
    )
    delimiter_counts_df = materialize(
        with_running_aggregate(
            quoted_lines_df, "earlier", SUM, col("added"), **_FILE_WINDOW_ARGS
        )
        .filter(~col("stays_open"))
        .withColumn("tally", coalesce("earlier", lit(0)) + col("added"))
    )
    end_line = struct("line_id", "closes", "tally")
    is_complete = col("next.closes") & (
        col("next.tally") - col("tally") == col("lacking")
    )
    return (
        with_running_aggregate(
            delimiter_counts_df,
            "next",
            MIN,
            end_line,
            backwards=True,
            **_FILE_WINDOW_ARGS
        )
        .filter(col("opens") & is_complete)
        .select(
            "file_name",
            RANGE_PARTITION_COL,
            "line_id",
            col("next.line_id").alias("last"),
        )
    )


def _strip_trailing_cr(column: Column | str) -> Column:
    return regexp_replace(column, r"\r\z", "")
