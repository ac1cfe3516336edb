"""Lossless reading and writing of tables as CSV in the exchange dialect."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_position,
    assert_true,
    col,
    concat_ws,
    format_string,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    split,
    struct,
    transform,
    when,
)

from spendlens.functions import csv_dialect
from spendlens.functions.flags import null_to_false
from spendlens.sources.csv_records import read_lines
from spendlens.sources.files import HadoopFileSystem
from spendlens.sources.schemas import TEXT, Field, Table

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_POSITION_BITS = 33
_SUCCESS_MARKER_CONF_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def parse_lines(
    lines_df: DataFrame, table: Table, *, fill_defaults: bool = False
) -> DataFrame:
    """Parse CSV lines, adding a ``readable`` flag and the typed columns of ``table``.

    Each ``line_text`` is parsed against its own ``header_line``, so files may reorder or omit
    columns. An omitted column is null, or its declared default with ``fill_defaults``. A line is
    unreadable, and all its columns null, if its quoting is malformed, its header has a duplicate
    or unknown column, it has the wrong number of fields, or a number or date fails to parse.
    """
    header_names = col("_names")
    fields = col("_fields")
    raw_values = col("_texts")
    schema_cols = lit(table.columns)
    is_canonical_header = col("header_line") == ",".join(table.columns)
    is_valid_header = is_canonical_header | (
        size(array_intersect(header_names, schema_cols)) == size(header_names)
    )
    ordered_fields = when(is_canonical_header, fields).otherwise(
        transform(
            schema_cols,
            lambda name: get(
                fields, array_position(header_names, name).cast("int") - 1
            ),
        )
    )
    typed_cols = {
        field.name: csv_dialect.parse_typed_value(
            get(raw_values, position), field.data_type
        )
        for position, field in enumerate(table.fields)
    }
    parse_failures = [
        get(raw_values, position).isNotNull() & col(field.name).isNull()
        for position, field in enumerate(table.fields)
        if field.data_type != TEXT
    ]
    matches_header = null_to_false(
        is_valid_header & (size(fields) == size(header_names))
    )

    def build_output_column(field: Field) -> Column:
        value = col(field.name)
        if fill_defaults and field.default is not None:
            value = when(array_contains(header_names, field.name), value).otherwise(
                field.default
            )
        return when(col("readable"), value).alias(field.name)

    parsed_df = (
        lines_df.withColumn("_names", split("header_line", ","))
        .withColumn("_fields", csv_dialect.split_record(col("line_text")))
        .withColumn("_texts", ordered_fields)
        .withColumns(typed_cols)
        .withColumn("readable", matches_header & ~reduce(or_, parse_failures))
    )
    # Emit the columns through a generator, or predicate pushdown would duplicate the parsing logic.
    output_struct = struct("readable", *map(build_output_column, table.fields))
    return parsed_df.select(*lines_df.columns, inline(array(output_struct)))


def read_csv(spark: SparkSession, paths: Sequence[str], table: Table) -> DataFrame:
    """Read a table from CSV files. A malformed line fails the job with an error naming its file."""
    parsed_df = parse_lines(read_lines(spark, {table.name: paths}), table)
    error_message = format_string("Unreadable line in %s: %s", "file_name", "line_text")
    return parsed_df.filter(assert_true("readable", error_message).isNull()).select(
        table.columns
    )


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` to a new folder of UTF-8 files, each with a header and CRLF line endings.

    Each partition becomes one file, without a shuffle, with the header prepended to its first row.
    A leading placeholder row ensures that a header is written even for an empty table.
    """
    placeholder_df = rows.sparkSession.range(0, 1, 1, 1).select(
        lit(None).cast("string").alias("record")
    )
    records_df = placeholder_df.union(
        rows.select(csv_dialect.render_record(rows.schema))
    )
    header = when(_position_in_partition() == 0, ",".join(rows.columns))
    text_df = records_df.select(concat_ws(csv_dialect.LINE_END, header, "record"))
    # Skip the _SUCCESS marker, so that tools reading every file in the folder see only data.
    writer = text_df.write.option("maxRecordsPerFile", 0).option(
        _SUCCESS_MARKER_CONF_KEY, False
    )
    writer.text(folder, compression="none", lineSep=csv_dialect.LINE_END)
    HadoopFileSystem(rows.sparkSession, folder).change_suffixes(folder, ".txt", ".csv")


def _position_in_partition() -> Column:
    return monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1)
