"""Locate the declared tables and read them with their declared schemas."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import cache, partial
from os import PathLike
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, lit, xxhash64

from spendlens.session import run_concurrently, warn_if_skew_join_disabled
from spendlens.sources.csv_files import read_csv
from spendlens.sources.csv_records import read_lines
from spendlens.sources.output import Folder, Output
from spendlens.sources.schemas import DECLARED_TABLES, STORED_TABLES, Table
from spendlens.sources.scratch import materialize

Folders = Folder | Sequence[Folder]

# Supported table suffixes in a source folder, mapped to their file formats.
_FORMAT_BY_SUFFIX = {".parquet": "parquet", ".csv": "csv"}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


class Tables:
    """Lazily loaded declared tables, accessible by attribute or key.

    ``Tables(spark.table)`` reads them from a catalog. Undeclared columns, such as partition
    columns, are dropped.
    """

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        rollups: Mapping[str, DataFrame] | None = None,
    ):
        self._open_table = cache(open_table)
        self._rollups = rollups or {}

    @classmethod
    def of(cls, **frames: DataFrame) -> "Tables":
        return cls(frames.__getitem__)

    def replacing(self, **frames: DataFrame) -> "Tables":
        """Return a copy with the given tables replaced."""
        rollups = None if "invoices" in frames else self._rollups
        return Tables(
            lambda name: frames[name] if name in frames else self[name], rollups
        )

    def with_rollups(self, rollups: Mapping[str, DataFrame]) -> "Tables":
        """Return a copy with invoice rollups, keyed by grain, for use by ``invoices_by``."""
        return Tables(self.__getitem__, rollups)

    def invoices_by(self, grain: str) -> DataFrame:
        """Return the invoice rollup for ``grain``, or the raw invoices if there is none."""
        return self._rollups[grain] if grain in self._rollups else self.invoices

    def __getitem__(self, name: str) -> DataFrame:
        df = self._open_table(name)
        declared_columns = [
            column for column in DECLARED_TABLES[name].columns if column in df.columns
        ]
        return df if df.columns == declared_columns else df.select(declared_columns)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in DECLARED_TABLES:
            raise AttributeError(name)
        return self[name]


Source = Folders | Tables


@dataclass(frozen=True)
class TableLocation:
    file_format: str
    paths: list[str]


def open_tables(
    spark: SparkSession, source: Source, *, verify: Iterable[str] = ()
) -> Tables:
    """Open the source tables, reading each from the first folder that contains it.

    Tables named in ``verify`` are validated eagerly for missing columns and type mismatches. Jobs
    do this before writing anything; without validation, a missing column is read as null.
    """
    warn_if_skew_join_disabled(spark)
    if isinstance(source, Tables):
        for name in verify:
            _validate_schema(source[name], DECLARED_TABLES[name])
        return source
    folders = _open_folders(spark, source)
    validated_tables = run_concurrently(
        spark,
        {
            name: partial(
                _read_validated_table, spark, _find_table(folders, name), name
            )
            for name in verify
        },
    )
    return Tables(
        lambda name: _read_table(spark, _find_table(folders, name), name)
    ).replacing(**validated_tables)


def locate_table(spark: SparkSession, source: Folders, name: str) -> TableLocation:
    """Locate a table published by a job or stored as NAME.parquet, NAME.csv or NAME/."""
    return _find_table(_open_folders(spark, source), name)


def read_source_csv_lines(spark: SparkSession, source: Folders) -> DataFrame:
    """Read the raw CSV lines of a source's stored tables, using the ``export_lines`` schema."""
    folders = _open_folders(spark, source)
    paths = {}
    for name in STORED_TABLES:
        with suppress(FileNotFoundError):
            location = _find_table(folders, name)
            if location.file_format == "csv":
                paths[name] = location.paths
    if not paths:
        raise FileNotFoundError(f"No CSV files of stored tables in {source}")
    return read_lines(spark, paths)


def is_read_from(output: Output, source: Source, name: str) -> bool:
    """Return whether the source table ``name`` resolves to the one published by ``output``."""
    if isinstance(source, Tables) or name not in output:
        return False
    return locate_table(output.spark, source, name).paths == output.folders(name)


def read_companion_table(
    spark: SparkSession, source: Source, name: str, companion: str
) -> DataFrame | None:
    """Read ``companion`` from the output that provides the source table ``name``, if present."""
    for folder in [] if isinstance(source, Tables) else _open_folders(spark, source):
        if companion in folder and is_read_from(folder, source, name):
            return folder.read(companion)
    return None


def compute_source_fingerprint(
    spark: SparkSession, source: Source, names: Iterable[str]
) -> str:
    """Hash the tables' file metadata to detect changes without reading file contents.

    Tables passed as DataFrames get a new fingerprint on every call.
    """
    if isinstance(source, Tables):
        return uuid4().hex
    folders = _open_folders(spark, source)
    paths = [path for name in names for path in _find_table(folders, name).paths]
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return listing.agg(F.hex(coalesce(digest, lit(0)))).first()[0]


def _open_folders(spark: SparkSession, source: Folders) -> list[Output]:
    folders = [source] if isinstance(source, (str, PathLike)) else source
    return [Output(spark, folder) for folder in folders]


def _find_table(folders: Sequence[Output], name: str) -> TableLocation:
    for folder in folders:
        if name in folder:
            return TableLocation(folder.file_format(name), folder.folders(name))
        path = f"{folder.root}/{name}"
        for suffix, file_format in _FORMAT_BY_SUFFIX.items():
            if folder.files.exists(path + suffix):
                return TableLocation(file_format, [path + suffix])
        if folder.files.exists(path):
            has_csv = folder.files.last_match(f"{path}/*.csv")
            return TableLocation("csv" if has_csv else "parquet", [path])
    raise FileNotFoundError(
        f"No table {name} in {', '.join(folder.root for folder in folders)}"
    )


def _read_table(spark: SparkSession, location: TableLocation, name: str) -> DataFrame:
    if location.file_format == "csv":
        return read_csv(spark, location.paths, DECLARED_TABLES[name])
    return spark.read.schema(DECLARED_TABLES[name].schema).parquet(*location.paths)


def _read_validated_table(
    spark: SparkSession, location: TableLocation, name: str
) -> DataFrame:
    """Read and validate a table: check Parquet footers, or parse CSV once and materialize it."""
    if location.file_format == "csv":
        return materialize(_read_table(spark, location, name))
    _validate_schema(
        spark.read.parquet(*location.paths, mergeSchema=True), DECLARED_TABLES[name]
    )
    return _read_table(spark, location, name)


def _validate_schema(df: DataFrame, table: Table) -> None:
    # Timestamps are treated as UTC, even when stored without a time zone.
    actual_types = {name: dtype.removesuffix("_ntz") for name, dtype in df.dtypes}
    mismatches = [
        f"{field.name} should be {expected_type} but is {actual_types.get(field.name, 'missing')}"
        for field in table.fields
        if actual_types.get(field.name)
        != (expected_type := field.data_type.simpleString())
    ]
    if mismatches:
        raise SchemaMismatchError(f"In {table.name}, " + "; ".join(mismatches))
