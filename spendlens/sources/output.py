"""Publishing a job's tables atomically.

A job writes to its own folder under ``runs/`` and then commits a numbered manifest under
``releases/`` that lists the folders of every current table::

    output/runs/000000000002-5f3a9c1e/shelfware/part-...
    output/releases/000000000002.json

Readers use the latest manifest. Nothing is overwritten, so a job that fails at any point leaves
the previous release intact and is always safe to rerun. Only one job at a time may write to an
output folder.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from copy import deepcopy
from functools import partial
from itertools import count
from os import PathLike, fspath
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from spendlens.scaling.picking import get_last_row_per_key
from spendlens.session import run_concurrently
from spendlens.sources.files import HadoopFileSystem
from spendlens.sources.scratch import new_scratch_path, scratch_scope

Folder = str | PathLike

# The number of same-tier partitions of an incremental table that are compacted into one.
MERGE_WIDTH = 16

_DEFAULT_PARTITION = "all"
_RELEASE = "_release"


class Output:
    """A versioned output folder. Defaults to a new path in the shared checkpoint directory.

    ``stamp`` is the tag recorded by the latest release, such as an identifier of its input.
    """

    def __init__(self, spark: SparkSession, folder: Folder | None = None):
        folder = new_scratch_path(spark, "output") if folder is None else fspath(folder)
        self.spark = spark
        self.files = HadoopFileSystem(spark, folder)
        self.root = self.files.absolute(folder)
        latest_manifest_name = self.files.last_match(f"{self.root}/releases/*.json")
        self._manifest = (
            json.loads(
                self.files.read_text(f"{self.root}/releases/{latest_manifest_name}")
            )
            if latest_manifest_name
            else {"number": 0, "stamp": None, "tables": {}}
        )

    def __contains__(self, name: str) -> bool:
        return name in self._manifest["tables"]

    def __iter__(self) -> Iterator[str]:
        """Iterate over the names of directly readable tables, excluding internal change logs."""
        tables = self._manifest["tables"]
        return iter(sorted(name for name in tables if not tables[name].get("keys")))

    @property
    def stamp(self) -> str | int | None:
        return self._manifest["stamp"]

    def file_format(self, name: str) -> str:
        return self._entry(name)["format"]

    def parts(self, name: str) -> list[str]:
        """Return a table's partition labels, or an empty list if the table does not exist."""
        return list(self._entry(name)["parts"]) if name in self else []

    def folders(self, name: str, partitions: list[str] | None = None) -> list[str]:
        """Return a table's current data folders, optionally limited to ``partitions``."""
        paths = self._entry(name)["parts"]
        return [
            f"{self.root}/{paths[label]}"
            for label in partitions or paths
            if paths[label]
        ]

    def read(self, name: str, partitions: list[str] | None = None) -> DataFrame:
        """Read the current rows of a Parquet table, optionally limited to ``partitions``."""
        df = self.scan(name, partitions)
        keys = self._entry(name).get("keys")
        if keys and len(self.folders(name, partitions)) > 1:
            df = get_last_row_per_key(df, keys, [_RELEASE])
        return df.drop(_RELEASE)

    def scan(self, name: str, partitions: list[str] | None = None) -> DataFrame:
        """Read the rows as stored, including those superseded by a later batch."""
        schema = StructType.fromJson(self._entry(name)["schema"])
        return self.spark.read.schema(schema).parquet(*self.folders(name, partitions))

    def superseded(self) -> list[str]:
        """List table folders unreferenced by the current release, for a retention job to expire."""
        referenced_paths = {
            "/".join(path.split("/")[:3])
            for table in self._manifest["tables"].values()
            for path in table["parts"].values()
            if path
        }
        next_run_prefix = f"runs/{self._manifest['number'] + 1:012d}"
        return [
            folder
            for folder in self.files.matches(f"{self.root}/runs/*/*")
            if (path := folder.removeprefix(f"{self.root}/")) < next_run_prefix
            and path not in referenced_paths
        ]

    @contextmanager
    def release(self, stamp: str | int | None = None) -> Iterator["Release"]:
        """Commit the block's writes atomically if it succeeds. Other tables are unchanged."""
        number = self._manifest["number"] + 1
        release = Release(self, number, self._manifest["tables"])
        with scratch_scope(self.spark):
            yield release
        manifest = {"number": number, "stamp": stamp, "tables": release.tables}
        self.files.create_text(
            f"{self.root}/releases/{number:012d}.json", json.dumps(manifest)
        )
        self._manifest = manifest

    def _entry(self, name: str) -> dict:
        if name not in self:
            raise FileNotFoundError(
                f"No table {name} has been published in {self.root}"
            )
        return self._manifest["tables"][name]


class Release:
    """The staged writes of one run.

    ``replace``, ``replace_all`` and ``append`` return the written data for later steps to reuse.
    """

    def __init__(self, output: Output, number: int, tables: dict[str, dict]):
        self._output = output
        self._number = number
        self._run = f"runs/{number:012d}-{uuid4().hex[:8]}"
        self.tables = deepcopy(tables)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the entire table with ``df``."""
        self.tables.pop(name, None)
        return self.append(name, df, _DEFAULT_PARTITION)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several independent tables concurrently."""
        writes = {name: partial(self.replace, name, df) for name, df in tables.items()}
        return run_concurrently(self._output.spark, writes)

    def append(self, name: str, df: DataFrame, label: str) -> DataFrame:
        """Add ``df`` as partition ``label``. Reusing a label replaces it, avoiding duplicates."""
        df.write.parquet(self._folder(name))
        self._record(name, df.schema, {label: f"{self._run}/{name}"})
        return self._output.spark.read.schema(df.schema).parquet(self._folder(name))

    def append_parts(
        self, name: str, df: DataFrame, partition_col: Column, labels: Iterable[str]
    ) -> None:
        """Like ``append`` for many partitions in one pass; ``partition_col`` labels each row."""
        df.withColumn("part", partition_col).write.partitionBy("part").parquet(
            self._folder(name)
        )
        partition_paths = {}
        for label in labels:
            has_rows = self._output.files.exists(f"{self._folder(name)}/part={label}")
            partition_paths[label] = (
                f"{self._run}/{name}/part={label}" if has_rows else None
            )
        self._record(name, df.schema, partition_paths)

    def upsert(
        self, name: str, df: DataFrame, keys: list[str], partition_col: Column
    ) -> None:
        """Upsert ``df`` by ``keys``, rewriting only the affected partitions.

        ``partition_col`` must be determined by the keys and have low cardinality, such as a year.
        """
        labels = [
            label
            for [label] in df.select(partition_col.cast("string")).distinct().collect()
        ]
        affected_labels = [
            label for label in labels if label in self._output.parts(name)
        ]
        if affected_labels:
            df = df.unionByName(
                self._output.read(name, affected_labels).join(df, keys, "left_anti")
            )
        self.append_parts(name, df, partition_col, labels)

    def accumulate(
        self, name: str, df: DataFrame, keys: list[str] | None = None
    ) -> None:
        """Append a batch to an incremental table, with tiered compaction.

        Usually only the new rows are written. When a tier fills up, its partitions are compacted
        into one partition of the next tier, which keeps the partition count low.

        With ``keys`` the table is a change log for a job's internal state: new rows supersede
        earlier ones with the same keys, but only when read through ``Output.read``.
        """
        labels_to_compact: list[str] = []
        for tier in count():
            tier_labels = [
                label
                for label in self._output.parts(name)
                if label.startswith(f"tier {tier} ")
            ]
            if len(tier_labels) + 1 < MERGE_WIDTH:
                break
            labels_to_compact += tier_labels
        df = df.withColumn(_RELEASE, lit(self._number)) if keys else df
        if labels_to_compact:
            df = df.unionByName(
                self._output.scan(name, labels_to_compact), allowMissingColumns=True
            )
            df = get_last_row_per_key(df, keys, [_RELEASE]) if keys else df
        self.append(name, df, f"tier {tier} from release {self._number}")
        for label in labels_to_compact:
            del self.tables[name]["parts"][label]
        self.tables[name]["keys"] = keys

    def reserve(self, name: str, file_format: str) -> str:
        """Register a table in another file format and return the folder for the caller to write."""
        self.tables[name] = {
            "format": file_format,
            "parts": {_DEFAULT_PARTITION: f"{self._run}/{name}"},
        }
        return self._folder(name)

    def _folder(self, name: str) -> str:
        return f"{self._output.root}/{self._run}/{name}"

    def _record(
        self, name: str, schema: StructType, partition_paths: Mapping[str, str | None]
    ) -> None:
        existing_paths = self.tables.get(name, {}).get("parts", {})
        self.tables[name] = {
            "format": "parquet",
            "parts": {**existing_paths, **partition_paths},
            "schema": schema.jsonValue(),
        }


def publish_idempotently(
    output: Output, stamp: str, build_tables: Callable[[], Mapping[str, DataFrame]]
) -> dict[str, DataFrame]:
    """Publish the result of ``build_tables``, unless the current release already has ``stamp``."""
    if output.stamp != stamp:
        with output.release(stamp) as release:
            release.replace_all(build_tables())
    return {name: output.read(name) for name in output}
