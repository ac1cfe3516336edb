"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives the
optimizer accurate size statistics for broadcast decisions. It is deleted when the enclosing
``scratch_scope`` exits, or at application exit if there is no scope.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from spendlens.sources.files import HadoopFileSystem

_current_scope: ContextVar["Scope | None"] = ContextVar("current_scope", default=None)


class Scope:
    """Tracks the folders of the tables materialized inside one ``scratch_scope`` block."""

    def __init__(self, outer: "Scope | None"):
        self.folders: list[str] = []
        self._outer = outer

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` in the enclosing scope, so that the result outlives this one."""
        return _materialize(rows, rows.sparkSession, self._outer)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_get_scratch_root(spark).rstrip('/')}/spendlens/{prefix}-{uuid4().hex}"


def materialize(
    rows: DataFrame,
    spark: SparkSession | None = None,
    *,
    partition_by: str | None = None,
) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and read them back, using ``spark`` if given."""
    return _materialize(
        rows, spark or rows.sparkSession, _current_scope.get(), partition_by
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Scope]:
    """On exit, delete the tables that ``materialize`` created inside the block."""
    scope = Scope(_current_scope.get())
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        for folder in scope.folders:
            HadoopFileSystem(spark, folder).remove_tree(folder)


def _materialize(
    rows: DataFrame,
    spark: SparkSession,
    scope: Scope | None,
    partition_by: str | None = None,
) -> DataFrame:
    folder = new_scratch_path(spark, "scratch")
    if scope:
        scope.folders.append(folder)
    rows.write.parquet(folder, partitionBy=partition_by)
    if not scope:
        HadoopFileSystem(spark, folder).remove_tree_at_exit(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spendlens-"))
    return sc.getCheckpointDir()
