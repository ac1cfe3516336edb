"""Run streaming queries, applying each micro-batch to the published tables exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from spendlens.sources.files import HadoopFileSystem
from spendlens.sources.output import Output, Release
from spendlens.sources.schemas import DECLARED_TABLES
from spendlens.sources.scratch import materialize, scratch_scope
from spendlens.sources.tables import Folders, locate_table

# Sentinel batch id for a release published before the first micro-batch.
BEFORE_FIRST_BATCH = -1

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# The session config is shared across threads, so queries must start one at a time.
_query_start_lock = Lock()

BatchWriter = Callable[[DataFrame, Release], None]


def read_stream(
    spark: SparkSession, source: Folders, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's existing and new Parquet files as a stream with the declared schema."""
    location = locate_table(spark, source, name)
    if location.file_format != "parquet" or len(location.paths) != 1:
        raise ValueError(
            f"{name} must be one Parquet file or folder to be read as a stream"
        )
    path = location.paths[0]
    if not HadoopFileSystem(spark, path).is_folder(path):
        # The file source accepts a folder or a glob, but not a single file path.
        folder, file_name = path.rsplit("/", 1)
        path = f"{folder}/{{{file_name}}}"
    # The default maxFileAge would ignore files over a week older than the latest one seen.
    reader = spark.readStream.schema(DECLARED_TABLES[name].schema).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path).select(DECLARED_TABLES[name].columns)


def run_foreach_batch(
    stream: DataFrame, output: Output, write_batch: BatchWriter, interval: str | None
) -> None:
    """Call ``write_batch`` on each micro-batch's new or updated rows, with one release per batch.

    Each release records its batch id, so batches replayed after a restart are skipped. The batch
    is materialized first: this evaluates the stream's state exactly once, however often
    ``write_batch`` reads it, and gives the optimizer accurate size statistics.
    """
    spark = output.spark

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            materialized_df = materialize(batch_df, spark)
            if output.stamp is None or batch_id > output.stamp:
                with output.release(batch_id) as release:
                    write_batch(materialized_df, release)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _query_start_lock, _apply_default_conf(spark, _STATE_STORE_CONF):
        query = (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{output.root}/checkpoint")
            .foreachBatch(publish_batch)
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if output.stamp is None:
        publish_batch(spark.createDataFrame([], stream.schema), BEFORE_FIRST_BATCH)


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session config keys. A query copies them on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
