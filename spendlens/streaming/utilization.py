"""Current utilization per license, updated from snapshots that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from spendlens.functions.flags import null_to_false, is_active
from spendlens.functions.money import to_money
from spendlens.operators.usage import SNAPSHOT_ORDER, is_underused, rightsizing_savings
from spendlens.sources.output import Folder, Output, Release
from spendlens.sources.tables import Folders, open_tables
from spendlens.streaming.runner import run_foreach_batch, read_stream

UTILIZATION_TABLE = "license_utilization"
READINGS_TABLE = "license_readings"


def stream_low_utilization(
    spark: SparkSession,
    source: Folders,
    output: Folder | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the latest utilization reading and potential savings for each active license.

    Readings are retained for all license ids, including unknown ones, and joined to the current
    licenses on every publish: after each micro-batch, and in a run that finds no new files.
    """
    target = Output(spark, output)

    def publish_utilization(readings: DataFrame, release: Release) -> None:
        licenses = open_tables(spark, source).software_licenses.filter(is_active())
        utilization = readings.join(licenses, "license_id").select(
            *readings.columns,
            null_to_false(is_underused()).alias("is_low"),
            to_money(rightsizing_savings()).alias("potential_annual_saving"),
        )
        release.replace(UTILIZATION_TABLE, utilization)

    def upsert_readings(updated_readings: DataFrame, release: Release) -> None:
        if READINGS_TABLE in target:
            updated_readings = updated_readings.union(
                target.read(READINGS_TABLE).join(
                    updated_readings, "license_id", "left_anti"
                )
            )
        publish_utilization(release.replace(READINGS_TABLE, updated_readings), release)

    latest_snapshot = F.max(struct(*SNAPSHOT_ORDER, "utilization_pct"))
    readings = (
        read_stream(spark, source, "license_usage_log", files_per_batch)
        .groupBy("license_id")
        .agg(
            count("*").alias("snapshot_count"),
            latest_snapshot.snapshot_date.alias("last_log_date"),
            latest_snapshot.utilization_pct.alias("utilization_pct"),
        )
    )
    last_batch_id = target.stamp
    run_foreach_batch(readings, target, upsert_readings, interval)
    if target.stamp == last_batch_id:
        with target.release(last_batch_id) as release:
            publish_utilization(target.read(READINGS_TABLE), release)
    return target.read(UTILIZATION_TABLE)
