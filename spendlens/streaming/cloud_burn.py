"""Monthly cloud spend, updated incrementally as invoices are booked."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from spendlens.operators.finops import center_cloud_months
from spendlens.sources.output import Folder, Output, Release
from spendlens.sources.tables import Folders
from spendlens.streaming.runner import run_foreach_batch, read_stream

MONTHLY_TOTALS_TABLE = "cloud_burn"


def stream_cloud_burn(
    spark: SparkSession,
    source: Folders,
    output: Folder | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain monthly cloud spend per cost center; late invoices update their original month."""
    target = Output(spark, output)

    def upsert_totals(batch_df: DataFrame, release: Release) -> None:
        release.upsert(
            MONTHLY_TOTALS_TABLE, batch_df, ["cost_center_id", "month"], year("month")
        )

    invoices = read_stream(spark, source, "invoices", files_per_batch)
    run_foreach_batch(center_cloud_months(invoices), target, upsert_totals, interval)
    return target.read(MONTHLY_TOTALS_TABLE)
