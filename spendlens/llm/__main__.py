"""CLI for writing corpus reports: ``python -m spendlens.llm REPORT SOURCE OUTPUT``."""

import argparse
from collections.abc import Sequence

from spendlens import start_session
from spendlens.llm import jobs
from spendlens.sources.scratch import scratch_scope

REPORTS = {
    report.__name__: report
    for report in (
        jobs.contamination_report,
        jobs.language_model_scores,
        jobs.packing_plan,
        jobs.page_texts,
        jobs.quality_report,
        jobs.secrets_report,
        jobs.shard_plan,
        jobs.simhash_groups,
        jobs.url_verdicts,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="spendlens.llm", description="Corpus reports on Spark."
    )
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument("source", help="a folder of Parquet tables")
    parser.add_argument("output", help="a new folder for the report, in Parquet")
    options = parser.parse_args(argv)
    spark = start_session(f"spendlens {options.report}")
    with scratch_scope(spark):
        REPORTS[options.report](spark, options.source).write.parquet(options.output)


if __name__ == "__main__":
    main()
