"""From raw documents to packed training sequences, in five stages.

Each stage takes a SparkSession, the previous stage's output and the source table directory.
All stages except the last preserve the input columns. The first stage drops null, empty and very
short texts, and the second drops duplicate rows. Nulls in other columns pass through, and empty
input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from spendlens import start_session
from spendlens.llm.decontamination import drop_contaminated
from spendlens.llm.jobs import SEQUENCE_TOKENS, read_table, tokenized
from spendlens.llm.packing import pack
from spendlens.llm.quality import drop_low_quality, train_quality_model
from spendlens.llm.secret_scan import redact_secrets
from spendlens.llm.simhash import drop_near_duplicates
from spendlens.sources.scratch import scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents using quality rules and a classifier trained on the labelled source data."""
    training_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_low_quality(docs, train_quality_model(training_docs, labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` if the column exists."""
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and position in a packed sequence."""
    return pack(tokenized(docs), SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, storing each result in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope(spark) as scope:
            docs = scope.keep(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="a folder with documents, labels and benchmark in Parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces, in Parquet")
    options = parser.parse_args()
    run(start_session("corpus pipeline"), options.source).write.parquet(options.output)


if __name__ == "__main__":
    main()
