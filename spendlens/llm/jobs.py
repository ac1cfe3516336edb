"""Jobs that run each corpus operator on a directory of Parquet tables with production settings.

The input tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Jobs return audit reports in which
large outputs are replaced by digests.
"""

import os
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    sort_array,
    transform,
)

from spendlens.llm import packing, ppm, secret_scan, unigram, url_rules
from spendlens.llm.decontamination import find_contamination
from spendlens.llm.html_text import extract_text
from spendlens.llm.identity import identity_key
from spendlens.llm.quality import assess_quality, train_quality_model
from spendlens.llm.sharding import assign_shards
from spendlens.llm.simhash import near_duplicate_groups
from spendlens.llm.tokens import tokenize_into_pieces
from spendlens.scaling.joins import skew_join

SEQUENCE_TOKENS = 1024
END_ID = 2
TOKENIZER_NAME = "byte_bpe_50k.json"

# Site allowlist and blocklist entries: (host, path, verdict).
SITES = (
    ("net", "/", url_rules.BLOCK),
    ("example.net", "/en/", url_rules.ALLOW),
    ("example.com", "/de/", url_rules.BLOCK),
    ("org", "/fr/", url_rules.ALLOW),
)

# DuckDB reference query for ``contamination_report``.
CONTAMINATION_REPORT_SQL = (
    resources.files(__package__) / "sql/contamination_report.sql"
).read_text()

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a Parquet table from ``source``, and lower the session's Arrow batch size if unset.

    By default a batch holds 10,000 documents, and an executor keeps several copies of it.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")
    return spark.read.parquet(f"{source}/{name}.parquet")


def tokenized(documents_df: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize into pieces with ``ids_crc32``. The default tokenizer is in ``$TOKENIZER_DIR``."""
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces_df = tokenize_into_pieces(
        documents_df, tokenizer_file, capacity=SEQUENCE_TOKENS, end_id=END_ID
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


def packing_plan(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    pieces_df = tokenized(read_table(spark, source, "documents"), tokenizer_file)
    return packing.pack(pieces_df.drop("ids"), SEQUENCE_TOKENS)


def shard_plan(spark: SparkSession, source: str, shards: int = 8) -> DataFrame:
    """Return each document's shard, slot, size and checksum.

    ``law`` is the balancing strategy: shards are balanced by row count. Adding a shard requires a
    full reshard, so ``grown_shard`` is always null.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    digests_df = read_table(spark, source, "documents").select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        "source",
    )
    return assign_shards(digests_df, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    documents_df = read_table(spark, source, "documents")
    return near_duplicate_groups(documents_df, shingle_words=3, max_distance=3).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page URL using the site list, falling back to rules mined from labels.

    Pages are joined to labels on the document id at the end of the URL path. A page is bad if its
    document is labelled low quality or toxic.
    """
    pages_df = read_table(spark, source, "pages").select("page_id", "url")
    doc_id = regexp_extract(
        url_rules.extract_path(col("url")), r"/([0-9]++)[^0-9]*+$", 1
    )
    labelled_df = skew_join(
        pages_df.withColumn("doc_id", doc_id.try_cast("bigint")),
        read_table(spark, source, "labels").select("doc_id", "quality", "toxic"),
        "doc_id",
    ).select("url", ((col("quality") == 0) | (col("toxic") == 1)).alias("is_bad"))
    sites_df = spark.createDataFrame(
        pa.table(list(zip(*SITES)), names=["host", "path", "verdict"])
    )
    return url_rules.classify_urls(
        pages_df, sites_df, url_rules.mine_rules(labelled_df)
    ).drop("url")


def quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules and the classifier."""
    documents_df = read_table(spark, source, "documents")
    model = train_quality_model(documents_df, read_table(spark, source, "labels"))
    return assess_quality(documents_df, model)


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the visible text of each page."""
    return extract_text(
        read_table(spark, source, "pages").select("page_id", "url", "html")
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probability under a byte PPM model and a word unigram baseline.

    Both are trained on the same 6/7 split of the documents; the rest are flagged ``held_out``.
    """
    documents_df = read_table(spark, source, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    train_df = documents_df.filter(~is_held_out)
    unigram_scores_df = unigram.unigram_scores(
        documents_df, unigram.count_words(train_df)
    )
    ppm_scores_df = (
        ppm.ppm_scores(documents_df, ppm.train_ppm(train_df))
        .groupBy(identity_key().alias("document"))
        .agg(
            F.min("score").alias("score"), F.min("bits_per_byte").alias("bits_per_byte")
        )
    )
    return (
        unigram_scores_df.withColumnRenamed("score", "base_score")
        .join(ppm_scores_df, identity_key() == col("document"))
        .select(
            "doc_id",
            is_held_out.alias("held_out"),
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "bits_per_byte",
        )
    )


def contamination_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and digest of the matched items."""
    contamination_df = find_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    sorted_items = sort_array(col("items").cast("array<string>"))
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join(sorted_items, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def secrets_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the pattern matches."""
    pattern_kinds = [pattern.kind for pattern in secret_scan.PATTERNS]

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return secret_scan.find_secrets(read_table(spark, source, "documents")).select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_secrets(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )
