"""Data quality checks for uniqueness, domain and foreign key constraints."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import gate, quality
from spendlens.scaling.joins import union_all
from spendlens.session import run_concurrently
from spendlens.sources.schemas import INBOX, STORED_TABLES
from spendlens.sources.tables import Source, open_tables


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicates in the primary keys and unique columns of the stored tables and the inbox."""
    tables = open_tables(spark, source)
    submissions = gate.distinct_submissions(tables.invoice_inbox)
    checks = {
        name: partial(quality.repeated_values, tables[name], spec)
        for name, spec in STORED_TABLES.items()
    }
    checks[INBOX.name] = partial(quality.repeated_values, submissions, INBOX)
    return union_all(run_concurrently(spark, checks).values())


def check_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Find not-null, enum, length and range violations in the stored tables and the inbox."""
    tables = open_tables(spark, source)
    violations = [
        quality.domain_violations(tables[name], spec)
        for name, spec in STORED_TABLES.items()
    ]
    # Deduplicate redelivered rows in the few violations; deduplicating the whole inbox costs more.
    return union_all(
        [*violations, quality.domain_violations(tables.invoice_inbox, INBOX).distinct()]
    )


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find orphaned foreign key values in the stored tables."""
    tables = open_tables(spark, source)
    return union_all(
        quality.orphan_keys(tables[name], spec, tables)
        for name, spec in STORED_TABLES.items()
        if spec.foreign_keys
    )
