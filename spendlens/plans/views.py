"""Register the stored tables and three predefined views for ad hoc SQL."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators.spend import REVIEW_SUFFIX
from spendlens.operators.taxonomy import UNCLASSIFIED
from spendlens.plans import REPORTING_DATE, foundation, governance
from spendlens.sources.schemas import STORED_TABLES
from spendlens.sources.tables import Source, Tables, open_tables

DEPARTMENT_OVERVIEW_SQL = """
SELECT department_name,
       sum(invoices) AS invoice_count,
       CAST(coalesce(sum(spend), 0) AS DECIMAL(22, 2)) AS total_spend,
       count_if(is_unclassified) AS unclassified_count,
       sum(reviews) AS review_count,
       sum(alerts) AS alert_count
FROM (
    SELECT department_name, 1, amount_gross, it_tower = :unclassified, 0, 0
    FROM v_final_spend_analysis
    UNION ALL
    SELECT department_name, 0, NULL, false, 1, 0
    FROM v_master_it_spend
    WHERE endswith(final_category, :review_suffix)
    UNION ALL
    SELECT department_name, 0, NULL, false, 0, 1
    FROM v_contract_expiry_alerts
) AS entries (department_name, invoices, spend, is_unclassified, reviews, alerts)
GROUP BY department_name
"""


def create_views(spark: SparkSession, tables: Tables, as_of: date) -> None:
    """Create or replace temp views for the stored tables and the predefined reports."""
    views = {name: tables[name] for name in STORED_TABLES} | {
        "vendors": tables.it_vendors,
        "v_master_it_spend": foundation.master_spend_reviewed(spark, tables),
        "v_final_spend_analysis": foundation.classified_spend(spark, tables),
        "v_contract_expiry_alerts": governance.contract_expiry_alerts(
            spark, tables, as_of=as_of
        ),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def register_views(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORTING_DATE,
    sql: str | None = None
) -> DataFrame:
    """Register the temp views and run ``sql``, defaulting to the department overview query."""
    create_views(spark, open_tables(spark, source, verify=STORED_TABLES), as_of)
    if sql:
        return spark.sql(sql)
    query_params = {
        "unclassified": UNCLASSIFIED.it_tower,
        "review_suffix": REVIEW_SUFFIX,
    }
    return spark.sql(DEPARTMENT_OVERVIEW_SQL, args=query_params)
