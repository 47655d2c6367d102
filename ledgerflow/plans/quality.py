"""Ledger health jobs: monthly cash flow, repeated ids, undated rows and cross-user estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import double_entries
from ledgerflow.operators import quality as ops
from ledgerflow.plans.common import SQL_DEDUP_LEDGER
from ledgerflow.sources.tables import read_table


def cash_flow_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits, debits, net and activity counts per user and month."""
    return ops.cash_flow_by_month(read_table(spark, data_dir, "ledger"))


def duplicate_txn_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids held by more than one ledger entry of a user."""
    return ops.duplicate_txn_ids(read_table(spark, data_dir, "ledger"))


def undated_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the rows left out of dated reports because their date is missing."""
    return ops.undated_rows_report(read_table(spark, data_dir, "ledger"))


def approx_distinct_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct counterparties paid per month."""
    return ops.approx_distinct_payees(read_table(spark, data_dir, "ledger"))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of single debits per month and category."""
    return ops.approx_spend_quantiles(read_table(spark, data_dir, "ledger"))


def find_double_entries(spark: SparkSession, data_dir: str, days: int = 3) -> DataFrame:
    """Hand-entered transactions and the imported rows that repeat them."""
    return double_entries.find_double_entries(read_table(spark, data_dir, "ledger"), days)


_L = f"({SQL_DEDUP_LEDGER})"

CASH_FLOW_BY_MONTH_SQL = f"""
SELECT username, CAST(date_trunc('month', txn_date) AS DATE) AS period,
       CAST(COALESCE(sum(credit), 0) AS BIGINT) AS credit,
       CAST(COALESCE(sum(debit), 0) AS BIGINT) AS debit,
       CAST(COALESCE(sum(credit), 0) - COALESCE(sum(debit), 0) AS BIGINT) AS net,
       count(*) AS txn_count,
       count(*) FILTER (WHERE category = 'Uncategorized') AS uncategorized_count,
       count(DISTINCT account_name) AS payees
FROM {_L} l WHERE txn_date IS NOT NULL GROUP BY 1, 2
"""

DUPLICATE_TXN_IDS_SQL = f"""
SELECT username, txn_id, count(*) AS entries, count(DISTINCT source_file) AS files,
       min(txn_date) AS first_date, max(txn_date) AS last_date,
       count(DISTINCT (txn_date, account_name, description, debit, credit)) = 1 AS same_content
FROM {_L} l GROUP BY 1, 2 HAVING count(*) >= 2
"""

UNDATED_ROWS_REPORT_SQL = f"""
SELECT username, count(*) FILTER (WHERE txn_date IS NULL) AS undated_rows,
       CAST(COALESCE(sum(debit) FILTER (WHERE txn_date IS NULL), 0) AS BIGINT) AS undated_debit,
       CAST(COALESCE(sum(credit) FILTER (WHERE txn_date IS NULL), 0) AS BIGINT) AS undated_credit,
       count(*) AS total_rows
FROM {_L} l GROUP BY 1 HAVING count(*) FILTER (WHERE txn_date IS NULL) > 0
"""
