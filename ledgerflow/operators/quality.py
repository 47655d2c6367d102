"""Ledger health and cross-user statistics: cash flow, repeated ids, undated rows and estimates.

Approximate figures use Spark's mergeable sketches (HyperLogLog++ for
distinct counts, Greenwald-Khanna summaries for quantiles), which aggregate
map-side and never gather a group's values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import month_start
from ledgerflow.functions.text import normalize_category
from ledgerflow.schemas import ARRIVAL_KEY
from ledgerflow.sources.tables import distinct_arrivals

UNCATEGORIZED = "Uncategorized"
# Relative standard deviation of the distinct-payee sketch: 1%, so a 5% error
# is five standard deviations away.
PAYEE_SKETCH_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def cash_flow_by_month(ledger: DataFrame) -> DataFrame:
    """Credits, debits, net, row count, Uncategorized count and distinct payees per user and month."""
    rows = distinct_arrivals(
        ledger.where(F.col("txn_date").isNotNull()).select(
            *ARRIVAL_KEY, "txn_date", "debit", "credit", "category", "account_name"
        )
    )
    credit = F.coalesce(F.sum("credit"), F.lit(0)).cast("bigint")
    debit = F.coalesce(F.sum("debit"), F.lit(0)).cast("bigint")
    return rows.groupBy("username", month_start("txn_date").alias("period")).agg(
        credit.alias("credit"),
        debit.alias("debit"),
        (credit - debit).alias("net"),
        F.count(F.lit(1)).alias("txn_count"),
        F.count(F.when(F.col("category") == F.lit(UNCATEGORIZED), 1)).alias("uncategorized_count"),
        F.countDistinct("account_name").alias("payees"),
    )


def duplicate_txn_ids(ledger: DataFrame) -> DataFrame:
    """Ids held by two or more arrival keys of a user, with their spread and agreement.

    Repeated ids are found from the narrow key columns first; only their
    rows carry the wide content columns into the second aggregation.
    """
    keys = distinct_arrivals(ledger.select(*ARRIVAL_KEY, "txn_id"))
    repeated = (
        keys.groupBy("username", "txn_id")
        .agg(F.count(F.lit(1)).alias("__entries"))
        .where(F.col("__entries") >= 2)
        .select("username", "txn_id")
    )
    rows = distinct_arrivals(
        ledger.join(repeated, ["username", "txn_id"], "left_semi").select(
            *ARRIVAL_KEY, "txn_id", "txn_date", "account_name", "description", "debit", "credit"
        )
    )
    content = F.struct("txn_date", "account_name", "description", "debit", "credit")
    grouped = rows.groupBy("username", "txn_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("source_file").alias("files"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
        F.min(content).alias("__lo"),
        F.max(content).alias("__hi"),
    )
    return grouped.where(F.col("entries") >= 2).select(
        "username",
        "txn_id",
        "entries",
        "files",
        "first_date",
        "last_date",
        F.col("__lo").eqNullSafe(F.col("__hi")).alias("same_content"),
    )


def undated_rows_report(ledger: DataFrame) -> DataFrame:
    """Per user with undated rows: how many, their debit and credit, and all rows."""
    rows = distinct_arrivals(ledger.select(*ARRIVAL_KEY, "txn_date", "debit", "credit"))
    undated = F.col("txn_date").isNull()
    report = rows.groupBy("username").agg(
        F.count(F.when(undated, 1)).alias("undated_rows"),
        F.coalesce(F.sum(F.when(undated, F.col("debit"))), F.lit(0)).cast("bigint").alias("undated_debit"),
        F.coalesce(F.sum(F.when(undated, F.col("credit"))), F.lit(0)).cast("bigint").alias("undated_credit"),
        F.count(F.lit(1)).alias("total_rows"),
    )
    return report.where(F.col("undated_rows") > 0)


def approx_distinct_payees(ledger: DataFrame) -> DataFrame:
    """Estimated distinct counterparties paid per month, across all users."""
    rows = ledger.where(
        (F.col("debit") > 0) & F.col("txn_date").isNotNull() & F.col("account_name").isNotNull()
    )
    return rows.groupBy(month_start("txn_date").alias("period")).agg(
        F.approx_count_distinct("account_name", rsd=PAYEE_SKETCH_RSD).cast("double").alias(
            "payees_estimate"
        )
    )


def approx_spend_quantiles(ledger: DataFrame) -> DataFrame:
    """Exact count and estimated median and 90th percentile of single debits per month and category."""
    rows = distinct_arrivals(
        ledger.where(
            (F.col("debit") > 0) & F.col("txn_date").isNotNull() & F.col("category").isNotNull()
        ).select(*ARRIVAL_KEY, "txn_date", "category", "debit")
    )
    quantiles = F.percentile_approx("debit", [0.5, 0.9], QUANTILE_ACCURACY)
    grouped = rows.groupBy(
        month_start("txn_date").alias("period"), normalize_category("category").alias("category")
    ).agg(F.count(F.lit(1)).alias("n"), quantiles.alias("__q"))
    return grouped.select(
        "period",
        "category",
        "n",
        F.col("__q")[0].cast("bigint").alias("p50"),
        F.col("__q")[1].cast("bigint").alias("p90"),
    )
