"""Manual-entry jobs: validation, ledger rows for accepted entries, and the append."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import manual as ops
from ledgerflow.plans.common import sql_parse_amount
from ledgerflow.sources import sinks
from ledgerflow.sources.tables import read_path, read_table
from ledgerflow.session import checkpointed

DEFAULT_MANUAL_BATCH = 2


def validate_manual_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reject reason (or null) for every hand-entered transaction."""
    return ops.validate_manual_entries(read_table(spark, data_dir, "manual_entries"))


def build_manual_transactions(
    spark: SparkSession, data_dir: str, batch_id: int = DEFAULT_MANUAL_BATCH
) -> DataFrame:
    """Accepted manual entries as ledger rows."""
    return ops.build_manual_transactions(read_table(spark, data_dir, "manual_entries"), batch_id)


def ingest_manual_entries(
    spark: SparkSession, data_dir: str, batch_id: int = DEFAULT_MANUAL_BATCH
) -> DataFrame:
    """Accepted manual entries whose id the user's ledger does not have yet."""
    return ops.ingest_manual_entries(
        read_table(spark, data_dir, "manual_entries"), read_table(spark, data_dir, "ledger"), batch_id
    )


def run_manual_ingest(
    spark: SparkSession,
    entries: DataFrame,
    ledger_path: str,
    quarantine_path: str,
    batch_id: int = DEFAULT_MANUAL_BATCH,
) -> int:
    """Quarantine rejected entries and append the accepted new ones to the ledger table.

    Returns the number of rows appended; a rerun appends nothing because
    ids depend only on the user and entry number. Each batch's rejected
    entries stay in a folder of their own under ``quarantine_path``.
    """
    ledger = read_path(spark, ledger_path, "ledger")
    added = checkpointed(ops.ingest_manual_entries(entries, ledger, batch_id), eager=True)
    ops.rejected_entries(entries).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
    count = added.count()
    if count:
        sinks.append_ledger(added, ledger_path)
    return count


_ENTRIES = f"""
SELECT *, CASE WHEN category = 'Other' THEN custom_category ELSE category END AS category_eff,
       {sql_parse_amount('amount_text')} AS amount
FROM (SELECT DISTINCT * FROM manual_entries) m
"""
_CHECKED = f"""
SELECT *, CASE
  WHEN txn_date IS NULL OR account_name IS NULL OR account_name = '' OR amount_text IS NULL
       OR amount_text = '' OR category_eff IS NULL OR category_eff = '' OR payment_method IS NULL
       OR payment_method = '' OR description IS NULL OR description = '' THEN 'missing_field'
  WHEN amount IS NULL THEN 'invalid_amount' END AS reject_reason
FROM ({_ENTRIES}) e
"""

VALIDATE_MANUAL_ENTRIES_SQL = f"""
SELECT username, row_no, category_eff, reject_reason FROM ({_CHECKED}) c
"""

BUILD_MANUAL_TRANSACTIONS_SQL = f"""
SELECT username, CAST({DEFAULT_MANUAL_BATCH} AS BIGINT) AS batch_id, 'manual' AS source_file, row_no,
       'man:' || sha256('v' || length(username) || ':' || username
                        || 'v' || length(CAST(row_no AS VARCHAR)) || ':' || CAST(row_no AS VARCHAR)) AS txn_id,
       txn_date, account_name, category_eff AS category, description,
       CASE WHEN txn_type = 'Debit' THEN amount END AS debit,
       CASE WHEN txn_type = 'Credit' THEN amount END AS credit,
       payment_method
FROM ({_CHECKED}) c WHERE reject_reason IS NULL
"""

INGEST_MANUAL_ENTRIES_SQL = f"""
SELECT b.* FROM ({BUILD_MANUAL_TRANSACTIONS_SQL}) b
WHERE NOT EXISTS (SELECT 1 FROM ledger l WHERE l.username = b.username AND l.txn_id = b.txn_id)
"""
