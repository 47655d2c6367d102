"""Hand-entered transactions: validate a batch of entries and turn accepted ones into ledger rows.

An entry needs an account, an amount, a category (the custom text when
Other was chosen), a payment method, a date and a description; a single
space counts as filled. The amount must then read as a number under the
statement amount grammar; zero and negative amounts pass. Accepted entries
get an id derived from the user and entry number, so replaying a batch
adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import parse_amount
from ledgerflow.functions.ids import manual_txn_id
from ledgerflow.functions.text import is_blank_or_null
from ledgerflow.operators.keyed import with_keys_of
from ledgerflow.schemas import LEDGER_COLUMNS
from ledgerflow.session import checkpointed

MANUAL_SOURCE = "manual"
OTHER = "Other"
REQUIRED_TEXT = ("account_name", "amount_text", "category_eff", "payment_method", "description")
ENTRY_KEY = ["username", "row_no"]


def check_manual_entries(entries: DataFrame) -> DataFrame:
    """Entries (once per user and entry number) with category_eff, amount and reject_reason.

    Entries sharing a user and entry number are whole copies (a resubmitted
    form), so the distinct rows are one per entry.
    """
    rows = entries.distinct()
    rows = rows.withColumn(
        "category_eff",
        F.when(F.col("category") == OTHER, F.col("custom_category")).otherwise(F.col("category")),
    ).withColumn("amount", parse_amount("amount_text"))
    missing = F.col("txn_date").isNull()
    for name in REQUIRED_TEXT:
        missing = missing | is_blank_or_null(name)
    reason = F.when(missing, F.lit("missing_field")).when(
        F.col("amount").isNull(), F.lit("invalid_amount")
    )
    return rows.withColumn("reject_reason", reason)


def validate_manual_entries(entries: DataFrame) -> DataFrame:
    """Reject reason per entry: missing_field, invalid_amount, or null when accepted."""
    return check_manual_entries(entries).select(
        "username", "row_no", "category_eff", "reject_reason"
    )


def rejected_entries(entries: DataFrame) -> DataFrame:
    """The quarantine: rejected entries with their reason."""
    return check_manual_entries(entries).where(F.col("reject_reason").isNotNull()).select(
        "username", "row_no", "reject_reason"
    )


def build_manual_transactions(entries: DataFrame, batch_id: int) -> DataFrame:
    """Accepted entries as ledger rows, the amount in debit or credit by transaction type."""
    accepted = check_manual_entries(entries).where(F.col("reject_reason").isNull())
    return accepted.select(
        "username",
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.lit(MANUAL_SOURCE).alias("source_file"),
        "row_no",
        manual_txn_id("username", "row_no").alias("txn_id"),
        "txn_date",
        "account_name",
        F.col("category_eff").alias("category"),
        "description",
        F.when(F.col("txn_type") == "Debit", F.col("amount")).alias("debit"),
        F.when(F.col("txn_type") == "Credit", F.col("amount")).alias("credit"),
        "payment_method",
    ).select(*LEDGER_COLUMNS)


def ingest_manual_entries(entries: DataFrame, ledger: DataFrame, batch_id: int) -> DataFrame:
    """The built rows whose id the user's ledger does not have yet.

    The ledger is reduced to the entries' ids before it is shuffled.
    """
    key = ["username", "txn_id"]
    built = checkpointed(build_manual_transactions(entries, batch_id))
    known = with_keys_of(ledger.select(*key), built, key, exactly=False).distinct()
    return built.join(known, key, "left_anti").select(*LEDGER_COLUMNS)
