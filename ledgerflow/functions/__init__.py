"""Column expressions: parsing, enrichment, formatting and ids.

Each function takes and returns a ``Column`` and is built from Spark's
built-in functions only, so it stays inside whole-stage code generation.
"""

from ledgerflow.functions.amounts import (
    format_plain,
    format_rupees,
    is_budget_amount_text,
    parse_amount,
)
from ledgerflow.functions.dates import (
    classify_budget_period,
    date_parts,
    format_ledger_date,
    month_label,
    month_start,
    parse_ledger_date,
    parse_period_key,
    parse_statement_date,
    trailing_month_ranges,
)
from ledgerflow.functions.descriptions import (
    classify_payment_method,
    extract_account_name,
    extract_txn_id,
)
from ledgerflow.functions.ids import manual_txn_id, surrogate_txn_id
from ledgerflow.functions.text import normalize_category, strip_outer

__all__ = [
    "classify_payment_method",
    "extract_account_name",
    "extract_txn_id",
    "format_ledger_date",
    "format_plain",
    "format_rupees",
    "is_budget_amount_text",
    "manual_txn_id",
    "month_label",
    "month_start",
    "parse_amount",
    "parse_ledger_date",
    "parse_period_key",
    "parse_statement_date",
    "strip_outer",
    "surrogate_txn_id",
    "trailing_month_ranges",
]
