"""Enrichment of bank descriptions: counterparty, payment method and transaction id.

Bank descriptions look like ``UPI/DR/<id>/<payee>/<note>``. The id is the
third ``/`` field and the payee the fourth. Card payments carry no payee and
are named after the card. All rules are plain column expressions, so they run
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import strip_outer

# Payment methods, as (substring of the upper-cased description, label). The
# first match wins, so the more specific CDM SERVICE CHARGES precedes CDM.
PAYMENT_METHOD_RULES = (
    ("UPI", "UPI"),
    ("CDM SERVICE CHARGES", "Service Charges"),
    ("CDM", "Money Transfer"),
    ("CHEQUE", "Cheque"),
    ("ATM", "ATM"),
    ("NEFT", "NEFT"),
    ("IMPS", "IMPS"),
)
# Card counterparties, as (substring of the upper-cased description, name).
CARD_ACCOUNT_RULES = (
    ("DEBIT CARD", "Debit Card"),
    ("CREDIT CARD", "Credit Card"),
)
UNKNOWN = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _field(description: Column, index: int) -> Column:
    """The 0-based ``/``-separated field, or null when the text has fewer fields."""
    return F.get(F.split(description, "/", -1), index)


def extract_account_name(c: Column | str) -> Column:
    """Counterparty name: card names first, else the stripped fourth field, else 'Unknown'."""
    d = _col(c)
    upper = F.upper(d)
    expr = None
    for needle, name in CARD_ACCOUNT_RULES:
        cond = upper.contains(needle)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.coalesce(strip_outer(_field(d, 3)), F.lit(UNKNOWN)))


def classify_payment_method(c: Column | str) -> Column:
    """First matching payment-method substring, ignoring case; 'Unknown' otherwise."""
    upper = F.upper(_col(c))
    expr = None
    for needle, label in PAYMENT_METHOD_RULES:
        cond = upper.contains(needle)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.coalesce(expr, F.lit(UNKNOWN))


def extract_txn_id(c: Column | str) -> Column:
    """Stripped third ``/`` field, possibly empty; null when there are fewer fields."""
    return strip_outer(_field(_col(c), 2))
