"""Declared schemas of every table the engine reads or writes.

Reading with a declared schema replaces the column-presence checks a
schema-on-read store needs, and keeps types stable across files.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The arrival key: import batch, statement file (or 'manual'/'export') and row in it.
ARRIVAL_KEY = ["username", "batch_id", "source_file", "row_no"]
# Statement rows are identified by user, file and sheet row.
STATEMENT_KEY = ["username", "source_file", "row_no"]

LEDGER = _struct(
    ("username", S),
    ("batch_id", L),
    ("source_file", S),
    ("row_no", L),
    ("txn_id", S),
    ("txn_date", D),
    ("account_name", S),
    ("category", S),
    ("description", S),
    ("debit", L),
    ("credit", L),
    ("payment_method", S),
)
LEDGER_COLUMNS = LEDGER.fieldNames()

STATEMENT_LINES = _struct(
    ("username", S),
    ("source_file", S),
    ("row_no", L),
    ("c1", S),
    ("c2", S),
    ("c3", S),
    ("c4", S),
    ("c5", S),
    ("c6", S),
)

PAYEE_RULES = _struct(("account_name", S), ("category", S))

BUDGETS = _struct(
    ("username", S),
    ("period", D),
    ("category", S),
    ("amount", T.DoubleType()),
)

MANUAL_ENTRIES = _struct(
    ("username", S),
    ("row_no", L),
    ("account_name", S),
    ("txn_type", S),
    ("amount_text", S),
    ("category", S),
    ("custom_category", S),
    ("payment_method", S),
    ("txn_date", D),
    ("description", S),
)

CATEGORY_EDITS = _struct(
    ("username", S),
    ("edit_seq", L),
    ("account_name", S),
    ("category", S),
    ("custom_category", S),
)

ACCOUNT_RENAMES = _struct(
    ("username", S),
    ("edit_seq", L),
    ("old_name", S),
    ("new_name", S),
)

BUDGET_INPUTS = _struct(
    ("username", S),
    ("period", D),
    ("category", S),
    ("amount_text", S),
)

EXPORT_TRANSACTION = _struct(
    ("id", S),
    ("txn_date", S),
    ("account_name", S),
    ("category", S),
    ("description", S),
    ("debit", S),
    ("credit", S),
    ("payment_method", S),
)
EXPORT_BUDGET_AMOUNT = _struct(("category", S), ("amount", T.DoubleType()))
EXPORT_BUDGET_PERIOD = _struct(
    ("period_key", S), ("amounts", T.ArrayType(EXPORT_BUDGET_AMOUNT, True))
)
USER_EXPORTS = _struct(
    ("username", S),
    ("name", S),
    ("category", S),
    ("budget", T.ArrayType(EXPORT_BUDGET_PERIOD, True)),
    ("transactions", T.ArrayType(EXPORT_TRANSACTION, True)),
)

STATEMENT_WORKBOOKS = _struct(("username", S), ("source_file", S), ("content", T.BinaryType()))

TABLES = {
    "ledger": LEDGER,
    "statement_lines": STATEMENT_LINES,
    "payee_rules": PAYEE_RULES,
    "budgets": BUDGETS,
    "manual_entries": MANUAL_ENTRIES,
    "category_edits": CATEGORY_EDITS,
    "account_renames": ACCOUNT_RENAMES,
    "budget_inputs": BUDGET_INPUTS,
    "user_exports": USER_EXPORTS,
    "statement_workbooks": STATEMENT_WORKBOOKS,
}
