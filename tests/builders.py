"""Small hand-built tables for tests, with the engine's declared schemas.

All names, ids and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from ledgerflow.schemas import (
    ACCOUNT_RENAMES,
    BUDGET_INPUTS,
    BUDGETS,
    CATEGORY_EDITS,
    LEDGER,
    LEDGER_COLUMNS,
    MANUAL_ENTRIES,
    PAYEE_RULES,
    STATEMENT_LINES,
)

D = dt.date


def ledger_rows(spark, rows: list[dict]):
    """Ledger rows from dicts; unspecified columns get defaults, row_no counts up."""
    full = []
    for i, r in enumerate(rows):
        base = {
            "username": "u1",
            "batch_id": 0,
            "source_file": "seed",
            "row_no": i,
            "txn_id": f"id{i}",
            "txn_date": D(2024, 3, 1),
            "account_name": "SHOP",
            "category": "Bills",
            "description": f"UPI/DR/id{i}/SHOP/x",
            "debit": None,
            "credit": None,
            "payment_method": "UPI",
        }
        base.update(r)
        full.append(tuple(base[c] for c in LEDGER_COLUMNS))
    return spark.createDataFrame(full, LEDGER)


def statement_rows(spark, rows: list[tuple]):
    """(username, source_file, row_no, c1, c3, c5, c6) tuples; value date and reference are copied."""
    full = [(u, f, n, c1, c1, c3, None, c5, c6) for (u, f, n, c1, c3, c5, c6) in rows]
    return spark.createDataFrame(full, STATEMENT_LINES)


def rules(spark, pairs: list[tuple]):
    return spark.createDataFrame(pairs, PAYEE_RULES)


def budgets(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, BUDGETS)


def budget_inputs(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, BUDGET_INPUTS)


def category_edits(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, CATEGORY_EDITS)


def renames(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, ACCOUNT_RENAMES)


def manual_entries(spark, rows: list[dict]):
    full = []
    for i, r in enumerate(rows):
        base = {
            "username": "u1",
            "row_no": i,
            "account_name": "Corner Shop",
            "txn_type": "Debit",
            "amount_text": "10",
            "category": "Groceries",
            "custom_category": None,
            "payment_method": "Cash",
            "txn_date": D(2024, 3, 1),
            "description": "milk",
        }
        base.update(r)
        full.append(tuple(base[f.name] for f in MANUAL_ENTRIES.fields))
    return spark.createDataFrame(full, MANUAL_ENTRIES)
