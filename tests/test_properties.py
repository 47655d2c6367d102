"""Properties that hold for any input: partitioning, user isolation, and what edits preserve."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import collect
from ledgerflow.operators import categories
from ledgerflow.sources.tables import distinct_arrivals, read_table

AS_OF = dt.date(2025, 6, 15)


def _totals(df):
    return tuple(df.agg(F.count(F.lit(1)), F.sum("debit"), F.sum("credit")).first())


def test_edits_preserve_rows_and_totals(spark, odd_dir):
    ledger = read_table(spark, odd_dir, "ledger")
    edits = read_table(spark, odd_dir, "category_edits")
    moves = read_table(spark, odd_dir, "account_renames")
    before = _totals(distinct_arrivals(ledger))
    for edited in (
        categories.categorize_accounts(ledger, edits),
        categories.recategorize_accounts(ledger, edits),
        categories.rename_accounts(ledger, moves),
    ):
        assert _totals(edited) == before
        assert edited.select("username", "batch_id", "source_file", "row_no").distinct().count() == before[0]
