"""The nightly run: everything that came in since the last one, applied to all users' books."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import budgets, categories, manual, replay, statements
from ledgerflow.plans.common import DEFAULT_AS_OF
from ledgerflow.session import new_work_dir
from ledgerflow.sources.tables import matching_paths, read_table


def run_step(spark: SparkSession, run_dir: str, name: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table that a step of a run wrote; it is made only if no earlier attempt finished it."""
    finished = f"{run_dir}/{name}/*/_SUCCESS"
    if not matching_paths(spark, finished):
        make().write.parquet(f"{run_dir}/{name}/{uuid.uuid4().hex}")
    return spark.read.parquet(os.path.dirname(matching_paths(spark, finished)[0][0]))


def refresh_books(spark: SparkSession, data_dir: str, run_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Import statements and manual entries, replay edits and renames, save budgets; the new budget overview.

    ``run_dir`` gets a folder for each step: the rows ``imported`` and ``entered``,
    the new ``ledger``, ``payee_rules`` and ``budgets``, and what was refused with its reason. The
    tables in ``data_dir`` stay as they are. A run that was stopped goes on
    after its last finished step when it is called again with the same ``run_dir``.
    """

    def table(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    def step(name: str, make: Callable[[], DataFrame]) -> DataFrame:
        return run_step(spark, run_dir, name, make)

    ledger, rules, edits, renames = map(table, ("ledger", "payee_rules", "category_edits", "account_renames"))
    entries, inputs = table("manual_entries"), table("budget_inputs")
    # Batches of their own keep new rows apart from stored ones with the same file and row.
    newest = ledger.agg(F.coalesce(F.max("batch_id"), F.lit(0))).first()[0]

    imported = step("imported", lambda: statements.import_statements(table("statement_lines"), rules, ledger, newest + 1))
    ledger = ledger.unionByName(imported)
    entered = step("entered", lambda: manual.ingest_manual_entries(entries, ledger, newest + 2))
    step("rejected_entries", lambda: manual.rejected_entries(entries))

    books = ledger.unionByName(entered)
    replayed = cache(lambda: replay.replay_edit_log(books, rules, edits, renames))
    ledger = step("ledger", lambda: replayed()[0])
    step("payee_rules", lambda: replayed()[1])
    step("refused_edits", lambda: categories.refused_category_edits(edits))
    step("refused_renames", lambda: categories.refused_renames(renames))

    saved = step("budgets", lambda: budgets.save_budgets(table("budgets"), ledger, inputs, as_of)[0])
    step("refused_budget_inputs", lambda: budgets.save_budgets(table("budgets"), ledger, inputs, as_of)[1])
    return budgets.budget_overview(ledger, saved)


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The budget overview after a whole nightly run over a folder of tables."""
    return refresh_books(spark, data_dir, new_work_dir(spark, "nightly-refresh"))
