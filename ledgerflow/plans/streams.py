"""Streaming jobs run to completion over a folder of tables.

Each job treats the table's files as the stream's input, runs the stream
with an available-now trigger (every file present, then stop) against a
fresh state folder under the shared checkpoint root, and returns the table
the stream maintains. Run the ``start_*`` functions of
:mod:`ledgerflow.streaming` directly to keep a stream running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans.manual import INGEST_MANUAL_ENTRIES_SQL
from ledgerflow.plans.statements import IMPORT_STATEMENTS_SQL
from ledgerflow.session import new_work_dir
from ledgerflow.sources.tables import matching_paths, read_table, table_path
from ledgerflow.streaming import aggregates, imports

# The batch ids micro-batch n writes: the base plus n.
STATEMENT_BATCH_BASE = 1000
MANUAL_BATCH_BASE = 2000


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """(folder to watch, file-name filter) for a table stored as one file or a folder of files."""
    path = table_path(spark, data_dir, name)
    if any(folder for _, folder in matching_paths(spark, path)):
        return path, None
    return os.path.dirname(path), os.path.basename(path)


def stream_monthly_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend per user and normalised category, maintained by a stream over the ledger."""
    work = new_work_dir(spark, "stream_monthly_category_spend")
    folder, glob = stream_source(spark, data_dir, "ledger")
    query = aggregates.start_monthly_category_spend(
        aggregates.read_ledger_stream(spark, folder, glob), f"{work}/spend", f"{work}/checkpoint"
    )
    query.awaitTermination()
    return aggregates.current_spend(spark, f"{work}/spend")


def stream_budget_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The budget overview maintained by a stream over the ledger."""
    work = new_work_dir(spark, "stream_budget_overview")
    folder, glob = stream_source(spark, data_dir, "ledger")
    query = aggregates.start_budget_overview(
        aggregates.read_ledger_stream(spark, folder, glob),
        read_table(spark, data_dir, "budgets"),
        f"{work}/overview",
        f"{work}/checkpoint",
    )
    query.awaitTermination()
    return aggregates.current_overview(spark, f"{work}/overview")


def stream_statement_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a stream of statement files adds to the ledger, each file checked against earlier ones."""
    work = new_work_dir(spark, "stream_statement_import")
    folder, glob = stream_source(spark, data_dir, "statement_lines")
    query = imports.start_statement_import(
        imports.read_file_stream(spark, folder, "statement_lines", glob),
        read_table(spark, data_dir, "payee_rules"),
        read_table(spark, data_dir, "ledger"),
        f"{work}/added",
        f"{work}/checkpoint",
        batch_base=STATEMENT_BATCH_BASE,
    )
    query.awaitTermination()
    return imports.added_rows(spark, f"{work}/added")


def stream_manual_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a stream of manual entries adds to the ledger; rejects are quarantined."""
    work = new_work_dir(spark, "stream_manual_entries")
    folder, glob = stream_source(spark, data_dir, "manual_entries")
    query = imports.start_manual_ingest(
        imports.read_file_stream(spark, folder, "manual_entries", glob),
        read_table(spark, data_dir, "ledger"),
        f"{work}/added",
        f"{work}/quarantine",
        f"{work}/checkpoint",
        batch_base=MANUAL_BATCH_BASE,
    )
    query.awaitTermination()
    return imports.added_rows(spark, f"{work}/added")


# Over one file the stream runs a single micro-batch (number 0), so it adds
# exactly the rows of the batch import, with the first micro-batch's id.
STREAM_STATEMENT_IMPORT_SQL = f"""
SELECT * REPLACE (CAST({STATEMENT_BATCH_BASE} AS BIGINT) AS batch_id) FROM ({IMPORT_STATEMENTS_SQL}) i
"""

STREAM_MANUAL_ENTRIES_SQL = f"""
SELECT * REPLACE (CAST({MANUAL_BATCH_BASE} AS BIGINT) AS batch_id) FROM ({INGEST_MANUAL_ENTRIES_SQL}) i
"""
