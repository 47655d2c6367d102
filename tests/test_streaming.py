"""Streams drained over several files, stopped and restarted, equal the batch jobs."""

from __future__ import annotations

import datetime as dt
import glob
import os
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import collect
from ledgerflow.operators import manual as m
from ledgerflow.operators import statements as s
from ledgerflow.sources.tables import distinct_statement_rows, read_table
from ledgerflow.streaming import aggregates, imports
from ledgerflow.streaming.current import CurrentTable


def _write_file(df, path: str) -> None:
    """Write a small DataFrame as one parquet file, keeping its column types."""
    pq.write_table(df.toArrow(), path)


def _split_into_files(df, folder: str, parts: int, key: str) -> list[str]:
    """Write ``df`` as ``parts`` parquet files, one per hash bucket of ``key``, oldest first."""
    os.makedirs(folder, exist_ok=True)
    bucketed = df.withColumn("__part", F.abs(F.hash(key)) % parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        _write_file(bucketed.where(F.col("__part") == i).drop("__part"), path)
        # The file source takes files in modification-time order.
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


def test_statement_stream_equals_batch_import(spark, sf0001, scratch):
    lines = read_table(spark, sf0001, "statement_lines")
    rules = read_table(spark, sf0001, "payee_rules")
    ledger = read_table(spark, sf0001, "ledger")
    source = f"{scratch}/inbox"
    os.makedirs(source)
    files = sorted(r.source_file for r in distinct_statement_rows(lines).select("source_file").distinct().collect())
    # One inbox file per group of statement files, arriving in name order.
    chunk = max(1, len(files) // 5)
    groups = [files[i : i + chunk] for i in range(0, len(files), chunk)]
    for i, names in enumerate(groups):
        path = f"{source}/part-{i:03d}.parquet"
        _write_file(lines.where(F.col("source_file").isin(names)), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
    added, ck = f"{scratch}/added", f"{scratch}/ck"
    half = imports.read_file_stream(spark, source, "statement_lines", max_files_per_trigger=1)
    query = imports.start_statement_import(half, rules, ledger, added, ck)
    query.awaitTermination()
    # A restart finds nothing new and adds nothing.
    imports.start_statement_import(
        imports.read_file_stream(spark, source, "statement_lines", max_files_per_trigger=1), rules, ledger, added, ck
    ).awaitTermination()
    got = collect(imports.added_rows(spark, added).drop("batch_id"))
    assert got == collect(s.import_statements(lines, rules, ledger, 1).drop("batch_id"))


def test_manual_stream_adds_each_entry_once(spark, sf0001, scratch):
    entries = read_table(spark, sf0001, "manual_entries")
    ledger = read_table(spark, sf0001, "ledger")
    source = f"{scratch}/entries"
    os.makedirs(source)
    # Entries arrive in three files; the last repeats the first (a resubmission).
    ordered = entries.orderBy("username", "row_no").toArrow()
    third = max(1, ordered.num_rows // 3)
    chunks = [ordered.slice(0, third), ordered.slice(third), ordered.slice(0, third)]
    added, quarantine, ck = f"{scratch}/added", f"{scratch}/quarantine", f"{scratch}/ck"
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, f"{source}/part-{i}.parquet")
        stream = imports.read_file_stream(spark, source, "manual_entries")
        imports.start_manual_ingest(stream, ledger, added, quarantine, ck).awaitTermination()
    got = collect(imports.added_rows(spark, added).drop("batch_id"))
    assert got == collect(m.ingest_manual_entries(entries, ledger, 2).drop("batch_id"))
    rejected = collect(imports.quarantined(spark, quarantine))
    assert rejected == collect(m.rejected_entries(entries))


def test_a_repeated_micro_batch_completes_its_replacement(spark, scratch):
    schema = aggregates.SPEND_SCHEMA

    def rows(*spent):
        return spark.createDataFrame([(u, dt.date(2024, m, 1), "food", n) for u, m, n in spent], schema)

    def held(table):
        return sorted((r.username, r.period.month, r.spent) for r in table.read(spark).collect())

    def opened():
        return CurrentTable(f"{scratch}/table", f"{scratch}/work", schema, ["username", "period", "category"], "period")

    table = opened()
    table.merge(rows(("a", 1, 5), ("b", 1, 6), ("b", 2, 7)), 0)
    untouched = glob.glob(f"{scratch}/table/period=2024-02-01/*.parquet")
    table.merge(rows(("a", 1, 8)), 1)
    assert held(table) == [("a", 1, 8), ("b", 1, 6), ("b", 2, 7)]
    assert glob.glob(f"{scratch}/table/period=2024-02-01/*.parquet") == untouched
    # As if the process had ended while January was being replaced.
    for path in glob.glob(f"{scratch}/table/period=2024-01-01/*.parquet"):
        os.remove(path)
    opened().merge(rows(("a", 1, 8)), 1)
    assert held(table) == [("a", 1, 8), ("b", 1, 6), ("b", 2, 7)]

def test_a_statement_in_several_parts_is_imported_whole(spark, scratch):
    # Lines made up for the test: repeated ids, lines without an id, one sent twice, and ids the ledger has.
    texts = ["UPI/DR/5/Shop/x", "Cash", "UPI/DR/5/Shop/x", "Cash", "Cash", "UPI/DR/9/Cafe/x", "UPI/DR/5/Shop/x", "Cash"]
    columns = "username string, source_file string, row_no long, c1 string, c2 string, c3 string, c4 string, c5 string, c6 string"
    rows = [("ann", "a.xlsx", 21 + i, "2024-03-05", None, text, None, "10", None) for i, text in enumerate(texts)]
    lines = spark.createDataFrame(rows, columns)
    rules = spark.createDataFrame([("Shop", "food")], "account_name string, category string")
    nothing = read_table(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001", "ledger").limit(0)
    first = s.import_statements(lines.where("row_no IN (22, 26)"), rules, nothing, 1)
    first.write.parquet(f"{scratch}/ledger")
    ledger = spark.read.parquet(f"{scratch}/ledger")

    source, added = f"{scratch}/inbox", f"{scratch}/added"
    os.makedirs(source)
    for i, part in enumerate([rows[:2], rows[2:4], rows[3:7], rows[7:]]):
        _write_file(spark.createDataFrame(part, columns), f"{source}/part-{i}.parquet")
        stream = imports.read_file_stream(spark, source, "statement_lines", max_files_per_trigger=1)
        imports.start_statement_import(stream, rules, ledger, added, f"{scratch}/ck").awaitTermination()
    got = collect(imports.added_rows(spark, added).drop("batch_id"))
    assert got == collect(s.import_statements(lines, rules, ledger, 1).drop("batch_id"))
    assert len(got) == 6
