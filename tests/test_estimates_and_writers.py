"""Approximate statistics against exact ones, and the jobs that write tables and reports."""

from __future__ import annotations

import glob
import math
import os

from pyspark.sql import functions as F

from ledgerflow.functions import normalize_category
from ledgerflow.operators import quality
from ledgerflow.plans import categories
from ledgerflow.sources.tables import distinct_arrivals, read_path, read_table


def test_distinct_payee_estimate_within_five_percent(spark, data_root):
    ledger = read_table(spark, f"{data_root}/sf0.01", "ledger")
    est = {r.period: r.payees_estimate for r in quality.approx_distinct_payees(ledger).collect()}
    exact = {
        r.period: r.n
        for r in ledger.where("debit > 0 AND txn_date IS NOT NULL AND account_name IS NOT NULL")
        .groupBy(F.trunc("txn_date", "month").alias("period"))
        .agg(F.countDistinct("account_name").alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[p] - exact[p]) <= 0.05 * exact[p] for p in exact)


def test_spend_quantiles_rank_error(spark, data_root):
    ledger = read_table(spark, f"{data_root}/sf0.01", "ledger")
    got = {(r.period, r.category): r for r in quality.approx_spend_quantiles(ledger).collect()}
    rows = distinct_arrivals(
        ledger.where("debit > 0 AND txn_date IS NOT NULL AND category IS NOT NULL").select(
            "username", "batch_id", "source_file", "row_no", "txn_date", "category", "debit"
        )
    ).select(
        F.trunc("txn_date", "month").alias("period"),
        normalize_category("category").alias("category"),
        "debit",
    ).toPandas()
    groups = rows.groupby(["period", "category"])["debit"]
    assert len(got) == groups.ngroups
    for key, values in groups:
        ordered = sorted(values)
        n = len(ordered)
        row = got[key]
        assert row.n == n
        for value, q in ((row.p50, 0.5), (row.p90, 0.9)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_category_edit_and_rename_writes(spark, sf0001, scratch):
    ledger = distinct_arrivals(read_table(spark, sf0001, "ledger"))
    before = ledger.agg(F.count("*"), F.sum("debit"), F.sum("credit")).first()
    for force in (False, True):
        paths = categories.write_category_edits(spark, sf0001, f"{scratch}/edits{force}", force)
        after = read_path(spark, paths["ledger"], "ledger").agg(F.count("*"), F.sum("debit"), F.sum("credit")).first()
        assert tuple(after) == tuple(before)
        rules = read_path(spark, paths["rules"], "payee_rules")
        assert rules.count() == rules.select("account_name").distinct().count()
    paths = categories.write_renames(spark, sf0001, f"{scratch}/renames")
    after = read_path(spark, paths["ledger"], "ledger").agg(F.count("*"), F.sum("debit"), F.sum("credit")).first()
    assert tuple(after) == tuple(before)
