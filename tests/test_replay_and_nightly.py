"""Replayed edits, double entries, forecasts and the nightly run against plain readings of what they promise."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from builders import category_edits, ledger_rows, manual_entries, renames, rules
from conftest import plan_text
from ledgerflow.operators import keyed, replay
from ledgerflow.operators.double_entries import find_double_entries
from ledgerflow.operators.manual import ingest_manual_entries
from ledgerflow.operators.replay import replay_edit_log
from ledgerflow.plans import manual, nightly, statements
from ledgerflow.session import checkpointed
from ledgerflow.sources.tables import distinct_arrivals, read_table


def replayed(rows, rule_pairs, edits, moves):
    """Ledger rows (user, name, category) and rules after each step in turn."""
    rows, now = [list(r) for r in rows], {}
    for name, category in rule_pairs:
        now[name] = min(category, now.get(name, category))
    log = [(seq, 0, user, name, custom if category == "Other" else category) for user, seq, name, category, custom in edits]
    log += [(seq, 1, user, old, new) for user, seq, old, new in moves]
    for _, is_rename, user, name, new in sorted(log, key=lambda step: step[:2]):
        own = [r for r in rows if r[0] == user and r[1] == name]
        if not name or not new or not own:
            continue
        if not is_rename:
            open_ = [r for r in own if r[2] == "Uncategorized"]
            for r in open_:
                r[2] = new
            if open_ and new != "Uncategorized":
                now[name] = new
        elif name != new:
            for r in own:
                r[1] = new
            if name in now:
                category = now.pop(name)
                now.setdefault(new, category)
    return [tuple(r) for r in rows], now


@pytest.mark.parametrize("seed", [1, 2])
def test_replay_equals_one_step_after_the_other(spark, seed):
    pick = random.Random(seed)
    names, users = ["A", "B", "C", "D", "E", "F"], ["u1", "u2", "u3"]
    categories = ["Uncategorized", "Bills", "EMI", "Other", "Shopping"]
    rows = [(pick.choice(users), pick.choice([*names, None]), pick.choice([*categories[:3], "Uncategorized", None])) for _ in range(40)]
    pairs = [(pick.choice(names), pick.choice(["x", "y", "z"])) for _ in range(5)]
    edits = [(pick.choice(users), n, pick.choice([*names, None]), pick.choice(categories), pick.choice(["Pets", "", None])) for n in range(1, 26)]
    moves = [(pick.choice(users), n, pick.choice(names), pick.choice([*names, "New", "", None])) for n in range(1, 31)]
    ledger = ledger_rows(spark, [dict(zip(("username", "account_name", "category"), r)) for r in rows])
    # A retried write repeats a row whole.
    ledger = ledger.union(ledger.limit(3))
    got, got_rules = replay_edit_log(ledger, rules(spark, pairs), category_edits(spark, edits), renames(spark, moves))
    expected, expected_rules = replayed(rows, pairs, edits, moves)
    found = [(r.username, r.account_name, r.category) for r in sorted(got.collect(), key=lambda r: r.row_no)]
    assert found == expected
    assert {r.account_name: r.category for r in got_rules.collect()} == expected_rules


def test_replay_of_more_accounts_than_a_task_is_sent(spark, monkeypatch):
    monkeypatch.setattr(keyed, "BROADCAST_BYTES", 0)
    test_replay_equals_one_step_after_the_other(spark, 3)


def test_replay_shuffles_the_ledger_only_to_find_copies(spark):
    ledger = ledger_rows(spark, [{"category": "Uncategorized"}, {"account_name": None}])
    edits = category_edits(spark, [("u1", 1, "SHOP", "Bills", None)])
    got = replay_edit_log(ledger, rules(spark, []), edits, renames(spark, []))[0]
    assert sorted(r.category for r in got.collect()) == ["Bills", "Bills"]
    assert "SortMergeJoin" not in plan_text(got)


def test_many_renames_into_one_name_take_few_joins(spark, monkeypatch):
    tables = []

    def counted(df):
        tables.append(df)
        assert len(tables) < 60
        return checkpointed(df)

    monkeypatch.setattr(replay, "checkpointed", counted)
    users = range(100)
    ledger = ledger_rows(spark, [{"username": f"u{n}", "account_name": f"SHOP {n}", "category": "Bills"} for n in users])
    moves = [(f"u{n}", n, f"SHOP {n}", "Shop") for n in users]
    got = replay_edit_log(ledger, rules(spark, [("SHOP 70", "x"), ("SHOP 80", "y")]), category_edits(spark, []), renames(spark, moves))[1]
    assert [tuple(r) for r in got.collect()] == [("Shop", "x")]


def test_replay_without_steps_changes_nothing(spark):
    ledger = ledger_rows(spark, [{"category": "Uncategorized"}, {}])
    got, got_rules = replay_edit_log(ledger, rules(spark, [("SHOP", "x")]), category_edits(spark, []), renames(spark, []))
    assert sorted(got.collect()) == sorted(ledger.collect())
    assert [tuple(r) for r in got_rules.collect()] == [("SHOP", "x")]


def test_double_entries_equal_pairs_taken_in_order(spark):
    pick = random.Random(7)
    rows = [
        {
            "username": pick.choice(["u1", "u2"]),
            "batch_id": pick.randrange(3),
            "source_file": pick.choice(["manual", "a.xlsx", "b.xlsx"]),
            "txn_date": pick.choice([None, *(dt.date(2024, 3, 1 + pick.randrange(25)) for _ in range(9))]),
            "debit": pick.choice([None, 0, 5, 7]),
            "credit": pick.choice([None, None, 0, 5]),
        }
        for _ in range(300)
    ]
    possible = []
    for m, a in enumerate(rows):
        for n, b in enumerate(rows):
            if a["source_file"] != "manual" or b["source_file"] == "manual" or not a["txn_date"] or not b["txn_date"]:
                continue
            amounts = [(r["username"], r["debit"] or 0, r["credit"] or 0) for r in (a, b)]
            apart = abs((a["txn_date"] - b["txn_date"]).days)
            if amounts[0] == amounts[1] and any(amounts[0][1:]) and apart <= 3:
                possible.append((apart, a["batch_id"], m, b["batch_id"], b["source_file"], n))
    expected, used = set(), set()
    for apart, batch, m, *imported, n in sorted(possible):
        if m not in used and n not in used:
            used |= {m, n}
            expected.add((rows[m]["username"], batch, m, *imported, n, rows[m]["debit"] or 0, rows[m]["credit"] or 0, apart))
    found = [tuple(r) for r in find_double_entries(ledger_rows(spark, rows)).collect()]
    assert len(found) > 20 and len(found) == len(expected) and set(found) == expected
    assert find_double_entries(ledger_rows(spark, [])).count() == 0


def test_nightly_run_applies_everything_once(spark, sf0001, scratch):
    got = nightly.refresh_books(spark, sf0001, scratch).collect()
    ledger = spark.read.parquet(f"{scratch}/ledger/*")
    before = distinct_arrivals(read_table(spark, sf0001, "ledger")).count()
    imported = statements.import_statements(spark, sf0001).count()
    entered = manual.ingest_manual_entries(spark, sf0001).count()
    assert ledger.count() == before + imported + entered
    spent = ledger.where("debit > 0 AND txn_date IS NOT NULL AND category IS NOT NULL").agg(F.sum("debit")).first()[0]
    assert sum(r.spent for r in got) == spent
    # A step that an earlier attempt finished isn't done again.
    files = sorted(glob.glob(f"{scratch}/*/*"))
    assert sorted(nightly.refresh_books(spark, sf0001, scratch).collect()) == sorted(got)
    assert sorted(glob.glob(f"{scratch}/*/*")) == files


def test_many_keys_reduce_a_table_before_it_is_shuffled(spark, monkeypatch):
    monkeypatch.setattr(keyed, "BROADCAST_BYTES", 0)
    table = spark.range(100_000).selectExpr("id", "cast(id % 1000 as string) AS name")
    wanted = spark.range(0, 100_000, 50).selectExpr("id", "cast(id % 1000 as string) AS name")
    found = keyed.with_keys_of(table, wanted, ["id", "name"])
    assert sorted(r.id for r in found.collect()) == list(range(0, 100_000, 50))
    assert keyed.that_may_match(table, wanted, ["id", "name"]).count() < 2100


@pytest.mark.parametrize("most_bytes", [0, keyed.BROADCAST_BYTES])
def test_values_are_found_for_odd_and_repeated_keys(spark, monkeypatch, most_bytes):
    monkeypatch.setattr(keyed, "BROADCAST_BYTES", most_bytes)
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3), ("", 4), ("a", None)], "name string, n long")
    table = checkpointed(spark.createDataFrame([("a", 1, "x"), ("", 4, None), (None, 3, "y"), ("c", 5, "z")], "name string, n long, value string"))
    found = keyed.with_values_of(rows, table, ["name", "n"]).select("name", "n", "value").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(
        [("a", 1, "x"), ("a", 1, "x"), ("b", 2, None), (None, 3, None), ("", 4, None), ("a", None, None)], key=repr
    )


def test_rows_that_find_no_value_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(keyed, "BROADCAST_BYTES", 0)
    concerned, others = keyed.parted_by_keys(spark.range(10_000), spark.range(0, 10_000, 50), ["id"])
    assert concerned.count() < 210 and concerned.count() + others.count() == 10_000
    assert "Exchange hashpartitioning(id" not in plan_text(others)


def test_the_ledger_is_reduced_to_the_ids_of_entries(spark):
    entries = manual_entries(spark, [{"row_no": n} for n in (1, 2, 2)])
    first = ingest_manual_entries(entries.where("row_no = 1"), ledger_rows(spark, []), 1)
    got = ingest_manual_entries(entries, ledger_rows(spark, [{}]).union(first).union(first), 2)
    assert [r.row_no for r in got.collect()] == [2]
    assert "LeftSemi" in plan_text(got)
