"""Statement import, manual entries, category edits and renames on hand-worked tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from builders import category_edits, ledger_rows, manual_entries, renames, rules, statement_rows
from conftest import collect, plan_text
from ledgerflow.operators import categories as c
from ledgerflow.operators import keyed
from ledgerflow.operators import manual as m
from ledgerflow.operators import statements as s
from ledgerflow.plans.statements import run_statement_import
from ledgerflow.sources.tables import read_path

D = dt.date


def test_incomplete_rows(spark):
    lines = statement_rows(
        spark,
        [
            ("u1", "a", 21, "2024-03-05", "x", "10", None),
            ("u1", "a", 22, "2024-03-05", "x", None, None),
            ("u1", "a", 23, None, "x", "10", None),
            ("u1", "a", 24, "2024-03-05", None, None, "10"),
            ("u1", "a", 25, None, "x", "10", "0"),
            ("u1", "a", 26, "2024-03-05", None, "10", "0"),
            ("u1", "a", 27, "Opening balance", "", None, None),
        ],
    )
    kept = s.drop_incomplete_rows(s.parse_statement_rows(lines))
    assert sorted(r.row_no for r in kept.collect()) == [21, 25, 26]


def test_duplicate_ids_scenario(spark):
    ledger = ledger_rows(spark, [{"txn_id": "1"}])
    lines = statement_rows(
        spark,
        [
            ("u1", "a", 21, "2024-03-05", "UPI/DR/1/P/x", "1", None),
            ("u1", "a", 22, "2024-03-05", "UPI/DR/2/P/x", "2", None),
            ("u1", "a", 23, "2024-03-06", "UPI/DR/2/P/x", "3", None),
            ("u1", "b", 21, "2024-03-05", "UPI/DR/2/P/x", "4", None),
            ("u1", "b", 22, "2024-03-05", "UPI/DR/3/P/x", "5", None),
            ("u2", "c", 21, "2024-03-05", "UPI/DR/1/P/x", "6", None),
            ("u2", "c", 21, "2024-03-05", "UPI/DR/1/P/x", "6", None),  # re-sent sheet row
        ],
    )
    added = s.import_statements(lines, rules(spark, [("P", "Bills")]), ledger, 1)
    got = sorted((r.username, r.source_file, r.row_no, r.txn_id, r.category) for r in added.collect())
    assert got == [
        ("u1", "a", 22, "2", "Bills"),
        ("u1", "a", 23, "2", "Bills"),
        ("u1", "b", 22, "3", "Bills"),
        ("u2", "c", 21, "1", "Bills"),
    ]
    summary = {r.source_file: tuple(r)[2:] for r in s.statement_import_summary(lines, rules(spark, []), ledger).collect()}
    assert summary == {"a": (3, 0, 1, 2), "b": (2, 0, 1, 1), "c": (1, 0, 0, 1)}


@pytest.mark.parametrize("most_bytes", [0, keyed.BROADCAST_BYTES])
def test_known_and_added_rows_by_their_definition(spark, monkeypatch, most_bytes):
    monkeypatch.setattr(keyed, "BROADCAST_BYTES", most_bytes)
    pick = random.Random(5)
    rows = [(pick.choice(["u1", "u2", None]), pick.choice(["a", "b", "c", None]), n, pick.choice("12345678")) for n in range(90)]
    has, came = {("u1", "1"), ("u2", "2"), (None, "3")}, {("u1", "4"): "c", ("u2", "5"): "0"}
    ledger = ledger_rows(spark, [{"username": user, "txn_id": name} for user, name in has] * 2)
    streamed = ledger_rows(spark, [{"username": u, "txn_id": i, "source_file": f} for (u, i), f in came.items()])
    owners = {}
    for user, file, _, name in rows:
        if file:
            owners[user, name] = min(file, owners.get((user, name), file))
    lines = spark.createDataFrame(rows, "username string, source_file string, row_no long, txn_id string")
    for earlier in (None, streamed):
        own = owners | came if earlier else owners
        found = s.classify_new_ids(lines, ledger, earlier)
        assert "SortMergeJoin" not in plan_text(found) or not most_bytes
        expected = {n for u, f, n, i in rows if u and f and (u, i) not in has and own[u, i] == f}
        assert {r.row_no for r in found.where("status = 'added'").collect()} == expected
        assert found.where("status = 'known'").count() == len(rows) - len(expected)


def test_few_rules_do_not_shuffle_the_rows(spark):
    rows = ledger_rows(spark, [{}, {"account_name": None}, {"account_name": "New"}]).drop("category")
    found = s.assign_category(rows, rules(spark, [("SHOP", "Food"), ("SHOP", "Bills"), ("Old", "Fees")]))
    assert sorted(r.category for r in found.collect()) == ["Bills", "Uncategorized", "Uncategorized"]
    assert "SortMergeJoin" not in plan_text(found)


def test_made_ids_are_numbered_once(spark):
    lines = statement_rows(spark, [("u1", "a", n, "2024-03-05", "CASH", "1", None) for n in (21, 22)])
    rows = s.with_txn_ids(s.complete_rows(lines))
    assert len({r.txn_id for r in rows.collect()}) == 2
    assert "Window" not in plan_text(rows)


def test_surrogate_ids_are_stable_across_files_and_runs(spark):
    rows = [
        ("u1", "a", 21, "2024-03-05", "cash deposit", None, "100"),
        ("u1", "a", 30, "2024-03-05", "cash deposit", None, "100"),
        ("u1", "a", 31, "2024-03-05", "cash deposit", "100", None),
        ("u1", "b", 5, "2024-03-05", "cash deposit", None, "100"),
    ]
    ids = {(r.source_file, r.row_no): (r.occurrence, r.txn_id)
           for r in s.assign_surrogate_ids(s.parse_statement_rows(statement_rows(spark, rows))).collect()}
    assert ids[("a", 21)][0] == 1 and ids[("a", 30)][0] == 2 and ids[("a", 31)][0] == 1
    assert ids[("a", 21)][1] == ids[("b", 5)][1]
    assert len({ids[k][1] for k in [("a", 21), ("a", 30), ("a", 31)]}) == 3
    shuffled = list(rows)
    random.Random(7).shuffle(shuffled)
    again = {(r.source_file, r.row_no): (r.occurrence, r.txn_id)
             for r in s.assign_surrogate_ids(s.parse_statement_rows(statement_rows(spark, shuffled).repartition(3))).collect()}
    assert again == ids


def test_import_twice_adds_nothing_and_creates_the_ledger(spark, scratch):
    lines = statement_rows(
        spark,
        [
            ("u1", "a", 21, "2024-03-05", "UPI/DR/9/P/x", "1", None),
            ("u1", "a", 22, "2024-03-05", "deposit", None, "5"),
            ("u1", "a", 23, "2024-03-05", "deposit", None, "5"),
        ],
    )
    path = f"{scratch}/ledger"
    assert run_statement_import(spark, lines, rules(spark, []), path, 1) == 3
    assert run_statement_import(spark, lines, rules(spark, []), path, 2) == 0
    assert read_path(spark, path, "ledger").count() == 3


def test_manual_entry_scenario(spark):
    entries = manual_entries(
        spark,
        [
            {"category": "Other", "custom_category": None},
            {"amount_text": "abc"},
            {"amount_text": "-5.9"},
            {"description": " "},
            {"account_name": ""},
            {"txn_type": "Credit", "amount_text": "1e3"},
            {"category": "Other", "custom_category": "Pets"},
        ],
    )
    reasons = {r.row_no: r.reject_reason for r in m.validate_manual_entries(entries).collect()}
    assert reasons == {0: "missing_field", 1: "invalid_amount", 2: None, 3: None, 4: "missing_field", 5: None, 6: None}
    built = {r.row_no: (r.debit, r.credit, r.category) for r in m.build_manual_transactions(entries, 2).collect()}
    assert built == {2: (-5, None, "Groceries"), 3: (10, None, "Groceries"), 5: (None, 1000, "Groceries"), 6: (10, None, "Pets")}
    ids = [r.txn_id for r in m.build_manual_transactions(entries, 2).collect()]
    assert all(i.startswith("man:") and len(i) == 68 for i in ids) and len(set(ids)) == 4
    first = m.build_manual_transactions(entries, 2)
    assert m.ingest_manual_entries(entries, first, 3).count() == 0


def test_categorize_scenario(spark):
    led = ledger_rows(
        spark,
        [
            {"account_name": "X", "category": "Uncategorized", "debit": 5},
            {"account_name": "X", "category": "Bills", "debit": 7},
            {"username": "u2", "account_name": "X", "category": "Uncategorized", "debit": 1},
        ],
    )
    edits = category_edits(spark, [("u1", 1, "X", "EMI", None)])
    cat = {(r.username, r.row_no): r.category for r in c.categorize_accounts(led, edits).collect()}
    assert cat == {("u1", 0): "EMI", ("u1", 1): "Bills", ("u2", 2): "Uncategorized"}
    recat = {(r.username, r.row_no): r.category for r in c.recategorize_accounts(led, edits).collect()}
    assert recat == {("u1", 0): "EMI", ("u1", 1): "EMI", ("u2", 2): "Uncategorized"}
    assert collect(c.upsert_category_rules(rules(spark, [("Y", "Bills")]), led, edits)) == [("X", "EMI"), ("Y", "Bills")]
    only_bills = led.where("row_no = 1")
    assert collect(c.categorize_accounts(only_bills, edits).select("category")) == [("Bills",)]
    assert collect(c.upsert_category_rules(rules(spark, []), only_bills, edits)) == []
    assert collect(c.upsert_category_rules(rules(spark, []), only_bills, edits, force=True)) == [("X", "EMI")]


def test_categorize_in_edit_order(spark):
    led = ledger_rows(spark, [{"account_name": "X", "category": "Uncategorized", "debit": 5}])
    edits = category_edits(
        spark,
        [
            ("u1", 5, "X", "Other", "Uncategorized"),
            ("u1", 6, "X", "Bills", None),
            ("u1", 7, "X", "EMI", None),
            ("u1", 8, "X", "Other", ""),
            ("u1", 9, "", "EMI", None),
        ],
    )
    assert collect(c.categorize_accounts(led, edits).select("category")) == [("Bills",)]
    assert collect(c.recategorize_accounts(led, edits).select("category")) == [("EMI",)]
    assert collect(c.upsert_category_rules(rules(spark, []), led, edits)) == [("X", "Bills")]
    refused = {r.edit_seq: r.reject_reason for r in c.refused_category_edits(edits).collect()}
    assert refused == {8: "missing_category", 9: "missing_account"}
    # Setting Uncategorized on Uncategorized rows changes nothing, so it writes no rule.
    only_same = category_edits(spark, [("u1", 5, "X", "Other", "Uncategorized")])
    assert collect(c.upsert_category_rules(rules(spark, []), led, only_same)) == []
    assert collect(c.upsert_category_rules(rules(spark, []), led, only_same, force=True)) == [("X", "Uncategorized")]


def test_rename_scenario(spark):
    led = ledger_rows(
        spark,
        [{"account_name": "X"}, {"account_name": "Z"}, {"username": "u2", "account_name": "X"}],
    )
    moves = renames(spark, [("u1", 1, "X", "Y"), ("u1", 2, "Y", "W"), ("u1", 3, "Z", "Z"), ("u1", 4, "Q", "")])
    names = {(r.username, r.row_no): r.account_name for r in c.rename_accounts(led, moves).collect()}
    assert names == {("u1", 0): "Y", ("u1", 1): "Z", ("u2", 2): "X"}
    new_rules = collect(c.rename_category_rules(rules(spark, [("X", "Bills"), ("Z", "EMI")]), led, moves))
    assert new_rules == [("Y", "Bills"), ("Z", "EMI")]
    # The next import of X finds no rule.
    lines = statement_rows(spark, [("u1", "f", 21, "2024-03-05", "UPI/DR/77/X/x", "1", None)])
    cats = s.assign_category(s.parse_statement_rows(lines), rules(spark, new_rules))
    assert [r.category for r in cats.collect()] == ["Uncategorized"]


def _fold(accounts, moves):
    """Replay renames one call at a time, in edit order."""
    result = {}
    for user, name in accounts:
        current, steps = name, 0
        for mu, _seq, old, new in sorted(moves, key=lambda x: x[1]):
            if mu == user and current == old:
                current, steps = new, steps + 1
        result[(user, name)] = (current, steps)
    return result


def test_rename_chains_match_a_sequential_replay(spark):
    rng = random.Random(3)
    names = ["A", "B", "C", "D", " A", "a"]
    moves = []
    for seq in range(1, 60):
        user = rng.choice(["u1", "u2"])
        old, new = rng.choice(names), rng.choice(names + [""])
        moves.append((user, seq, old, new))
    led = ledger_rows(
        spark,
        [{"username": u, "account_name": n} for u in ["u1", "u2", "u3"] for n in names]
        + [{"account_name": None}],
    )
    valid = [mv for mv in moves if mv[2] and mv[3] and mv[2] != mv[3]]
    expected = _fold([(u, n) for u in ["u1", "u2", "u3"] for n in names], valid)
    got = {(r.username, r.account_name): (r.final_name, r.steps)
           for r in c.resolve_rename_chains(led, renames(spark, moves)).collect()}
    assert got == expected


def test_rule_conflicts(spark):
    rs = rules(spark, [("P", "b"), ("P", "a"), ("P", "a"), ("P ", "c"), ("Q", "x"), ("Q", "x")])
    got = collect(c.rule_conflicts(rs))
    assert got == [("P", ("a", "b"), "a", 3)]
