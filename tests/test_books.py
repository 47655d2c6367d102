"""Books in the catalog: edits change what they should and copy only the groups of users concerned."""

from __future__ import annotations

import pytest

from builders import category_edits, ledger_rows, renames
from conftest import collect
from ledgerflow.operators import categories as ops
from ledgerflow.plans import categories
from ledgerflow.schemas import LEDGER_COLUMNS
from ledgerflow.sources import books


@pytest.fixture
def ledger(spark):
    rows = [
        {"username": f"u{n % 12}", "account_name": ("SHOP", "CAFE", None)[n % 3], "category": ("Uncategorized", "Bills")[n // 24]}
        for n in range(48)
    ]
    return ledger_rows(spark, [*rows, {"username": None}, {"txn_date": None, "txn_id": None}])


@pytest.fixture
def table(spark, ledger, scratch):
    # A retried write repeated some rows; the books hold each once.
    books.create_books(ledger.union(ledger.limit(5)), "books", f"{scratch}/first", groups=8)
    yield "books"
    spark.sql("DROP TABLE books")


def files(spark):
    return {row[0] for row in spark.table("books").select("_metadata.file_path").distinct().collect()}


def contents(spark):
    return collect(spark.table("books").select(*LEDGER_COLUMNS))


@pytest.mark.parametrize("force", [False, True])
def test_edits_copy_only_the_groups_they_change(spark, ledger, table, scratch, force):
    assert contents(spark) == collect(ledger)
    before = files(spark)
    edits = category_edits(spark, [
        ("u0", 1, "SHOP", "Food", None), ("u0", 2, "SHOP", "Other", "Fun"), ("u1", 3, "NOWHERE", "Food", None), ("u2", 4, "", "Food", None),
    ])
    expected = collect((ops.recategorize_accounts if force else ops.categorize_accounts)(ledger, edits))
    assert expected != collect(ledger)
    for _ in range(2):  # The second call finds the run complete.
        categories.edit_books(spark, table, edits, f"{scratch}/edits", force)
        assert contents(spark) == expected
    new = files(spark) - before
    assert new and all("/edits/" in path for path in new)
    assert len({path.split("user_group=")[1].split("/")[0] for path in new}) == 1


def test_a_stopped_change_is_completed_without_being_made_twice(spark, ledger, table, scratch, monkeypatch):
    # Made twice, the swap of two names would undo itself.
    swap = renames(spark, [(f"u{n}", k, *pair) for n in range(12) for k, pair in enumerate([("SHOP", "CAFE"), ("CAFE", "SHOP")])])
    expected, run, calls = collect(ops.rename_accounts(ledger, swap)), spark.sql, []

    def stopping(*args, **kwargs):
        calls.append(args)
        if len(calls) == 6:
            raise RuntimeError("stopped")
        return run(*args, **kwargs)

    monkeypatch.setattr(spark, "sql", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        categories.rename_in_books(spark, table, swap, f"{scratch}/swap")
    assert contents(spark) not in (expected, collect(ledger))
    categories.rename_in_books(spark, table, swap, f"{scratch}/swap")
    assert contents(spark) == expected


def test_no_edits_and_emptied_groups(spark, ledger, table, scratch):
    before = files(spark)
    categories.edit_books(spark, table, category_edits(spark, []), f"{scratch}/none")
    assert files(spark) == before
    users = ledger.select("username")
    books.change_books(spark, table, users, lambda rows: rows.where("username = 'u3'"), f"{scratch}/emptied")
    assert contents(spark) == collect(ledger.where("username = 'u3'"))
