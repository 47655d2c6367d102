"""Category edits and renames replayed as one log, as if each had been made in turn.

The log is ordered by ``edit_seq``; of a category edit and a rename with the same
number, the category edit comes first. A category edit reaches the Uncategorized
rows that its account has at that moment, those renamed to it before included.

Rows of one account share their fate, so accounts are replayed, not rows. Each step
of the log points to the next one that its account meets, under its new name after
a rename. Pointer doubling follows these links: an account that meets n steps takes
about log2(n) joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.categories import (
    ACCOUNT_KEY,
    UNCATEGORIZED,
    check_category_edits,
    check_renames,
    current_rules,
)
from ledgerflow.operators.keyed import lookup, with_keys_of, with_values_of
from ledgerflow.schemas import LEDGER_COLUMNS
from ledgerflow.session import checkpointed
from ledgerflow.sources.tables import distinct_arrivals


def edit_log(edits: DataFrame, renames: DataFrame) -> DataFrame:
    """The valid steps in one order (``turn``): ``name`` gets ``new_category`` or becomes ``new_name``."""
    valid = F.col("reject_reason").isNull()
    setting = check_category_edits(edits).where(valid & (F.col("new_category") != UNCATEGORIZED))
    moving = check_renames(renames).where(valid)
    text = F.lit(None).cast("string")
    steps = setting.select(
        "username", (F.col("edit_seq") * 2).alias("turn"), F.col("account_name").alias("name"), text.alias("new_name"), "new_category"
    ).unionByName(
        moving.select(
            "username", (F.col("edit_seq") * 2 + 1).alias("turn"), F.col("old_name").alias("name"), "new_name", text.alias("new_category")
        )
    )
    return checkpointed(steps.distinct())


def followed_by(log: DataFrame, accounts: DataFrame) -> DataFrame:
    """The next step (``next``) that an account meets after each step (``turn``), and from the start (no ``turn``)."""
    name = F.coalesce("new_name", "name").alias("name")
    places = (
        log.select("username", "name", "turn", F.lit(True).alias("step"))
        .unionByName(log.select("username", name, "turn", F.lit(False).alias("step")))
        .unionByName(
            accounts.select(
                "username", F.col("account_name").alias("name"), F.lit(None).cast("bigint").alias("turn"), F.lit(False).alias("step")
            )
        )
    )
    # From the last step backwards; a place comes before the step that led to it.
    later = Window.partitionBy("username", "name").orderBy(F.desc_nulls_last("turn"), "step").rowsBetween(Window.unboundedPreceding, -1)
    return places.withColumn("next", F.min(F.when(F.col("step"), F.col("turn"))).over(later)).where(~F.col("step")).drop("step")


def replay_accounts(ledger: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What becomes of each account that meets a step, and the steps that were met.

    An account's first step names it, so only accounts that the log names are grouped.

    The first table has ``username``, ``account_name``, ``final_name``, ``set_by`` (the
    turn that gives its Uncategorized rows a category), ``final_category`` and
    ``pending`` (whether it has such rows); the second ``username`` and ``turn``.
    """
    pending = F.max(F.coalesce(F.col("category") == UNCATEGORIZED, F.lit(False)))
    named = checkpointed(log.select("username", F.col("name").alias("account_name")).distinct())
    accounts = with_keys_of(ledger.select(*ACCOUNT_KEY, "category"), named, ACCOUNT_KEY, exactly=False)
    accounts = checkpointed(accounts.groupBy(*ACCOUNT_KEY).agg(pending.alias("pending")))
    places = checkpointed(followed_by(log, accounts))
    starts = places.where("turn IS NULL AND next IS NOT NULL")
    starts = starts.select("username", F.col("name").alias("account_name"), F.col("next").alias("turn"))

    setting = F.when(F.col("new_category").isNotNull(), F.struct(F.col("turn").alias("by"), F.col("new_category").alias("to")))
    links = log.select("username", "turn", F.col("new_name").alias("renamed"), setting.alias("set"))
    links = links.join(places.where("turn IS NOT NULL").select("username", "turn", "next"), ["username", "turn"])
    links, met = checkpointed(links), starts.select("username", "turn").distinct()
    while True:
        onward = met.join(links, ["username", "turn"]).where("next IS NOT NULL").select("username", F.col("next").alias("turn"))
        met = checkpointed(met.union(onward).distinct())
        if links.where("next IS NOT NULL").isEmpty():
            break
        further = links.select(
            "username", F.col("turn").alias("next"), F.col("next").alias("after"), F.col("renamed").alias("last"), F.col("set").alias("then")
        )
        links = checkpointed(
            links.join(further, ["username", "next"], "left").select(
                "username", "turn", F.coalesce("last", "renamed").alias("renamed"), F.coalesce("set", "then").alias("set"), F.col("after").alias("next")
            )
        )
    ends = starts.join(links, ["username", "turn"]).join(accounts, ACCOUNT_KEY)
    return checkpointed(
        ends.select(
            *ACCOUNT_KEY,
            F.coalesce("renamed", "account_name").alias("final_name"),
            F.col("set.by").alias("set_by"),
            F.col("set.to").alias("final_category"),
            "pending",
        )
    ), met


def reached(places: DataFrame, links: DataFrame) -> DataFrame:
    """``places`` and all that ``links`` (from ``place`` to ``next``) lead to from them; n links in a row take about log2(n) joins."""
    while True:
        onward = places.join(links, "place").select(F.col("next").alias("place"))
        places = checkpointed(places.union(onward).distinct())
        further = links.select(F.col("place").alias("next"), F.col("next").alias("after"))
        links = checkpointed(links.join(further, "next").select("place", F.col("after").alias("next")))
        if links.isEmpty():
            return places


def last_reached(links: DataFrame) -> DataFrame:
    """The last place (``next``) that each ``place`` leads to, in as many joins."""
    while True:
        further = links.select(F.col("place").alias("next"), F.col("next").alias("after"))
        onward = links.join(further, "next", "left")
        onward = checkpointed(onward.select("place", F.coalesce("after", "next").alias("next"), F.col("after").isNotNull().alias("moved")))
        links = onward.drop("moved")
        if onward.where("moved").isEmpty():
            return links


def replay_rules(rules: DataFrame, accounts: DataFrame, met: DataFrame, log: DataFrame) -> DataFrame:
    """The shared rules after the log: one row per name.

    A category edit that changes a row writes its account's rule. A rename of an
    account that its user has takes the rule along, unless the new name has one, which
    then stays. A place is a name after one of its steps. The next step at the name
    overwrites what lies there or links it to one later place, so every rule has one way to go.
    """
    writing = accounts.where("pending AND set_by IS NOT NULL").select("username", F.col("set_by").alias("turn")).distinct()
    writes = log.join(writing, ["username", "turn"]).select("name", "turn", F.col("new_category").alias("category"))
    moves = checkpointed(log.where("new_name IS NOT NULL").join(met, ["username", "turn"], "left_semi"))
    before = current_rules(rules).select(F.col("account_name").alias("name"), F.lit(-1).cast("bigint").alias("turn"), "category")
    given = checkpointed(before.unionByName(writes).groupBy("name", "turn").agg(F.max("category").alias("category")))

    steps = given.select("name", "turn").union(moves.select("name", "turn")).union(moves.select("new_name", "turn")).distinct()
    in_turn = Window.partitionBy("name").orderBy("turn")
    steps = checkpointed(steps.withColumns({"before": F.lag("turn").over(in_turn), "last": F.lead("turn").over(in_turn).isNull()}))
    meeting = moves.select("turn", F.col("new_name").alias("to"), F.col("new_name").alias("name"), F.lit(True).alias("own")).union(
        moves.select("turn", "new_name", "name", F.lit(False))
    )
    links = meeting.join(steps.where("before IS NOT NULL"), ["name", "turn"]).select(
        F.struct("name", F.col("before").alias("turn")).alias("place"), F.struct(F.col("to").alias("name"), "turn").alias("next"), "own"
    )
    links, place = checkpointed(links), F.struct("name", "turn").alias("place")
    ruled = reached(given.where("category IS NOT NULL").select(place), links.select("place", "next"))
    # Where two rules meet, the new name's own stays.
    kept = links.join(ruled, "place", "left_semi").groupBy("next").agg(F.max_by("place", "own").alias("place"))
    ends = given.select(place, "category").join(last_reached(kept.select("place", "next")), "place", "left")
    ends = ends.select(F.coalesce("next", "place").alias("place"), "category").where("category IS NOT NULL")
    return ends.join(steps.where("last").select(place), "place", "left_semi").select(F.col("place.name").alias("account_name"), "category")


def replay_edit_log(ledger: DataFrame, rules: DataFrame, edits: DataFrame, renames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The whole ledger and the shared rules after all valid category edits and renames."""
    log = edit_log(edits, renames)
    accounts, met = replay_accounts(ledger, log)
    ends = lookup(accounts.select(*ACCOUNT_KEY, "final_name", "final_category"), "account_name")
    rows = with_values_of(distinct_arrivals(ledger), ends, ACCOUNT_KEY)
    category = F.when(F.col("category") == UNCATEGORIZED, F.coalesce("final_category", "category")).otherwise(F.col("category"))
    rows = rows.withColumns({"category": category, "account_name": F.coalesce("final_name", "account_name")})
    return rows.select(*LEDGER_COLUMNS), replay_rules(rules, accounts, met, log)
