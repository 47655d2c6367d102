"""Payee categories: shared rules, category edits, renames and their effect on ledgers.

The shared rule table maps an exact counterparty name to a category for
every user's future imports. Users edit their own ledgers: they categorise
an account's Uncategorized rows, recategorise all its rows, or rename it.
Edits arrive as tables and apply to all users in one job; each returns new
tables, never updating in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import WHITESPACE, is_blank_or_null, strip_outer
from ledgerflow.operators.keyed import lookup
from ledgerflow.schemas import ARRIVAL_KEY, LEDGER_COLUMNS
from ledgerflow.session import checkpointed
from ledgerflow.sources.tables import distinct_arrivals

UNCATEGORIZED = "Uncategorized"
OTHER = "Other"
PLACEHOLDER_ACCOUNTS = ("", "Unknown", "Debit Card", "Credit Card")
ACCOUNT_KEY = ["username", "account_name"]


def current_rules(rules: DataFrame) -> DataFrame:
    """One rule per exact name: the smallest category by code point where documents disagree."""
    return rules.groupBy("account_name").agg(F.min("category").alias("category"))


def rule_conflicts(rules: DataFrame) -> DataFrame:
    """Names whose rule documents disagree, their categories and the one lookups use."""
    grouped = rules.groupBy("account_name").agg(
        F.array_sort(F.collect_set("category")).alias("categories"),
        F.min("category").alias("chosen"),
        F.count(F.lit(1)).alias("documents"),
    )
    return grouped.where(F.size("categories") >= 2).select(
        "account_name", "categories", "chosen", "documents"
    )


def account_current_category(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Per user and counterparty: the rule's category (or Uncategorized) and distinct ledger categories."""
    accounts = (
        ledger.where(F.col("account_name").isNotNull())
        .groupBy(*ACCOUNT_KEY)
        .agg(F.countDistinct("category").alias("ledger_categories"))
    )
    lookup = current_rules(rules).select("account_name", F.col("category").alias("__rule"))
    return accounts.join(lookup, "account_name", "left").select(
        "username",
        "account_name",
        F.coalesce(F.col("__rule"), F.lit(UNCATEGORIZED)).alias("rule_category"),
        "ledger_categories",
    )


def edit_category(edits: DataFrame) -> Column:
    """The category an edit sets: the custom text when Other was chosen."""
    return F.when(F.col("category") == OTHER, F.col("custom_category")).otherwise(F.col("category"))


def check_category_edits(edits: DataFrame) -> DataFrame:
    """Edits with ``new_category`` and ``reject_reason`` (null when the edit is valid)."""
    new = edit_category(edits)
    return edits.withColumn("new_category", new).withColumn(
        "reject_reason",
        F.when(is_blank_or_null("account_name"), F.lit("missing_account")).when(
            is_blank_or_null(new), F.lit("missing_category")
        ),
    )


def _valid_edits(edits: DataFrame) -> DataFrame:
    return check_category_edits(edits).where(F.col("reject_reason").isNull()).select(
        "username", "edit_seq", "account_name", "new_category"
    )


def refused_category_edits(edits: DataFrame) -> DataFrame:
    """Edits that were refused, with the reason."""
    return check_category_edits(edits).where(F.col("reject_reason").isNotNull()).select(
        "username", "edit_seq", "account_name", "category", "custom_category", "reject_reason"
    )


def _apply_to_ledger(ledger: DataFrame, decided: DataFrame, only_uncategorized: bool) -> DataFrame:
    """Set the decided category on matching rows of the deduplicated ledger."""
    rows = distinct_arrivals(ledger)
    joined = rows.join(lookup(decided.select(*ACCOUNT_KEY, "__new"), "account_name"), ACCOUNT_KEY, "left")
    matched = F.col("__new").isNotNull()
    if only_uncategorized:
        matched = matched & (F.col("category") == F.lit(UNCATEGORIZED))
    category = F.when(matched, F.col("__new")).otherwise(F.col("category"))
    return joined.withColumn("category", category).select(*LEDGER_COLUMNS)


def categorize_accounts(ledger: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply edits to the named accounts' Uncategorized rows only, in edit order.

    The first edit that sets a real category turns all the account's
    Uncategorized rows into it; later edits then find nothing to change.
    """
    decided = (
        _valid_edits(edits)
        .where(F.col("new_category") != F.lit(UNCATEGORIZED))
        .groupBy(*ACCOUNT_KEY)
        .agg(F.min_by("new_category", "edit_seq").alias("__new"))
    )
    return _apply_to_ledger(ledger, decided, only_uncategorized=True)


def recategorize_accounts(ledger: DataFrame, edits: DataFrame) -> DataFrame:
    """Set a category on all rows of the named accounts; the latest edit decides."""
    decided = (
        _valid_edits(edits)
        .groupBy(*ACCOUNT_KEY)
        .agg(F.max_by("new_category", "edit_seq").alias("__new"))
    )
    return _apply_to_ledger(ledger, decided, only_uncategorized=False)


def rule_writing_edits(ledger: DataFrame, edits: DataFrame, force: bool) -> DataFrame:
    """The valid edits that write a rule: at their turn they change (or, forced, match) a row.

    Forced, every edit on an account the user has writes. Without force only
    the edit that turns the account's Uncategorized rows into a real
    category changes anything: the first such edit, when the account has
    Uncategorized rows at all. Edits setting Uncategorized itself change
    nothing, and later edits find no Uncategorized rows left.
    """
    valid = _valid_edits(edits)
    if force:
        present = ledger.where(F.col("account_name").isNotNull()).select(*ACCOUNT_KEY).distinct()
        return valid.join(present, ACCOUNT_KEY, "left_semi")
    pending = (
        ledger.where(F.col("category") == F.lit(UNCATEGORIZED)).select(*ACCOUNT_KEY).distinct()
    )
    first_real = (
        valid.where(F.col("new_category") != F.lit(UNCATEGORIZED))
        .groupBy(*ACCOUNT_KEY)
        .agg(F.min("edit_seq").alias("edit_seq"))
    )
    return valid.join(first_real, [*ACCOUNT_KEY, "edit_seq"], "left_semi").join(
        pending, ACCOUNT_KEY, "left_semi"
    )


def upsert_category_rules(
    rules: DataFrame, ledger: DataFrame, edits: DataFrame, force: bool = False
) -> DataFrame:
    """The shared rules after the edits: the latest writing edit per name, else the current rule."""
    written = (
        rule_writing_edits(ledger, edits, force)
        .groupBy("account_name")
        .agg(F.max_by("new_category", "edit_seq").alias("__written"))
    )
    merged = current_rules(rules).join(written, "account_name", "full_outer")
    return merged.select(
        "account_name", F.coalesce(F.col("__written"), F.col("category")).alias("category")
    )


def check_renames(renames: DataFrame) -> DataFrame:
    """Renames with ``reject_reason``: both names must be non-empty and differ."""
    return renames.withColumn(
        "reject_reason",
        F.when(is_blank_or_null("old_name"), F.lit("missing_old_name"))
        .when(is_blank_or_null("new_name"), F.lit("missing_new_name"))
        .when(F.col("old_name") == F.col("new_name"), F.lit("same_name")),
    )


def _valid_renames(renames: DataFrame) -> DataFrame:
    return check_renames(renames).where(F.col("reject_reason").isNull()).select(
        "username", "edit_seq", "old_name", "new_name"
    )


def refused_renames(renames: DataFrame) -> DataFrame:
    """Renames that were refused, with the reason."""
    return check_renames(renames).where(F.col("reject_reason").isNotNull())


def rename_accounts(ledger: DataFrame, renames: DataFrame) -> DataFrame:
    """Rename counterparties, all renames of the call at once on the ledger as it was.

    Per user and old name the lowest edit_seq decides; a renamed row is not
    renamed again in the same call.
    """
    mapping = (
        _valid_renames(renames)
        .groupBy("username", "old_name")
        .agg(F.min_by("new_name", "edit_seq").alias("__new_name"))
        .withColumnRenamed("old_name", "account_name")
    )
    rows = distinct_arrivals(ledger).join(lookup(mapping, "account_name"), ACCOUNT_KEY, "left")
    return rows.withColumn(
        "account_name", F.coalesce(F.col("__new_name"), F.col("account_name"))
    ).select(*LEDGER_COLUMNS)


def rename_category_rules(rules: DataFrame, ledger: DataFrame, renames: DataFrame) -> DataFrame:
    """Move the shared rule of each renamed account to its new name.

    Only renames whose old name is among that user's ledger names count.
    Per old name the lowest edit_seq decides the new name. All these rules leave
    their old names at once, then arrive: a rule that stayed at the new name is kept
    before them, and of several arriving at one name the lowest edit_seq wins.
    Two names that swap so swap their rules.
    """
    rules_now = current_rules(rules)
    names = ledger.where(F.col("account_name").isNotNull()).select(*ACCOUNT_KEY).distinct()
    counted = _valid_renames(renames).join(
        names.withColumnRenamed("account_name", "old_name"), ["username", "old_name"], "left_semi"
    )
    moves = (
        counted.groupBy("old_name")
        .agg(
            F.min_by("new_name", "edit_seq").alias("new_name"),
            F.min("edit_seq").alias("edit_seq"),
        )
        .join(rules_now.withColumnRenamed("account_name", "old_name"), "old_name")
    )
    staying = rules_now.join(
        moves.select(F.col("old_name").alias("account_name")), "account_name", "left_anti"
    )
    arriving = (
        moves.join(staying.select(F.col("account_name").alias("new_name")), "new_name", "left_anti")
        .groupBy("new_name")
        .agg(F.min_by("category", "edit_seq").alias("category"))
        .withColumnRenamed("new_name", "account_name")
    )
    return staying.unionByName(arriving)


def unify_account_names(ledger: DataFrame) -> DataFrame:
    """The renames that give each counterparty one spelling in all ledgers.

    Names are spellings of one counterparty when they are equal but for case and
    white space. The spelling on most rows of all users stays (of equals, the smallest
    by code point); every user who has another gets a rename, with the rows it concerns.
    """
    spelling = F.regexp_replace(strip_outer(F.lower("account_name")), f"[{WHITESPACE}]+", " ")
    named = distinct_arrivals(ledger.where(F.col("account_name").isNotNull()).select(*ARRIVAL_KEY, "account_name"))
    per_user = named.groupBy("username", "account_name").agg(F.count("*").alias("ledger_rows"))
    per_user = checkpointed(per_user.withColumn("__payee", spelling).where(F.col("__payee") != ""))
    spellings = per_user.groupBy("__payee", "account_name").agg(F.sum("ledger_rows").alias("n"))
    chosen = spellings.groupBy("__payee").agg(
        F.min(F.struct((-F.col("n")).alias("n"), F.col("account_name").alias("new_name"))).alias("__chosen")
    )
    chosen = checkpointed(chosen.select("__payee", "__chosen.new_name"))
    return per_user.join(chosen, "__payee").where("account_name != new_name").select(
        "username", F.col("account_name").alias("old_name"), "new_name", "ledger_rows"
    )


def resolve_rename_chains(ledger: DataFrame, renames: DataFrame) -> DataFrame:
    """Each account's final name after replaying every rename as its own call, in edit order.

    Each rename points to the next rename of the same user, after it, whose
    old name is its new name (an as-of lookup done with a window over the
    renames of one user and name). Chains are then resolved by pointer
    doubling: every round joins each rename with the one it points to, so
    a chain of length n needs about log2(n) rounds of one-to-one joins.
    """
    valid = _valid_renames(renames)
    accounts = ledger.where(F.col("account_name").isNotNull()).select(*ACCOUNT_KEY).distinct()

    # Probes look for the first rename of their user and name after their seq:
    # one per rename (following it) and one per account (from the start).
    events = valid.select(
        "username", F.col("old_name").alias("name"), "edit_seq", F.lit(1).alias("kind"),
        F.col("edit_seq").alias("node"),
    )
    rename_probes = valid.select(
        "username", F.col("new_name").alias("name"), "edit_seq", F.lit(0).alias("kind"),
        F.col("edit_seq").alias("node"),
    )
    account_probes = accounts.select(
        "username", F.col("account_name").alias("name"), F.lit(None).cast("bigint").alias("edit_seq"),
        F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("node"),
    )
    after = (
        Window.partitionBy("username", "name")
        .orderBy(F.col("edit_seq").asc_nulls_first(), F.col("kind"))
        .rowsBetween(1, Window.unboundedFollowing)
    )
    probes = (
        events.unionByName(rename_probes)
        .unionByName(account_probes)
        .withColumn("next", F.min(F.when(F.col("kind") == 1, F.col("edit_seq"))).over(after))
        .where(F.col("kind") == 0)
    )
    links = probes.where(F.col("node").isNotNull()).select(
        "username", "node", "next", F.lit(1).alias("steps"), F.col("node").alias("last")
    )
    starts = probes.where(F.col("node").isNull()).select(
        "username", F.col("name").alias("account_name"), F.col("next").alias("first")
    )

    # Pointer doubling over the rename links.
    while True:
        target = links.select(
            F.col("username").alias("__t_user"),
            F.col("node").alias("__t_node"),
            F.col("next").alias("__t_next"),
            F.col("steps").alias("__t_steps"),
            F.col("last").alias("__t_last"),
        )
        links = checkpointed(
            links.join(
                target,
                (F.col("username") == F.col("__t_user")) & (F.col("next") == F.col("__t_node")),
                "left",
            )
            .select(
                "username",
                "node",
                F.when(F.col("__t_node").isNotNull(), F.col("__t_next")).otherwise(F.col("next")).alias("next"),
                (F.col("steps") + F.coalesce(F.col("__t_steps"), F.lit(0))).alias("steps"),
                F.coalesce(F.col("__t_last"), F.col("last")).alias("last"),
            ),
            eager=True,
        )
        if links.where(F.col("next").isNotNull()).isEmpty():
            break

    finals = links.join(
        valid.select("username", F.col("edit_seq").alias("last"), F.col("new_name").alias("__final")),
        ["username", "last"],
    ).select("username", F.col("node").alias("first"), "__final", "steps")
    resolved = starts.join(finals, ["username", "first"], "left")
    return resolved.select(
        "username",
        "account_name",
        F.coalesce(F.col("__final"), F.col("account_name")).alias("final_name"),
        F.coalesce(F.col("steps"), F.lit(0)).cast("int").alias("steps"),
    )


def payee_category_consensus(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Per counterparty, the category most users' rows give it, as a candidate shared rule."""
    rows = distinct_arrivals(
        ledger.where(
            F.col("account_name").isNotNull()
            & ~F.col("account_name").isin(*PLACEHOLDER_ACCOUNTS)
            & F.col("category").isNotNull()
            & (F.col("category") != F.lit(UNCATEGORIZED))
        ).select("username", "batch_id", "source_file", "row_no", "account_name", "category")
    )
    # Rows per payee, category and user, shared by the two aggregations below
    # through a checkpoint, so the ledger is scanned and shuffled once.
    per_user = checkpointed(
        rows.groupBy("account_name", "category", "username").agg(F.count(F.lit(1)).alias("n"))
    )
    counts = per_user.groupBy("account_name", "category").agg(F.sum("n").alias("n"))
    # Most rows first, then the smallest category: the minimum of (-rows, category).
    top = counts.groupBy("account_name").agg(F.min(F.struct((-F.col("n")).alias("neg"), "category")).alias("t"))
    users = per_user.groupBy("account_name").agg(F.countDistinct("username").alias("users"))
    lookup = current_rules(rules).select("account_name", F.col("category").alias("rule_category"))
    joined = top.join(users, "account_name").join(lookup, "account_name", "left")
    top_category = F.col("t.category")
    return joined.select(
        "account_name",
        top_category.alias("top_category"),
        (-F.col("t.neg")).cast("bigint").alias("top_rows"),
        "users",
        "rule_category",
        F.coalesce(top_category == F.col("rule_category"), F.lit(False)).alias("agrees"),
    )
