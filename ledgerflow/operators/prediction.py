"""Category suggestions for Uncategorized ledger rows, learned from categorised rows of all users.

Evidence is tried from the most to the least specific:

1. ``user_payee``: the category this user most often gave the same payee;
2. ``payee``: the category all users most often gave the payee;
3. ``rule``: the shared payee rule for the exact name;
4. ``words``: the most telling word of the payee name and description, the one
   whose rows most consistently have one category; looked up only for rows
   without any of the evidence above;
5. ``prior``: the most common category overall.

Everything is grouping and joining; no row's words or a category's rows are
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.categories import current_rules
from ledgerflow.operators.keyed import lookup
from ledgerflow.schemas import ARRIVAL_KEY
from ledgerflow.sources.tables import distinct_arrivals
from ledgerflow.session import checkpointed

UNCATEGORIZED = "Uncategorized"
PLACEHOLDER_ACCOUNTS = ("", "Unknown", "Debit Card", "Credit Card")
# Rows of another category that each word is taken to have besides those seen,
# so that a word seen once tells less than one seen often.
UNSEEN_ROWS = 1


def words(account: Column, description: Column) -> Column:
    """Distinct lower-case words of the payee name and description."""
    text = F.lower(F.concat_ws(" ", account, description))
    tokens = F.split(F.regexp_replace(text, r"[^\p{L}]+", " "), " ")
    return F.array_distinct(F.filter(tokens, lambda w: w != ""))


def _labelled(ledger: DataFrame) -> DataFrame:
    rows = ledger.where(F.col("category").isNotNull() & (F.col("category") != UNCATEGORIZED))
    return distinct_arrivals(rows.select(*ARRIVAL_KEY, "account_name", "description", "category"))


def _named(df: DataFrame) -> DataFrame:
    return df.where(F.col("account_name").isNotNull() & ~F.col("account_name").isin(*PLACEHOLDER_ACCOUNTS))


def _top_category(counts: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Most frequent category per key, ties to the smallest name."""
    best = counts.groupBy(*keys).agg(F.min(F.struct((-F.col("n")).alias("neg"), "category")).alias("t"))
    return best.select(*keys, F.col("t.category").alias(name))


def telling_words(labelled: DataFrame) -> DataFrame:
    """Per word its most frequent category and the share of its rows that have it (``trust``)."""
    found = labelled.select("category", F.explode(words(F.col("account_name"), F.col("description"))).alias("word"))
    counts = found.groupBy("word", "category").agg(F.count(F.lit(1)).alias("n"))
    per_word = counts.groupBy("word").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), "category")).alias("t"), F.sum("n").alias("rows")
    )
    trust = -F.col("t.neg") / (F.col("rows") + F.lit(UNSEEN_ROWS))
    return per_word.select("word", F.col("t.category").alias("category"), trust.alias("trust"))


def predict_categories(ledger: DataFrame, rules: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """A suggested category and the evidence used, for each Uncategorized row (or each ``targets`` row)."""
    # Categorised rows feed every kind of evidence; a checkpoint makes the
    # ledger scan and deduplication run once for all of them.
    labelled = checkpointed(_labelled(ledger))
    if targets is None:
        targets = distinct_arrivals(
            ledger.where(F.col("category") == UNCATEGORIZED).select(*ARRIVAL_KEY, "account_name", "description")
        )
    named = _named(labelled)
    by_user = _top_category(
        named.groupBy("username", "account_name", "category").agg(F.count(F.lit(1)).alias("n")),
        ["username", "account_name"],
        "user_payee",
    )
    by_payee = _top_category(
        named.groupBy("account_name", "category").agg(F.count(F.lit(1)).alias("n")),
        ["account_name"],
        "payee",
    )
    by_rule = current_rules(rules).withColumnRenamed("category", "rule")
    by_account = by_payee.join(by_rule, "account_name", "full")
    # The overall most common category is one value; it is read once as a literal.
    top = labelled.groupBy("category").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "category").first()
    prior = F.lit(top["category"] if top else None).cast("string")

    by_name = checkpointed(
        targets.join(lookup(by_user, "account_name"), ["username", "account_name"], "left")
        .join(lookup(by_account, "account_name"), "account_name", "left")
    )
    unnamed = by_name.where(F.coalesce("user_payee", "payee", "rule").isNull())
    by_words = (
        unnamed.select(*ARRIVAL_KEY, F.explode(words(F.col("account_name"), F.col("description"))).alias("word"))
        .join(lookup(checkpointed(telling_words(labelled)), "word"), "word")
        .groupBy(*ARRIVAL_KEY)
        .agg(F.max(F.struct("trust", "category")).alias("best"))
        .select(*ARRIVAL_KEY, F.col("best.category").alias("words"))
    )
    joined = by_name.join(by_words, ARRIVAL_KEY, "left").withColumn("prior", prior)
    evidence = ["user_payee", "payee", "rule", "words", "prior"]
    method = None
    for name in evidence:
        cond = F.col(name).isNotNull()
        method = F.when(cond, F.lit(name)) if method is None else method.when(cond, F.lit(name))
    return joined.select(
        *ARRIVAL_KEY,
        "account_name",
        F.coalesce(*[F.col(n) for n in evidence]).alias("predicted_category"),
        method.alias("method"),
    )
