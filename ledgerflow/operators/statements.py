"""Bank-statement import: parse, enrich, drop incomplete rows, categorise and skip known ids.

The import is one declarative plan over all users' statement rows:

1. one row per (user, file, sheet row), since a re-sent sheet repeats rows;
2. typed columns from the positional text cells (date, description, amounts)
   and enrichment of the description (counterparty, payment method, id);
3. rows missing two or more of date, description, debit and credit drop out;
4. rows without an id get a deterministic surrogate from their content and
   their occurrence among equal rows of the file, so re-imports match;
5. the shared payee rules categorise each row by its exact counterparty;
6. ids the user already has are skipped, and an id found in several new
   files belongs to the file first by name (repeats inside it all stay).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import parse_amount
from ledgerflow.functions.dates import parse_statement_date
from ledgerflow.functions.descriptions import (
    classify_payment_method,
    extract_account_name,
    extract_txn_id,
)
from ledgerflow.functions.ids import encode_values, surrogate_txn_id
from ledgerflow.operators.categories import current_rules
from ledgerflow.operators.keyed import lookup, sent_if_small, with_keys_of, with_values_of
from ledgerflow.operators.ranking import number_rows
from ledgerflow.schemas import ARRIVAL_KEY, LEDGER_COLUMNS, STATEMENT_KEY
from ledgerflow.sources.tables import distinct_arrivals, distinct_statement_rows
from ledgerflow.session import checkpointed

UNCATEGORIZED = "Uncategorized"
# Counterparty names that stand for no payee at all.
PLACEHOLDER_ACCOUNTS = ("Unknown", "Debit Card", "Credit Card", "")
# The values that identify a statement row's content for surrogate ids.
CONTENT_KEY = ["username", "txn_date", "description", "debit", "credit"]

ADDED, KNOWN = "added", "known"


def project_statement_columns(lines: DataFrame) -> DataFrame:
    """Name the positional cells: date, description, debit and credit text (value date and reference dropped)."""
    return distinct_statement_rows(lines.select(*STATEMENT_KEY, "c1", "c3", "c5", "c6")).select(
        *STATEMENT_KEY,
        F.col("c1").alias("txn_date_text"),
        F.col("c3").alias("description"),
        F.col("c5").alias("debit_text"),
        F.col("c6").alias("credit_text"),
    )


def parse_statement_rows(lines: DataFrame) -> DataFrame:
    """Typed and enriched statement rows, one per (user, file, sheet row), junk included."""
    rows = distinct_statement_rows(lines.select(*STATEMENT_KEY, "c1", "c3", "c5", "c6"))
    return rows.select(
        *STATEMENT_KEY,
        parse_statement_date("c1").alias("txn_date"),
        F.col("c3").alias("description"),
        parse_amount("c5").alias("debit"),
        parse_amount("c6").alias("credit"),
        extract_account_name("c3").alias("account_name"),
        classify_payment_method("c3").alias("payment_method"),
        extract_txn_id("c3").alias("extracted_id"),
    )


def _missing_count():
    return sum(
        F.when(F.col(c).isNull(), 1).otherwise(0) for c in ("txn_date", "description", "debit", "credit")
    )


def is_complete():
    """At most one of date, description, debit and credit is missing."""
    return _missing_count() <= 1


def drop_incomplete_rows(parsed: DataFrame) -> DataFrame:
    """Keep parsed rows missing at most one of date, description, debit and credit.

    A filter on parsed columns would be moved below the parsing and parse every cell a
    second time; it stays above ``inline``, so that each cell is parsed once.
    """
    rows = parsed.select(F.inline(F.array(F.struct(*parsed.columns))))
    return rows.where(is_complete())


def assign_surrogate_ids(complete: DataFrame) -> DataFrame:
    """Surrogate ids for complete rows without an extracted id.

    ``occurrence`` numbers rows of one file with equal user, date,
    description and amounts (null equal to null) by sheet row; the id is a
    digest of those five values and the occurrence only. Rows are numbered by
    their key and a digest, without their text.
    """
    missing = complete.where(F.col("extracted_id").isNull())
    content = F.unhex(F.sha2(encode_values(*CONTENT_KEY), 256)).alias("__content")
    keys = number_rows(
        missing.select(*STATEMENT_KEY, content), ["username", "source_file", "__content"], ["row_no"], name="occurrence"
    )
    return missing.join(keys.drop("__content"), STATEMENT_KEY).withColumn(
        "txn_id",
        surrogate_txn_id("username", "txn_date", "description", "debit", "credit", "occurrence"),
    )


def with_txn_ids(complete: DataFrame) -> DataFrame:
    """Complete rows with their id: the extracted one, else a surrogate.

    Only rows without an extracted id are numbered; the two kinds of row are
    unioned back. Callers pass ``complete`` checkpointed (see
    :func:`complete_rows`) so that parsing runs once for both branches. The numbered
    rows are checkpointed too, since callers read the result more than once.
    """
    extracted = complete.where(F.col("extracted_id").isNotNull()).withColumn("txn_id", F.col("extracted_id"))
    generated = assign_surrogate_ids(complete).drop("occurrence")
    return extracted.unionByName(checkpointed(generated.select(*extracted.columns)))


def parsed_rows(lines: DataFrame) -> DataFrame:
    """Parsed statement rows, checkpointed.

    Several branches of the import and its summary read these rows; the
    checkpoint (in the shared checkpoint folder) makes the scan,
    deduplication and parsing run once and gives a lost executor a place to
    recover from.
    """
    return checkpointed(parse_statement_rows(lines))


def complete_rows(lines: DataFrame) -> DataFrame:
    """Parsed statement rows that pass drop_incomplete_rows."""
    return drop_incomplete_rows(parsed_rows(lines))


def assign_category(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Category of each row from the shared rule for its exact counterparty, else Uncategorized."""
    categories = lookup(checkpointed(current_rules(rules)), "account_name").withColumnRenamed("category", "__rule_category")
    return rows.join(sent_if_small(categories), "account_name", "left").withColumn(
        "category", F.coalesce(F.col("__rule_category"), F.lit(UNCATEGORIZED))
    ).drop("__rule_category")


def classify_new_ids(rows: DataFrame, ledger: DataFrame, streamed: DataFrame | None = None) -> DataFrame:
    """Mark rows with ids as added or known.

    Known: the user's ledger has the id, or another file owns it. The first
    file by name owns an id, but for ids in ``streamed``, ledger rows that
    earlier parts of the same import added: those belong to the file they came
    from, whose further rows are added too.

    Only ids that the ledger or several files have can make a row known. They are looked
    up for the rows; the other rows are not shuffled.
    """
    key = ["username", "txn_id"]
    ids = checkpointed(rows.groupBy(*key).agg(F.min("source_file").alias("__owner"), F.max("source_file").alias("__last")))
    shared = ids.where(F.col("__owner") != F.col("__last")).drop("__last")
    stored = with_keys_of(ledger.select(*key), ids, key, exactly=False).withColumn("__in_ledger", F.lit(True))
    met, owner = shared.unionByName(stored, allowMissingColumns=True), F.min("__owner")
    if streamed is not None:
        before = with_keys_of(streamed.select(*key, F.col("source_file").alias("__before")), ids, key, exactly=False)
        met, owner = met.unionByName(before, allowMissingColumns=True), F.coalesce(F.min("__before"), owner)
    met = checkpointed(met.groupBy(*key).agg(owner.alias("__owner"), F.max("__in_ledger").alias("__in_ledger")))
    marked = with_values_of(rows, lookup(met, "txn_id"), key)
    own = F.col("source_file") == F.coalesce("__owner", "source_file")
    status = (
        F.when(F.col("__in_ledger"), F.lit(KNOWN))
        .when(own & F.col("username").isNotNull() & F.col("txn_id").isNotNull(), F.lit(ADDED))
        .otherwise(F.lit(KNOWN))
    )
    return marked.withColumn("status", status).drop("__in_ledger", "__owner")


def new_transactions(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Complete rows with an extracted id the user lacks, kept from the first file by name."""
    complete = drop_incomplete_rows(parse_statement_rows(lines)).where(
        F.col("extracted_id").isNotNull()
    )
    rows = checkpointed(complete.select(*STATEMENT_KEY, F.col("extracted_id").alias("txn_id")))
    return classify_new_ids(rows, ledger).where(F.col("status") == ADDED).select(
        *STATEMENT_KEY, "txn_id"
    )


def lines_without_id(lines: DataFrame) -> DataFrame:
    """The statement lines whose description holds no transaction id."""
    return lines.where(extract_txn_id("c3").isNull())


def import_statements(
    lines: DataFrame, rules: DataFrame, ledger: DataFrame, batch_id: int, streamed: DataFrame | None = None
) -> DataFrame:
    """The ledger rows an import adds, in ledger column order.

    ``streamed`` holds what earlier parts of the same import added.
    """
    classified = classify_new_ids(with_txn_ids(complete_rows(lines)), ledger, streamed)
    return assign_category(classified.where(F.col("status") == ADDED), rules).select(
        "username",
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        "source_file",
        "row_no",
        "txn_id",
        "txn_date",
        "account_name",
        "category",
        "description",
        "debit",
        "credit",
        "payment_method",
    ).select(*LEDGER_COLUMNS)


def statement_import_summary(lines: DataFrame, rules: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per file: rows read, incomplete rows dropped, rows already known and rows added."""
    parsed = parsed_rows(lines)
    read = parsed.groupBy("username", "source_file").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(~is_complete(), 1)).alias("rows_incomplete"),
    )
    classified = classify_new_ids(with_txn_ids(drop_incomplete_rows(parsed)), ledger)
    outcome = classified.groupBy("username", "source_file").agg(
        F.count(F.when(F.col("status") == KNOWN, 1)).alias("rows_known"),
        F.count(F.when(F.col("status") == ADDED, 1)).alias("rows_added"),
    )
    return read.join(outcome, ["username", "source_file"], "left").select(
        "username",
        "source_file",
        "rows_read",
        "rows_incomplete",
        F.coalesce(F.col("rows_known"), F.lit(0)).cast("bigint").alias("rows_known"),
        F.coalesce(F.col("rows_added"), F.lit(0)).cast("bigint").alias("rows_added"),
    )


def rule_coverage(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Per file: complete rows, how many the rules categorise, and payees without a rule."""
    complete = drop_incomplete_rows(parse_statement_rows(lines))
    categorised = assign_category(complete, rules)
    unmatched = (F.col("category") == UNCATEGORIZED) & ~F.col("account_name").isin(
        *PLACEHOLDER_ACCOUNTS
    )
    return categorised.groupBy("username", "source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("category") != UNCATEGORIZED, 1)).alias("categorized"),
        F.countDistinct(F.when(unmatched, F.col("account_name"))).alias("unmatched_payees"),
    )


def reconcile_statements(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each complete statement row with an id of its own, held against the user's ledger rows of that id.

    ``status`` is ``missing`` without such rows, ``matched`` if one has the same date
    and amounts (a null amount is 0), else ``conflict``: an import skips the row,
    though the ledger holds something else under its id. Ledger rows are reduced to
    the statements' ids and counted by content before they are joined, so that an id
    with many rows on both sides doesn't multiply.
    """
    key, content = ["username", "txn_id"], ["txn_date", "debit", "credit"]
    parsed = drop_incomplete_rows(parse_statement_rows(lines)).where(F.col("extracted_id").isNotNull())
    rows = checkpointed(parsed.select(*STATEMENT_KEY, F.col("extracted_id").alias("txn_id"), *content))
    ids = checkpointed(rows.select(*key).distinct())
    stored = distinct_arrivals(with_keys_of(ledger.select(*ARRIVAL_KEY, "txn_id", *content), ids, key))
    amounts = [F.coalesce(name, F.lit(0)).alias(f"__{name}") for name in ("debit", "credit")]
    kinds = checkpointed(
        stored.groupBy(*key, F.col("txn_date").alias("__date"), *amounts).agg(F.count("*").alias("n"))
    )
    totals = checkpointed(kinds.groupBy(*key).agg(F.sum("n").alias("ledger_rows")))
    same = (
        F.col("txn_date").eqNullSafe(F.col("__date"))
        & (F.coalesce("debit", F.lit(0)) == F.col("__debit"))
        & (F.coalesce("credit", F.lit(0)) == F.col("__credit"))
    )
    kinds = kinds.select(F.col("username").alias("__user"), F.col("txn_id").alias("__id"), "__date", "__debit", "__credit")
    found = rows.join(totals, key, "left").join(
        kinds, (F.col("username") == F.col("__user")) & (F.col("txn_id") == F.col("__id")) & same, "left"
    )
    status = F.when(F.col("ledger_rows").isNull(), "missing").when(F.col("__id").isNotNull(), "matched")
    return found.select(
        *STATEMENT_KEY,
        "txn_id",
        *content,
        F.coalesce("ledger_rows", F.lit(0)).alias("ledger_rows"),
        status.otherwise("conflict").alias("status"),
    )
