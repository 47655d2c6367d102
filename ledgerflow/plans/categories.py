"""Categorisation jobs: rule lookups, category edits, renames and the tables they write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import categories as ops
from ledgerflow.operators import replay
from ledgerflow.plans.common import SQL_DEDUP_LEDGER, SQL_NORMALIZE, SQL_WHITESPACE
from ledgerflow.sources import books, sinks
from ledgerflow.sources.tables import distinct_arrivals, read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def account_current_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and counterparty, the category the shared rules assign."""
    return ops.account_current_category(_t(spark, data_dir, "ledger"), _t(spark, data_dir, "payee_rules"))


def rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payee names whose rule documents disagree, and the category lookups use."""
    return ops.rule_conflicts(_t(spark, data_dir, "payee_rules"))


def categorize_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ledger after applying category edits to Uncategorized rows."""
    return ops.categorize_accounts(_t(spark, data_dir, "ledger"), _t(spark, data_dir, "category_edits"))


def recategorize_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ledger after setting edited categories on all rows of the named accounts."""
    return ops.recategorize_accounts(_t(spark, data_dir, "ledger"), _t(spark, data_dir, "category_edits"))


def upsert_category_rules(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """The shared rules after the edits that changed (or, forced, matched) ledger rows."""
    return ops.upsert_category_rules(
        _t(spark, data_dir, "payee_rules"),
        _t(spark, data_dir, "ledger"),
        _t(spark, data_dir, "category_edits"),
        force,
    )


def rename_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ledger after applying all renames at once."""
    return ops.rename_accounts(_t(spark, data_dir, "ledger"), _t(spark, data_dir, "account_renames"))


def rename_category_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared rules after moving each renamed account's rule to its new name."""
    return ops.rename_category_rules(
        _t(spark, data_dir, "payee_rules"),
        _t(spark, data_dir, "ledger"),
        _t(spark, data_dir, "account_renames"),
    )


def resolve_rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's final name after replaying renames one call at a time."""
    return ops.resolve_rename_chains(_t(spark, data_dir, "ledger"), _t(spark, data_dir, "account_renames"))


def unify_account_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renames that give each counterparty one spelling in all ledgers."""
    return ops.unify_account_names(_t(spark, data_dir, "ledger"))


def payee_category_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category most rows give each counterparty across users, against its rule."""
    return ops.payee_category_consensus(_t(spark, data_dir, "ledger"), _t(spark, data_dir, "payee_rules"))


def replay_edit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ledger after all category edits and renames, each made in its turn."""
    names = ("ledger", "payee_rules", "category_edits", "account_renames")
    return replay.replay_edit_log(*(_t(spark, data_dir, name) for name in names))[0]


def write_replayed_edits(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Replay category edits and renames and write the new ledger, rules and refused steps under ``out_dir``."""
    edits, renames = _t(spark, data_dir, "category_edits"), _t(spark, data_dir, "account_renames")
    ledger, rules = replay.replay_edit_log(_t(spark, data_dir, "ledger"), _t(spark, data_dir, "payee_rules"), edits, renames)
    names = ("ledger", "payee_rules", "refused_edits", "refused_renames")
    paths = {name: f"{out_dir}/{name}" for name in names}
    sinks.write_ledger(ledger, paths["ledger"])
    sinks.write_table(rules, paths["payee_rules"])
    sinks.write_table(ops.refused_category_edits(edits), paths["refused_edits"])
    sinks.write_table(ops.refused_renames(renames), paths["refused_renames"])
    return paths


def write_category_edits(
    spark: SparkSession, data_dir: str, out_dir: str, force: bool = False
) -> dict[str, str]:
    """Apply category edits and write the new ledger, rules and refused edits under ``out_dir``.

    Both tables derive from the tables as they were before the edits, so a
    retried run writes the same result. Without force only Uncategorized
    rows change; only users with changed rows get a rewritten ledger.
    """
    ledger = _t(spark, data_dir, "ledger")
    edits = _t(spark, data_dir, "category_edits")
    rules = _t(spark, data_dir, "payee_rules")
    if force:
        new_ledger = ops.recategorize_accounts(ledger, edits)
    else:
        new_ledger = ops.categorize_accounts(ledger, edits)
    # An edit that writes a rule is one that reaches rows of its user.
    changed_users = ops.rule_writing_edits(ledger, edits, force).select("username").distinct()
    paths = {
        "ledger": f"{out_dir}/ledger",
        "rules": f"{out_dir}/payee_rules",
        "refused": f"{out_dir}/refused_edits",
    }
    sinks.replace_user_ledgers(
        distinct_arrivals(ledger),
        new_ledger.join(changed_users, "username", "left_semi"),
        paths["ledger"],
    )
    sinks.write_table(ops.upsert_category_rules(rules, ledger, edits, force), paths["rules"])
    sinks.write_table(ops.refused_category_edits(edits), paths["refused"])
    return paths


def write_renames(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Apply renames and write the new ledger, moved rules and refused renames under ``out_dir``."""
    ledger = _t(spark, data_dir, "ledger")
    renames = _t(spark, data_dir, "account_renames")
    rules = _t(spark, data_dir, "payee_rules")
    paths = {
        "ledger": f"{out_dir}/ledger",
        "rules": f"{out_dir}/payee_rules",
        "refused": f"{out_dir}/refused_renames",
    }
    sinks.write_ledger(ops.rename_accounts(ledger, renames), paths["ledger"])
    sinks.write_table(ops.rename_category_rules(rules, ledger, renames), paths["rules"])
    sinks.write_table(ops.refused_renames(renames), paths["refused"])
    return paths


def edit_books(spark: SparkSession, table: str, edits: DataFrame, run_dir: str, force: bool = False) -> None:
    """Apply category edits to the books in the catalog, copying only groups with users whose rows change.

    Without force, only Uncategorized rows change. See :func:`ledgerflow.sources.books.change_books` for ``run_dir``.
    """
    apply = ops.recategorize_accounts if force else ops.categorize_accounts
    changing = ops.rule_writing_edits(books.books_near(spark, table, edits), edits, force)
    books.change_books(spark, table, changing, lambda ledger: apply(ledger, edits), run_dir)


def rename_in_books(spark: SparkSession, table: str, renames: DataFrame, run_dir: str) -> None:
    """Apply renames, all at once, to the books in the catalog, copying only groups of the users who rename."""
    valid = ops.check_renames(renames).where("reject_reason IS NULL")
    books.change_books(spark, table, valid, lambda ledger: ops.rename_accounts(ledger, renames), run_dir)


_L = f"({SQL_DEDUP_LEDGER})"
_RULES = "(SELECT account_name, min(category) AS category FROM payee_rules GROUP BY 1)"
_EDITS = """(SELECT *, CASE WHEN category = 'Other' THEN custom_category ELSE category END AS new_category
   FROM category_edits)"""
_VALID_EDITS = f"""(SELECT username, edit_seq, account_name, new_category FROM {_EDITS} e
   WHERE account_name IS NOT NULL AND account_name <> ''
     AND new_category IS NOT NULL AND new_category <> '')"""
_VALID_RENAMES = """(SELECT username, edit_seq, old_name, new_name FROM account_renames
   WHERE old_name IS NOT NULL AND old_name <> '' AND new_name IS NOT NULL AND new_name <> ''
     AND old_name <> new_name)"""

ACCOUNT_CURRENT_CATEGORY_SQL = f"""
SELECT a.username, a.account_name, COALESCE(r.category, 'Uncategorized') AS rule_category,
       a.ledger_categories
FROM (SELECT username, account_name, count(DISTINCT category) AS ledger_categories
      FROM ledger WHERE account_name IS NOT NULL GROUP BY 1, 2) a
LEFT JOIN {_RULES} r ON r.account_name = a.account_name
"""

RULE_CONFLICTS_SQL = """
SELECT account_name, list_sort(list(DISTINCT category)) AS categories, min(category) AS chosen,
       count(*) AS documents
FROM payee_rules GROUP BY 1 HAVING count(DISTINCT category) >= 2
"""

CATEGORIZE_ACCOUNTS_SQL = f"""
WITH d AS (SELECT username, account_name, arg_min(new_category, edit_seq) AS new_category
           FROM {_VALID_EDITS} v WHERE new_category <> 'Uncategorized' GROUP BY 1, 2)
SELECT l.username, l.batch_id, l.source_file, l.row_no, l.txn_id, l.txn_date, l.account_name,
       CASE WHEN d.new_category IS NOT NULL AND l.category = 'Uncategorized' THEN d.new_category
            ELSE l.category END AS category,
       l.description, l.debit, l.credit, l.payment_method
FROM {_L} l LEFT JOIN d ON d.username = l.username AND d.account_name = l.account_name
"""

RECATEGORIZE_ACCOUNTS_SQL = f"""
WITH d AS (SELECT username, account_name, arg_max(new_category, edit_seq) AS new_category
           FROM {_VALID_EDITS} v GROUP BY 1, 2)
SELECT l.username, l.batch_id, l.source_file, l.row_no, l.txn_id, l.txn_date, l.account_name,
       COALESCE(d.new_category, l.category) AS category,
       l.description, l.debit, l.credit, l.payment_method
FROM {_L} l LEFT JOIN d ON d.username = l.username AND d.account_name = l.account_name
"""

UPSERT_CATEGORY_RULES_SQL = f"""
WITH v AS {_VALID_EDITS},
pending AS (SELECT DISTINCT username, account_name FROM ledger WHERE category = 'Uncategorized'),
first_real AS (SELECT username, account_name, min(edit_seq) AS s FROM v
               WHERE new_category <> 'Uncategorized' GROUP BY 1, 2),
w AS (SELECT v.* FROM v
      JOIN pending p ON p.username = v.username AND p.account_name = v.account_name
      JOIN first_real f ON f.username = v.username AND f.account_name = v.account_name
      WHERE v.edit_seq = f.s),
written AS (SELECT account_name, arg_max(new_category, edit_seq) AS category FROM w GROUP BY 1)
SELECT COALESCE(r.account_name, w.account_name) AS account_name,
       COALESCE(w.category, r.category) AS category
FROM {_RULES} r FULL OUTER JOIN written w ON w.account_name = r.account_name
"""

RENAME_ACCOUNTS_SQL = f"""
WITH m AS (SELECT username, old_name, arg_min(new_name, edit_seq) AS new_name
           FROM {_VALID_RENAMES} v GROUP BY 1, 2)
SELECT l.username, l.batch_id, l.source_file, l.row_no, l.txn_id, l.txn_date,
       COALESCE(m.new_name, l.account_name) AS account_name, l.category, l.description,
       l.debit, l.credit, l.payment_method
FROM {_L} l LEFT JOIN m ON m.username = l.username AND m.old_name = l.account_name
"""

RENAME_CATEGORY_RULES_SQL = f"""
WITH r AS {_RULES},
names AS (SELECT DISTINCT username, account_name FROM ledger WHERE account_name IS NOT NULL),
counted AS (SELECT v.* FROM {_VALID_RENAMES} v
            JOIN names n ON n.username = v.username AND n.account_name = v.old_name),
moves AS (SELECT c.old_name, arg_min(c.new_name, c.edit_seq) AS new_name, min(c.edit_seq) AS seq
          FROM counted c GROUP BY 1),
moved AS (SELECT m.*, r.category FROM moves m JOIN r ON r.account_name = m.old_name),
arriving AS (SELECT new_name AS account_name, arg_min(category, seq) AS category FROM moved
             WHERE new_name NOT IN (SELECT account_name FROM r WHERE account_name NOT IN (SELECT old_name FROM moved))
             GROUP BY 1)
SELECT account_name, category FROM r WHERE account_name NOT IN (SELECT old_name FROM moved)
UNION ALL
SELECT account_name, category FROM arriving
"""

PAYEE_CATEGORY_CONSENSUS_SQL = f"""
WITH rows AS (SELECT * FROM {_L} l
              WHERE account_name IS NOT NULL
                AND account_name NOT IN ('', 'Unknown', 'Debit Card', 'Credit Card')
                AND category IS NOT NULL AND category <> 'Uncategorized'),
c AS (SELECT account_name, category, count(*) AS n FROM rows GROUP BY 1, 2),
t AS (SELECT account_name, arg_min(category, (-n, category)) AS top_category, max(n) AS top_rows
      FROM c GROUP BY 1),
u AS (SELECT account_name, count(DISTINCT username) AS users FROM rows GROUP BY 1)
SELECT t.account_name, t.top_category, t.top_rows, u.users, r.category AS rule_category,
       COALESCE(t.top_category = r.category, false) AS agrees
FROM t JOIN u ON u.account_name = t.account_name
LEFT JOIN {_RULES} r ON r.account_name = t.account_name
"""


def predict_uncategorized_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """A suggested category, and the evidence behind it, for each Uncategorized ledger row."""
    from ledgerflow.operators.prediction import predict_categories

    return predict_categories(_t(spark, data_dir, "ledger"), _t(spark, data_dir, "payee_rules"))

RESOLVE_RENAME_CHAINS_SQL = f"""
WITH RECURSIVE v AS {_VALID_RENAMES},
accounts AS (SELECT DISTINCT username, account_name FROM ledger WHERE account_name IS NOT NULL),
walk AS (
  SELECT username, account_name, account_name AS current_name, CAST(-1 AS BIGINT) AS seq, 0 AS steps
  FROM accounts
  UNION ALL
  SELECT w.username, w.account_name, n.new_name, n.edit_seq, w.steps + 1
  FROM walk w
  JOIN v n ON n.username = w.username AND n.old_name = w.current_name AND n.edit_seq > w.seq
  WHERE n.edit_seq = (SELECT min(x.edit_seq) FROM v x
                      WHERE x.username = w.username AND x.old_name = w.current_name AND x.edit_seq > w.seq)
)
SELECT username, account_name, arg_max(current_name, steps) AS final_name,
       CAST(max(steps) AS INTEGER) AS steps
FROM walk GROUP BY 1, 2
"""

UNIFY_ACCOUNT_NAMES_SQL = f"""
WITH u AS (SELECT username, account_name, count(*) AS ledger_rows,
                  regexp_replace({SQL_NORMALIZE.format(c="account_name")}, '[' || {SQL_WHITESPACE} || ']+', ' ', 'g') AS payee
           FROM {_L} l WHERE account_name IS NOT NULL GROUP BY 1, 2),
s AS (SELECT payee, account_name, sum(ledger_rows) AS n FROM u WHERE payee <> '' GROUP BY 1, 2),
c AS (SELECT payee, arg_min(account_name, (-n, account_name)) AS new_name FROM s GROUP BY 1)
SELECT u.username, u.account_name AS old_name, c.new_name, u.ledger_rows
FROM u JOIN c ON c.payee = u.payee WHERE u.account_name <> c.new_name
"""
