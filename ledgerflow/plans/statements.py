"""Statement import jobs: per-cell parsing, enrichment, the import itself and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import parse_amount as parse_amount_col
from ledgerflow.functions.dates import MONTH_ABBREVIATIONS
from ledgerflow.functions.dates import parse_statement_date as parse_date_col
from ledgerflow.functions.descriptions import (
    CARD_ACCOUNT_RULES,
    PAYMENT_METHOD_RULES,
)
from ledgerflow.functions.descriptions import (
    classify_payment_method as method_col,
)
from ledgerflow.functions.descriptions import (
    extract_account_name as account_col,
)
from ledgerflow.functions.descriptions import (
    extract_txn_id as txn_id_col,
)
from ledgerflow.operators import statements as ops
from ledgerflow.plans.common import SQL_STRIP, sql_parse_amount
from ledgerflow.schemas import LEDGER, STATEMENT_KEY
from ledgerflow.sources import sinks, workbooks
from ledgerflow.sources.tables import distinct_statement_rows, matching_paths, read_path, read_table
from ledgerflow.session import checkpointed

DEFAULT_IMPORT_BATCH = 1


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statement_lines")


def parse_statement_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each statement row's date text and the date it reads as."""
    rows = distinct_statement_rows(_lines(spark, data_dir))
    return rows.select(*STATEMENT_KEY, F.col("c1").alias("txn_date_text"), parse_date_col("c1").alias("txn_date"))


def parse_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each statement row's debit and credit text as whole rupees."""
    rows = distinct_statement_rows(_lines(spark, data_dir))
    return rows.select(
        *STATEMENT_KEY,
        F.col("c5").alias("debit_text"),
        parse_amount_col("c5").alias("debit"),
        F.col("c6").alias("credit_text"),
        parse_amount_col("c6").alias("credit"),
    )


def extract_account_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each statement description's counterparty."""
    rows = distinct_statement_rows(_lines(spark, data_dir))
    return rows.select(*STATEMENT_KEY, F.col("c3").alias("description"), account_col("c3").alias("account_name"))


def classify_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each statement description's payment method."""
    rows = distinct_statement_rows(_lines(spark, data_dir))
    return rows.select(*STATEMENT_KEY, F.col("c3").alias("description"), method_col("c3").alias("payment_method"))


def extract_txn_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each statement description's bank transaction id (null when it has none)."""
    rows = distinct_statement_rows(_lines(spark, data_dir))
    return rows.select(*STATEMENT_KEY, F.col("c3").alias("description"), txn_id_col("c3").alias("txn_id"))


def project_statement_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The named date, description, debit and credit cells of every statement row."""
    return ops.project_statement_columns(_lines(spark, data_dir))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed statement rows missing at most one of date, description, debit and credit."""
    parsed = ops.drop_incomplete_rows(ops.parse_statement_rows(_lines(spark, data_dir)))
    return parsed.select(*STATEMENT_KEY, "txn_date", "description", "debit", "credit")


def assign_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic ids for complete statement rows without an extracted id."""
    complete = ops.drop_incomplete_rows(ops.parse_statement_rows(_lines(spark, data_dir)))
    return ops.assign_surrogate_ids(complete).select(*STATEMENT_KEY, "occurrence", "txn_id")


def assign_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each statement row's counterparty and the category the shared rules give it."""
    parsed = ops.parse_statement_rows(_lines(spark, data_dir))
    return ops.assign_category(parsed, read_table(spark, data_dir, "payee_rules")).select(
        *STATEMENT_KEY, "account_name", "category"
    )


def new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows whose extracted id the user lacks, first file by name owning each id."""
    return ops.new_transactions(_lines(spark, data_dir), read_table(spark, data_dir, "ledger"))


def import_statements(
    spark: SparkSession, data_dir: str, batch_id: int = DEFAULT_IMPORT_BATCH
) -> DataFrame:
    """The ledger rows importing every statement row would add."""
    return ops.import_statements(
        _lines(spark, data_dir),
        read_table(spark, data_dir, "payee_rules"),
        read_table(spark, data_dir, "ledger"),
        batch_id,
    )


def statement_import_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per statement file: rows read, incomplete, already known and added."""
    return ops.statement_import_summary(
        _lines(spark, data_dir),
        read_table(spark, data_dir, "payee_rules"),
        read_table(spark, data_dir, "ledger"),
    )


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per statement file: importable rows, how many rules categorise, payees without a rule."""
    return ops.rule_coverage(_lines(spark, data_dir), read_table(spark, data_dir, "payee_rules"))


def scan_statement_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw cell rows of all uploaded ``.xlsx`` statements, and one error row per unreadable workbook."""
    return workbooks.decode_workbooks(read_table(spark, data_dir, "statement_workbooks"))


def reconcile_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the bank's transactions the ledger holds, lacks or hides behind an id of something else."""
    return ops.reconcile_statements(_lines(spark, data_dir), read_table(spark, data_dir, "ledger"))


def run_statement_import(
    spark: SparkSession,
    lines: DataFrame,
    rules: DataFrame,
    ledger_path: str,
    batch_id: int,
) -> int:
    """Import statement rows into the ledger table at ``ledger_path`` and return the rows added.

    The ledger is created when absent. The new rows are checkpointed before
    the append, so the rows written are exactly those computed against the
    ledger as it was; importing the same rows again adds nothing, and when
    nothing is new nothing is written.
    """
    stored = matching_paths(spark, ledger_path)
    ledger = read_path(spark, ledger_path, "ledger") if stored else spark.createDataFrame([], LEDGER)
    added = checkpointed(ops.import_statements(lines, rules, ledger, batch_id), eager=True)
    count = added.count()
    if count:
        sinks.append_ledger(added, ledger_path)
    return count


def run_workbook_import(
    spark: SparkSession,
    workbook_folder: str,
    rules: DataFrame,
    ledger_path: str,
    batch_id: int,
    errors_path: str | None = None,
) -> int:
    """Import every readable ``.xlsx`` statement under ``workbook_folder`` into the ledger.

    Unreadable workbooks are written to ``errors_path`` (when given) with
    their reason and import nothing. Returns the number of rows added.
    """
    cells = checkpointed(workbooks.scan_statement_workbooks(spark, workbook_folder))
    if errors_path:
        cells.where(F.col("error").isNotNull()).select("username", "source_file", "error").write.mode(
            "errorifexists"
        ).parquet(errors_path)
    return run_statement_import(spark, workbooks.statement_lines_from_cells(cells), rules, ledger_path, batch_id)


# --- SQL statements of the same results, over the tables as views ---------

_T1 = SQL_STRIP.format(c="c1")
_MONTHS = ", ".join(f"'{m}'" for m in MONTH_ABBREVIATIONS.split("|"))
_DMY = (
    f"TRY_CAST(regexp_extract({_T1}, '([0-9]{{4}})$', 1) || '-' || lpad(CAST(list_position("
    f"[{_MONTHS}], regexp_extract({_T1}, '[A-Za-z]+')) AS VARCHAR), 2, '0') || '-' || "
    f"lpad(regexp_extract({_T1}, '^([0-9]+)', 1), 2, '0') AS DATE)"
)
_MDY = (
    f"TRY_CAST(regexp_extract({_T1}, '([0-9]{{4}})$', 1) || '-' || "
    f"lpad(regexp_extract({_T1}, '^([0-9]+)', 1), 2, '0') || '-' || "
    f"lpad(regexp_extract({_T1}, '^[0-9]+/([0-9]+)', 1), 2, '0') AS DATE)"
)
_SQL_DATE = f"""CASE
  WHEN regexp_full_match({_T1}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({_T1} AS DATE)
  WHEN regexp_full_match({_T1}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    THEN TRY_CAST(substr({_T1}, 1, 10) AS DATE)
  WHEN regexp_full_match({_T1}, '[0-9]{{1,2}} ({MONTH_ABBREVIATIONS}) [0-9]{{4}}') THEN {_DMY}
  WHEN regexp_full_match({_T1}, '[0-9]{{1,2}}-({MONTH_ABBREVIATIONS})-[0-9]{{4}}') THEN {_DMY}
  WHEN regexp_full_match({_T1}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN {_MDY}
END"""


def _sql_field(col: str, n: int) -> str:
    return SQL_STRIP.format(c=f"string_split({col}, '/')[{n}]")


_CARD_CASES = " ".join(f"WHEN contains(upper(c3), '{k}') THEN '{v}'" for k, v in CARD_ACCOUNT_RULES)
_METHOD_CASES = " ".join(f"WHEN contains(upper(c3), '{k}') THEN '{v}'" for k, v in PAYMENT_METHOD_RULES)
_SQL_ACCOUNT = f"""CASE WHEN c3 IS NULL THEN 'Unknown' {_CARD_CASES}
  WHEN len(string_split(c3, '/')) >= 4 THEN {_sql_field('c3', 4)} ELSE 'Unknown' END"""
_SQL_METHOD = f"CASE WHEN c3 IS NULL THEN 'Unknown' {_METHOD_CASES} ELSE 'Unknown' END"
_SQL_ID = f"CASE WHEN len(string_split(c3, '/')) >= 3 THEN {_sql_field('c3', 3)} END"


def _enc(expr: str) -> str:
    return f"COALESCE('v' || length(CAST({expr} AS VARCHAR)) || ':' || CAST({expr} AS VARCHAR), 'n')"


PARSED_STATEMENTS_SQL = f"""
SELECT username, source_file, row_no, c1 AS txn_date_text, c3 AS description,
       c5 AS debit_text, c6 AS credit_text,
       {_SQL_DATE} AS txn_date,
       {sql_parse_amount('c5')} AS debit, {sql_parse_amount('c6')} AS credit,
       {_SQL_ACCOUNT} AS account_name, {_SQL_METHOD} AS payment_method, {_SQL_ID} AS extracted_id
FROM (SELECT DISTINCT * FROM statement_lines) s
"""

_COMPLETE = f"""
SELECT * FROM ({PARSED_STATEMENTS_SQL}) p
WHERE (CASE WHEN txn_date IS NULL THEN 1 ELSE 0 END + CASE WHEN description IS NULL THEN 1 ELSE 0 END
     + CASE WHEN debit IS NULL THEN 1 ELSE 0 END + CASE WHEN credit IS NULL THEN 1 ELSE 0 END) <= 1
"""

_SURROGATES = f"""
SELECT *, 'gen:' || sha256({_enc('username')} || {_enc('txn_date')} || {_enc('description')}
                           || {_enc('debit')} || {_enc('credit')} || {_enc('occurrence')}) AS txn_id
FROM (SELECT *, row_number() OVER (PARTITION BY username, source_file, txn_date, description, debit, credit
                                  ORDER BY row_no) AS occurrence
      FROM ({_COMPLETE}) c WHERE extracted_id IS NULL) x
"""

_RULES = "(SELECT account_name, min(category) AS category FROM payee_rules GROUP BY 1)"

_WITH_IDS = f"""
SELECT username, source_file, row_no, txn_date, description, debit, credit, account_name,
       payment_method, extracted_id AS txn_id
FROM ({_COMPLETE}) c WHERE extracted_id IS NOT NULL
UNION ALL
SELECT username, source_file, row_no, txn_date, description, debit, credit, account_name,
       payment_method, txn_id
FROM ({_SURROGATES}) g
"""

_CLASSIFIED = f"""
WITH w AS ({_WITH_IDS}),
known AS (SELECT DISTINCT username, txn_id FROM ledger),
fresh AS (SELECT w.* FROM w WHERE NOT EXISTS
          (SELECT 1 FROM known k WHERE k.username = w.username AND k.txn_id = w.txn_id)),
owners AS (SELECT username, txn_id, min(source_file) AS owner FROM fresh GROUP BY 1, 2)
SELECT w.*, CASE WHEN f.owner IS NOT NULL AND w.source_file = f.owner
                      AND NOT EXISTS (SELECT 1 FROM known k
                                      WHERE k.username = w.username AND k.txn_id = w.txn_id)
                 THEN 'added' ELSE 'known' END AS status
FROM w LEFT JOIN owners f ON f.username = w.username AND f.txn_id = w.txn_id
"""

PARSE_STATEMENT_DATE_SQL = f"""
SELECT username, source_file, row_no, txn_date_text, txn_date FROM ({PARSED_STATEMENTS_SQL}) p
"""

PARSE_AMOUNT_SQL = f"""
SELECT username, source_file, row_no, debit_text, debit, credit_text, credit
FROM ({PARSED_STATEMENTS_SQL}) p
"""

EXTRACT_ACCOUNT_NAME_SQL = f"""
SELECT username, source_file, row_no, description, account_name FROM ({PARSED_STATEMENTS_SQL}) p
"""

CLASSIFY_PAYMENT_METHOD_SQL = f"""
SELECT username, source_file, row_no, description, payment_method FROM ({PARSED_STATEMENTS_SQL}) p
"""

EXTRACT_TXN_ID_SQL = f"""
SELECT username, source_file, row_no, description, extracted_id AS txn_id
FROM ({PARSED_STATEMENTS_SQL}) p
"""

PROJECT_STATEMENT_COLUMNS_SQL = """
SELECT DISTINCT username, source_file, row_no, c1 AS txn_date_text, c3 AS description,
       c5 AS debit_text, c6 AS credit_text
FROM statement_lines
"""

DROP_INCOMPLETE_ROWS_SQL = f"""
SELECT username, source_file, row_no, txn_date, description, debit, credit FROM ({_COMPLETE}) c
"""

ASSIGN_SURROGATE_IDS_SQL = f"""
SELECT username, source_file, row_no, occurrence, txn_id FROM ({_SURROGATES}) s
"""

ASSIGN_CATEGORY_SQL = f"""
SELECT p.username, p.source_file, p.row_no, p.account_name,
       COALESCE(r.category, 'Uncategorized') AS category
FROM ({PARSED_STATEMENTS_SQL}) p LEFT JOIN {_RULES} r ON r.account_name = p.account_name
"""

NEW_TRANSACTIONS_SQL = f"""
WITH c AS (SELECT username, source_file, row_no, extracted_id AS txn_id FROM ({_COMPLETE}) x
           WHERE extracted_id IS NOT NULL),
fresh AS (SELECT * FROM c WHERE NOT EXISTS
          (SELECT 1 FROM ledger l WHERE l.username = c.username AND l.txn_id = c.txn_id)),
owners AS (SELECT username, txn_id, min(source_file) AS owner FROM fresh GROUP BY 1, 2)
SELECT f.username, f.source_file, f.row_no, f.txn_id
FROM fresh f JOIN owners o
  ON o.username = f.username AND o.txn_id = f.txn_id AND o.owner = f.source_file
"""

IMPORT_STATEMENTS_SQL = f"""
SELECT c.username, CAST({DEFAULT_IMPORT_BATCH} AS BIGINT) AS batch_id, c.source_file, c.row_no,
       c.txn_id, c.txn_date, c.account_name, COALESCE(r.category, 'Uncategorized') AS category,
       c.description, c.debit, c.credit, c.payment_method
FROM ({_CLASSIFIED}) c LEFT JOIN {_RULES} r ON r.account_name = c.account_name
WHERE c.status = 'added'
"""

STATEMENT_IMPORT_SUMMARY_SQL = f"""
WITH p AS ({PARSED_STATEMENTS_SQL}),
r AS (SELECT username, source_file, count(*) AS rows_read,
             count(*) FILTER (WHERE (CASE WHEN txn_date IS NULL THEN 1 ELSE 0 END
               + CASE WHEN description IS NULL THEN 1 ELSE 0 END
               + CASE WHEN debit IS NULL THEN 1 ELSE 0 END
               + CASE WHEN credit IS NULL THEN 1 ELSE 0 END) > 1) AS rows_incomplete
      FROM p GROUP BY 1, 2),
o AS (SELECT username, source_file, count(*) FILTER (WHERE status = 'known') AS rows_known,
             count(*) FILTER (WHERE status = 'added') AS rows_added
      FROM ({_CLASSIFIED}) c GROUP BY 1, 2)
SELECT r.username, r.source_file, r.rows_read, r.rows_incomplete,
       COALESCE(o.rows_known, 0) AS rows_known, COALESCE(o.rows_added, 0) AS rows_added
FROM r LEFT JOIN o ON o.username = r.username AND o.source_file = r.source_file
"""

RULE_COVERAGE_SQL = f"""
WITH c AS (SELECT x.*, COALESCE(r.category, 'Uncategorized') AS category
           FROM ({_COMPLETE}) x LEFT JOIN {_RULES} r ON r.account_name = x.account_name)
SELECT username, source_file, count(*) AS rows,
       count(*) FILTER (WHERE category <> 'Uncategorized') AS categorized,
       count(DISTINCT account_name) FILTER (
         WHERE category = 'Uncategorized'
           AND account_name NOT IN ('Unknown', 'Debit Card', 'Credit Card', '')) AS unmatched_payees
FROM c GROUP BY 1, 2
"""

RECONCILE_STATEMENTS_SQL = f"""
WITH c AS (SELECT username, source_file, row_no, extracted_id AS txn_id, txn_date, debit, credit
           FROM ({_COMPLETE}) x WHERE extracted_id IS NOT NULL),
m AS (SELECT c.username, c.source_file, c.row_no, count(*) AS n,
             bool_or(l.txn_date IS NOT DISTINCT FROM c.txn_date AND COALESCE(l.debit, 0) = COALESCE(c.debit, 0)
                     AND COALESCE(l.credit, 0) = COALESCE(c.credit, 0)) AS same
      FROM c JOIN (SELECT DISTINCT * FROM ledger) l ON l.username = c.username AND l.txn_id = c.txn_id
      GROUP BY 1, 2, 3)
SELECT c.*, COALESCE(m.n, 0) AS ledger_rows,
       CASE WHEN m.n IS NULL THEN 'missing' WHEN m.same THEN 'matched' ELSE 'conflict' END AS status
FROM c LEFT JOIN m ON m.username = c.username AND m.source_file = c.source_file AND m.row_no = c.row_no
"""
