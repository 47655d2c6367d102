"""Defaults and SQL fragments shared by the jobs."""

from __future__ import annotations

import datetime as dt

from ledgerflow.functions.amounts import AMOUNT_PATTERN
from ledgerflow.functions.text import WHITESPACE

# The as-of date used when a job is run without one: the ledgers end in June 2025.
DEFAULT_AS_OF = dt.date(2025, 6, 15)

# SQL: the ledger with rows repeated whole by a retried write counted once.
SQL_DEDUP_LEDGER = "SELECT DISTINCT * FROM ledger"
# SQL: the white space characters stripped around names and categories.
SQL_WHITESPACE = " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE)
# SQL: lower-case and strip a column named by {c}.
SQL_NORMALIZE = "trim(lower({c}), " + SQL_WHITESPACE.replace("{", "{{").replace("}", "}}") + ")"
# SQL: strip a column named by {c}.
SQL_STRIP = "trim({c}, " + SQL_WHITESPACE + ")"


def sql_parse_amount(col: str) -> str:
    """SQL: the amount grammar of parse_amount applied to a text column."""
    t = SQL_STRIP.format(c=col)
    pattern = AMOUNT_PATTERN.strip("^$")
    return f"""CASE
  WHEN NOT COALESCE(regexp_full_match({t}, '{pattern}'), false) THEN NULL
  WHEN regexp_matches({t}, '[eE]') THEN TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS BIGINT)
  ELSE TRY_CAST(CASE WHEN regexp_matches(regexp_extract({t}, '^([+-]?[0-9]*)', 1), '[0-9]')
                     THEN regexp_extract({t}, '^([+-]?[0-9]*)', 1) ELSE '0' END AS BIGINT)
END"""
