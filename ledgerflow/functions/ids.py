"""Deterministic transaction ids for rows whose description carries none.

An id must be the same on every run, partitioning and retry, so that
importing a file twice adds nothing. Ids are SHA-256 digests of an
injective encoding of the identifying values: each value is written as its
length and text, and null as a distinct marker, so no two different tuples
share an encoding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SURROGATE_PREFIX = "gen:"
MANUAL_PREFIX = "man:"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_values(*cols: Column | str) -> Column:
    """Injective text encoding of a tuple; null differs from every text, '' included."""
    parts = []
    for c in cols:
        text = _col(c).cast("string")
        parts.append(
            F.coalesce(F.concat(F.lit("v"), F.length(text).cast("string"), F.lit(":"), text), F.lit("n"))
        )
    return F.concat(*parts)


def digest_id(prefix: str, *cols: Column | str) -> Column:
    """``prefix`` followed by 64 lower-case hex characters of SHA-256."""
    return F.concat(F.lit(prefix), F.sha2(encode_values(*cols), 256))


def surrogate_txn_id(
    username: Column | str,
    txn_date: Column | str,
    description: Column | str,
    debit: Column | str,
    credit: Column | str,
    occurrence: Column | str,
) -> Column:
    """Id of an imported row: its user, content and occurrence among equal rows of its file."""
    return digest_id(SURROGATE_PREFIX, username, txn_date, description, debit, credit, occurrence)


def manual_txn_id(username: Column | str, row_no: Column | str) -> Column:
    """Id of a hand-entered row: a function of its user and entry number only."""
    return digest_id(MANUAL_PREFIX, username, row_no)
