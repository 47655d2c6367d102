"""Joins by key: small grouped tables, and tables reduced to the keys of a batch of new rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys of up to this size are sent to every task; more are joined by a shuffle.
BROADCAST_BYTES = 32 << 20
# What a key takes in memory besides its text.
KEY_OVERHEAD = 64
# Bits of the filter that stands for more keys than that: 32 MB.
FILTER_BITS = 1 << 28
# Bits that Spark's bitmap functions put in one bitmap.
BITMAP_BITS = 1 << 15


def lookup(grouped: DataFrame, key: str) -> DataFrame:
    """A table grouped by ``key`` (text) and perhaps more, to be joined to rows of which many may share a key.

    Spark can split the join of a frequent key only where both sides were shuffled
    for the join. A grouped table already lies by its keys and would not be; a key
    that is computed anew makes Spark shuffle this small side once more.
    """
    return grouped.withColumn(key, F.concat(key, F.lit("")))


def parted_by_keys(table: DataFrame, keys: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """``table`` in two parts: the rows whose ``columns`` may have values that ``keys`` has, and others, which don't.

    Each key sets the bit of its hash, so the filter sent to every task never exceeds
    ``FILTER_BITS``. Of 50 million keys, it puts about a sixth of the other rows in the first part.
    """
    bit = F.pmod(F.xxhash64(*columns), F.lit(FILTER_BITS))
    place, bitmap = (bit % BITMAP_BITS).cast("int"), F.floor(bit / BITMAP_BITS)
    held = keys.groupBy(bitmap.alias("__bitmap")).agg(F.bitmap_construct_agg(place).alias("__bits"))
    byte = F.conv(F.hex(F.substring("__bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    rows = table.withColumn("__bitmap", bitmap).join(F.broadcast(held), "__bitmap", "left")
    may_match = F.coalesce(F.call_function("getbit", byte, place % 8) == 1, F.lit(False))
    return rows.where(may_match).select(table.columns), rows.where(~may_match).select(table.columns)


def that_may_match(table: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """``table`` without most of the rows whose ``columns`` have no values that ``keys`` has."""
    return parted_by_keys(table, keys, columns)[0]


def is_small(table: DataFrame) -> bool:
    """Whether a stored table, as measured, can be sent to every task."""
    text = sum(F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in table.columns)
    return (table.agg(F.sum(text + F.lit(KEY_OVERHEAD))).first()[0] or 0) <= BROADCAST_BYTES


def sent_if_small(table: DataFrame) -> DataFrame:
    """A stored table to be joined to larger ones: sent to every task if it is small, else shuffled."""
    return F.broadcast(table) if is_small(table) else table


def with_keys_of(table: DataFrame, wanted: DataFrame, columns: list[str], exactly: bool = True) -> DataFrame:
    """The rows of ``table`` whose ``columns`` have values that ``wanted`` has.

    ``wanted`` should be stored and hold each key once: its size is measured
    here. A few keys reduce the table where it is read, before any shuffle; of
    more keys a filter does, and the rows it lets pass are shuffled to the keys.
    Callers that match the rows with these keys themselves leave that out by
    ``exactly=False`` and may get some rows of other keys.
    """
    keys = wanted.select(*columns)
    if is_small(keys):
        return table.join(F.broadcast(keys), columns, "left_semi")
    near = that_may_match(table, keys, columns)
    return near.join(keys, columns, "left_semi") if exactly else near


def with_values_of(rows: DataFrame, table: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with what ``table`` holds for their ``columns``, null where it holds nothing.

    ``table`` should be stored: its size is measured here. A small one is sent to
    every task; of a larger one a filter is, and only rows that may find something in it
    are shuffled. ``rows`` are read twice then, so they should be stored or come from a shuffle.
    """
    if is_small(table):
        return rows.join(F.broadcast(table), columns, "left")
    concerned, others = parted_by_keys(rows, table, columns)
    return concerned.join(table, columns, "left").unionByName(others, allowMissingColumns=True)
