"""Readers for the engine's tables.

Tables are Parquet, one file or a folder of files per table, read with the
declared schemas of :mod:`ledgerflow.schemas`. Filters and projections written
after these readers reach the Parquet scan, so callers should filter first and
select only the columns they need.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.schemas import ARRIVAL_KEY, STATEMENT_KEY, TABLES


def matching_paths(spark: SparkSession, pattern: str) -> list[tuple[str, bool]]:
    """(path, whether it is a folder) of all that matches a pattern, in any store that Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [(str(found.getPath()), found.isDirectory()) for found in store.globStatus(path) or []]


def arrow_uri(spark: SparkSession, path: str, new: bool = False) -> str:
    """Where a folder lies, for tasks that open its files with Arrow; a ``new`` one is made and must not exist yet."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if new:
        if store.exists(folder):
            raise FileExistsError(f"{path} exists already")
        store.mkdirs(folder)
    return store.resolvePath(folder).toUri().toString()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the same run made."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """``<data_dir>/<name>.parquet`` (a file or a folder) if present, else the folder ``<data_dir>/<name>``."""
    single = os.path.join(data_dir, f"{name}.parquet")
    return single if matching_paths(spark, single) else os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the engine's tables with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(spark, data_dir, name))


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table stored at an explicit path with the declared schema of ``name``."""
    return spark.read.schema(TABLES[name]).parquet(path)


# Derived partition column of stored ledgers: the transaction's year.
YEAR_PARTITION = "txn_year"


def dated_between(ledger: DataFrame, start, end_exclusive) -> DataFrame:
    """Rows with start <= txn_date < end_exclusive.

    When the ledger is stored partitioned by ``txn_year`` (see
    :func:`ledgerflow.sources.sinks.write_ledger`), the year range is added
    as well, so only the folders of those years are read.
    """
    rows = ledger.where((F.col("txn_date") >= F.lit(start)) & (F.col("txn_date") < F.lit(end_exclusive)))
    if YEAR_PARTITION in ledger.columns:
        last_day = end_exclusive - dt.timedelta(days=1)
        rows = rows.where(F.col(YEAR_PARTITION).between(start.year, last_day.year))
    return rows


def distinct_arrivals(ledger: DataFrame) -> DataFrame:
    """One row per arrival key: a retried write repeats a row whole, so keep one copy.

    Rows that share an arrival key are whole copies, so the distinct rows of
    any projection that keeps the key are exactly one row per key. Select
    the needed columns and apply row filters before this call (filtering
    copies gives the same rows) so that both reach the Parquet scan. The
    deduplication is a hash aggregate with a map-side partial step, so a key
    repeated many times collapses before the shuffle.
    """
    missing = [c for c in ARRIVAL_KEY if c not in ledger.columns]
    if missing:
        raise ValueError(f"deduplication needs the arrival key; missing {missing}")
    return ledger.distinct()


def distinct_statement_rows(lines: DataFrame) -> DataFrame:
    """One row per statement row: a re-sent sheet repeats rows whole."""
    missing = [c for c in STATEMENT_KEY if c not in lines.columns]
    if missing:
        raise ValueError(f"deduplication needs the statement key; missing {missing}")
    return lines.distinct()
