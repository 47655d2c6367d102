"""All users' ledgers as a catalog table that is changed by copying only the users concerned.

The table is partitioned by groups of users. A change reads the groups of the
users it names, writes them to new folders and then points the table there, so
other groups are neither read nor shuffled nor written. A user's whole ledger
lies in one group and therefore changes at once. Nothing is removed: who still
reads an old folder is not disturbed.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.schemas import LEDGER_COLUMNS
from ledgerflow.sources.tables import distinct_arrivals, matching_paths

GROUP = "user_group"
#: The table's property that tells how many groups its users are spread over.
GROUPS = "user_groups"


def _group(groups: int) -> Column:
    return F.pmod(F.xxhash64("username"), F.lit(groups)).cast("int")


def _by_group(ledger: DataFrame, groups: int) -> DataFrame:
    """Ledger rows with their group. Ranges of users and dates spread a large ledger over several files."""
    order = (GROUP, "username", "txn_date", "txn_id")
    keyed = ledger.select(*LEDGER_COLUMNS, _group(groups).alias(GROUP))
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order)


def create_books(ledger: DataFrame, table: str, path: str, groups: int = 256) -> None:
    """Make the catalog table ``table`` from a ledger, with its first files under ``path``."""
    rows = _by_group(distinct_arrivals(ledger.select(*LEDGER_COLUMNS)), groups)
    rows.write.partitionBy(GROUP).option("path", path).saveAsTable(table)
    ledger.sparkSession.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{GROUPS}' = '{groups}')")


def _group_count(spark: SparkSession, table: str) -> int:
    return int(spark.sql(f"SHOW TBLPROPERTIES {table} ('{GROUPS}')").first()["value"])


def _groups_of(users: DataFrame, groups: int) -> list[int]:
    """The groups that hold these users; at most ``groups`` numbers."""
    return sorted(row[0] for row in users.select(_group(groups)).distinct().collect())


def _rows_of(spark: SparkSession, table: str, held: list[int]) -> DataFrame:
    return spark.table(table).where(F.col(GROUP).isin(held)).select(*LEDGER_COLUMNS)


def books_near(spark: SparkSession, table: str, users: DataFrame) -> DataFrame:
    """The ledger rows of all groups that hold one of ``users`` (by ``username``); only their folders are read."""
    return _rows_of(spark, table, _groups_of(users, _group_count(spark, table)))


def change_books(
    spark: SparkSession, table: str, users: DataFrame, change: Callable[[DataFrame], DataFrame], run_dir: str
) -> None:
    """Replace the ledgers of ``users`` by ``change`` of them.

    ``change`` gets the rows of whole groups, so other users' too, and returns
    all that the groups hold from now on. New files go under ``run_dir``, which
    each change needs for itself. If a run stops, calling it again with the same
    ``run_dir``, before any other change, completes it: what was written is not made anew.
    """
    groups = _group_count(spark, table)
    held, finished = _groups_of(users, groups), f"{run_dir}/*/_SUCCESS"
    if not matching_paths(spark, finished):
        rows = _by_group(change(_rows_of(spark, table, held)), groups)
        rows.write.partitionBy(GROUP).parquet(f"{run_dir}/{uuid.uuid4().hex}")
    written = os.path.dirname(matching_paths(spark, finished)[0][0])
    folders = {int(path.rpartition("=")[2]): path for path, _ in matching_paths(spark, f"{written}/{GROUP}=*")}
    for group, folder in folders.items():
        place = f"PARTITION ({GROUP} = {group})"
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {place}")
        spark.sql(f"ALTER TABLE {table} {place} SET LOCATION :folder", args={"folder": folder})
    for group in set(held) - set(folders):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({GROUP} = {group})")
