"""A table that a stream keeps current: one row per key, in Parquet that any reader can read.

The table is partitioned by month. Each micro-batch brings the new rows of the
keys it changed; only the months of these are rewritten, so that a batch costs as
much as the months it touches hold, however many batches came before.

New months are first written beside the stream's checkpoint, then put in the place of
the old ones. A batch that is repeated after a failure finds its months there and
puts them in place again: half a replacement is completed, and none is merged twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.session import checkpointed
from ledgerflow.sources.tables import matching_paths, remove_folder


class CurrentTable:
    """The table at ``path``, which belongs to one stream alone; ``work_path`` lies beside its checkpoint."""

    def __init__(self, path: str, work_path: str, schema: T.StructType, key: list[str], month: str):
        self.path, self.work_path, self.schema, self.key, self.month = path, work_path, schema, key, month
        self._written: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows."""
        if not matching_paths(spark, self.path):
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(self.path).select(*self.schema.fieldNames())

    def merge(self, changes: DataFrame, epoch_id: int) -> None:
        """Put the rows of micro-batch ``epoch_id``, one per key, in the place of earlier ones."""
        spark = changes.sparkSession
        done = matching_paths(spark, f"{self.work_path}/epoch={epoch_id}-*/_SUCCESS")
        months = done[0][0].rpartition("/")[0] if done else self._merged(changes, epoch_id)
        rows = spark.read.schema(self.schema).parquet(months)
        self._by_month(rows).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path)
        # The batch before is committed once this one runs; its months are needed no more.
        if self._written and self._written != months:
            remove_folder(spark, self._written)
        self._written = None if done else months

    def _merged(self, changes: DataFrame, epoch_id: int) -> str:
        changes = checkpointed(changes.select(*self.schema.fieldNames()))
        touched = [row[0] for row in changes.select(self.month).distinct().collect()]
        kept = self.read(changes.sparkSession).where(F.col(self.month).isin(touched))
        merged = kept.join(changes.select(*self.key), self.key, "left_anti").unionByName(changes)
        months = f"{self.work_path}/epoch={epoch_id}-{uuid.uuid4().hex}"
        self._by_month(merged).parquet(months)
        return months

    def _by_month(self, rows: DataFrame):
        """A writer of rows by month and key; a large month spans several files."""
        ranged = rows.repartitionByRange(self.month, *self.key).sortWithinPartitions(self.month, *self.key)
        return ranged.write.partitionBy(self.month)
