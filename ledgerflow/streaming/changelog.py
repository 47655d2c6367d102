"""Rows that a stream adds, one folder per micro-batch.

Micro-batch ``n`` writes the rows it adds to ``<path>/epoch=n``,
replacing that folder if the batch is replayed after a failure, so a replay
never doubles anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.sources.tables import matching_paths

EPOCH = "epoch"


def write_epoch(rows: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch's rows as epoch ``epoch_id``, replacing any earlier attempt."""
    rows.write.mode("overwrite").parquet(f"{path}/{EPOCH}={epoch_id}")


def read_epochs(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All rows written so far (optionally only epochs before ``before``), with their epoch."""
    full = T.StructType([*schema.fields, T.StructField(EPOCH, T.LongType(), True)])
    if not matching_paths(spark, path):
        return spark.createDataFrame([], full)
    rows = spark.read.schema(full).parquet(path)
    if before is not None:
        rows = rows.where(F.col(EPOCH) < F.lit(before))
    return rows
