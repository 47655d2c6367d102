"""Streaming spend totals and budget overview, kept current as ledger rows are appended.

Ledger files arrive in a watched folder, in any order and with rows of any
age. A retried write repeats a row whole, so rows are de-duplicated on
their arrival key in the stream's state (RocksDB at scale); no watermark is
used because old rows must still count. Spending is aggregated per user,
month and normalised category in update mode, so each micro-batch emits only
the groups it changed, with their new totals; those replace the earlier ones in
a table that plain readers can read at any time (:mod:`current`). The budget
overview joins each batch's changed groups to the budgets table before writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.dates import month_start
from ledgerflow.functions.text import normalize_category
from ledgerflow.operators.budgets import BUDGET_KEY, overview_from_spend
from ledgerflow.schemas import ARRIVAL_KEY, LEDGER
from ledgerflow.streaming.current import CurrentTable

SPEND_SCHEMA = T.StructType(
    [
        T.StructField("username", T.StringType(), True),
        T.StructField("period", T.DateType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("spent", T.LongType(), True),
    ]
)
OVERVIEW_SCHEMA = T.StructType(
    [
        *SPEND_SCHEMA.fields,
        T.StructField("budget", T.LongType(), True),
        T.StructField("budget_label", T.StringType(), True),
        T.StructField("remaining", T.LongType(), True),
        T.StructField("status", T.StringType(), True),
    ]
)


def read_ledger_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ledger files arriving in ``folder`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(LEDGER)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def spending_totals(ledger_stream: DataFrame) -> DataFrame:
    """Running spend per user, month and normalised category, each arrival key counted once."""
    spending = ledger_stream.where(
        (F.col("debit") > 0) & F.col("txn_date").isNotNull() & F.col("category").isNotNull()
    ).select(*ARRIVAL_KEY, "txn_date", "category", "debit")
    unique = spending.dropDuplicates(ARRIVAL_KEY)
    return (
        unique.select(
            "username",
            month_start("txn_date").alias("period"),
            normalize_category("category").alias("category"),
            "debit",
        )
        .groupBy(*BUDGET_KEY)
        .agg(F.sum("debit").cast("bigint").alias("spent"))
    )


def start_monthly_category_spend(
    ledger_stream: DataFrame,
    out_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the spend totals at ``out_path`` current from a ledger stream."""
    table = CurrentTable(out_path, f"{checkpoint_path}/merged", SPEND_SCHEMA, BUDGET_KEY, "period")

    def write(batch: DataFrame, epoch_id: int) -> None:
        table.merge(batch, epoch_id)

    return _start(spending_totals(ledger_stream), write, checkpoint_path, available_now, processing_time)


def start_budget_overview(
    ledger_stream: DataFrame,
    budgets: DataFrame,
    out_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the budget overview at ``out_path`` current from a ledger stream and budgets."""
    table = CurrentTable(out_path, f"{checkpoint_path}/merged", OVERVIEW_SCHEMA, BUDGET_KEY, "period")

    def write(batch: DataFrame, epoch_id: int) -> None:
        table.merge(overview_from_spend(batch, budgets), epoch_id)

    return _start(spending_totals(ledger_stream), write, checkpoint_path, available_now, processing_time)


def _start(totals, write, checkpoint_path, available_now, processing_time) -> StreamingQuery:
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_spend(spark: SparkSession, out_path: str) -> DataFrame:
    """The current spend totals written by :func:`start_monthly_category_spend`."""
    return CurrentTable(out_path, "", SPEND_SCHEMA, BUDGET_KEY, "period").read(spark)


def current_overview(spark: SparkSession, out_path: str) -> DataFrame:
    """The current budget overview written by :func:`start_budget_overview`."""
    return CurrentTable(out_path, "", OVERVIEW_SCHEMA, BUDGET_KEY, "period").read(spark)
