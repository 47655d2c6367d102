"""Incremental imports: statement files and manual entries appended to the ledger as they arrive.

Each micro-batch is imported with the batch operators against the ledger
as it stands: the ledger before the stream started plus every row added by
earlier micro-batches. The rows a batch adds are written as that batch's
epoch (replaced on replay), so a restart after any failure resumes from the
checkpoint without losing or doubling rows. No watermark is used: rows of
any age are accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators import manual as manual_ops
from ledgerflow.operators import statements as statement_ops
from ledgerflow.operators.keyed import sent_if_small, with_keys_of
from ledgerflow.schemas import LEDGER, LEDGER_COLUMNS, MANUAL_ENTRIES, STATEMENT_KEY, STATEMENT_LINES
from ledgerflow.session import checkpointed
from ledgerflow.sources.workbooks import BINARY_FILES, decode_workbook_files, statement_lines_from_cells
from ledgerflow.streaming import changelog

FILE_KEY = ["username", "source_file"]
QUARANTINE_COLUMNS = ["username", "row_no", "reject_reason"]


def read_file_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files of ``table`` (statement_lines or manual_entries) arriving in ``folder``."""
    schema = {"statement_lines": STATEMENT_LINES, "manual_entries": MANUAL_ENTRIES}[table]
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_workbook_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``.xlsx`` statements arriving under ``folder`` (in ``username=<user>/`` folders), as statement rows.

    Unreadable workbooks are dropped here; scan them with
    :func:`ledgerflow.sources.workbooks.scan_statement_workbooks` to see why.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILES)
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return statement_lines_from_cells(decode_workbook_files(reader.load(folder)))


def ledger_so_far(spark: SparkSession, base_ledger: DataFrame, added_path: str, epoch_id: int) -> DataFrame:
    """The ledger before the stream plus the rows added by micro-batches before ``epoch_id``."""
    added = changelog.read_epochs(spark, added_path, LEDGER, before=epoch_id).select(*LEDGER_COLUMNS)
    return base_ledger.select(*LEDGER_COLUMNS).unionByName(added)


def start_statement_import(
    lines_stream: DataFrame,
    rules: DataFrame,
    base_ledger: DataFrame,
    added_path: str,
    checkpoint_path: str,
    batch_base: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Import statement files as they arrive; ``added_path`` collects the rows added.

    Files should arrive in name order: within a micro-batch the first file
    by name owns a repeated id, across micro-batches the earlier batch does.
    A statement may arrive in several parts, in the order of its rows. Lines
    without an id are kept beside the checkpoint, since ids made for further
    lines depend on how many equal ones came before.
    """
    spark = lines_stream.sparkSession
    waiting = f"{checkpoint_path}/lines_without_id"

    def import_batch(batch: DataFrame, epoch_id: int) -> None:
        files = checkpointed(batch.select(*FILE_KEY).distinct())
        earlier = changelog.read_epochs(spark, waiting, STATEMENT_LINES, before=epoch_id).select(*batch.columns)
        lines = batch.unionByName(with_keys_of(earlier, files, FILE_KEY))
        streamed = changelog.read_epochs(spark, added_path, LEDGER, before=epoch_id).select(*LEDGER_COLUMNS)
        found = statement_ops.import_statements(lines, rules, base_ledger, batch_base + epoch_id, streamed)
        stored = sent_if_small(checkpointed(with_keys_of(streamed, files, FILE_KEY).select(*STATEMENT_KEY)))
        changelog.write_epoch(statement_ops.lines_without_id(batch), waiting, epoch_id)
        changelog.write_epoch(found.join(stored, STATEMENT_KEY, "left_anti").select(*LEDGER_COLUMNS), added_path, epoch_id)

    return _start(lines_stream, import_batch, checkpoint_path, available_now)


def start_manual_ingest(
    entries_stream: DataFrame,
    base_ledger: DataFrame,
    added_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    batch_base: int = 2000,
    available_now: bool = True,
) -> StreamingQuery:
    """Validate and append manual entries as they are submitted; rejects go to quarantine."""
    spark = entries_stream.sparkSession

    def ingest_batch(batch: DataFrame, epoch_id: int) -> None:
        ledger = ledger_so_far(spark, base_ledger, added_path, epoch_id)
        added = manual_ops.ingest_manual_entries(batch, ledger, batch_base + epoch_id)
        changelog.write_epoch(added, added_path, epoch_id)
        changelog.write_epoch(manual_ops.rejected_entries(batch), quarantine_path, epoch_id)

    return _start(entries_stream, ingest_batch, checkpoint_path, available_now)


def _start(stream: DataFrame, handler, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def added_rows(spark: SparkSession, added_path: str) -> DataFrame:
    """All rows the stream has added so far, in ledger column order."""
    return changelog.read_epochs(spark, added_path, LEDGER).select(*LEDGER_COLUMNS)


def quarantined(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Rejected manual entries with their reason, once per entry."""
    from pyspark.sql import types as T

    schema = T.StructType(
        [
            T.StructField("username", T.StringType(), True),
            T.StructField("row_no", T.LongType(), True),
            T.StructField("reject_reason", T.StringType(), True),
        ]
    )
    rows = changelog.read_epochs(spark, quarantine_path, schema)
    return rows.select(*QUARANTINE_COLUMNS).dropDuplicates(["username", "row_no"]).where(
        F.col("reject_reason").isNotNull()
    )
