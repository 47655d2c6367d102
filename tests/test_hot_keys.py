"""Joins stay spread over several tasks where most rows share one key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import categories, prediction, statements
from ledgerflow.session import checkpointed

ROWS = 60_000
SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def shuffled_joins(spark):
    before = {name: spark.conf.get(name, None) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def ledger(spark, scratch):
    """Seven of ten rows belong to one user, counterparty, month and id."""
    hot = F.col("id") % 10 < 7
    rows = spark.range(0, ROWS, 1, 8).select(
        F.when(hot, "busy").otherwise(F.concat(F.lit("u"), "id")).alias("username"),
        F.lit(1).cast("long").alias("batch_id"),
        F.lit("a.xlsx").alias("source_file"),
        F.col("id").alias("row_no"),
        F.when(hot, "7").otherwise(F.col("id").cast("string")).alias("txn_id"),
        F.to_date(F.lit("2024-03-05")).alias("txn_date"),
        F.when(hot, "Shop").otherwise(F.concat(F.lit("p"), "id")).alias("account_name"),
        F.lit("Uncategorized").alias("category"),
        F.sha2(F.col("id").cast("string"), 256).alias("description"),
        F.col("id").alias("debit"),
        F.lit(None).cast("long").alias("credit"),
        F.lit("UPI").alias("payment_method"),
    )
    rows.write.parquet(f"{scratch}/ledger")
    return spark.read.parquet(f"{scratch}/ledger")


def rename(spark, ledger):
    renames = spark.createDataFrame([("busy", 1, "Shop", "Store")], "username string, edit_seq long, old_name string, new_name string")
    return categories.rename_accounts(ledger, renames).where("account_name = 'Store'")


def categorize(spark, ledger):
    schema = "username string, edit_seq long, account_name string, category string, custom_category string"
    edits = spark.createDataFrame([("busy", 1, "Shop", "food", None)], schema)
    return categories.categorize_accounts(ledger, edits).where("category = 'food'")


def apply_rules(spark, ledger):
    rules = spark.createDataFrame([("Shop", "food")], "account_name string, category string")
    return statements.assign_category(ledger.drop("category"), rules).where("category = 'food'")


def classify(spark, ledger):
    return statements.classify_new_ids(ledger, ledger.limit(0)).where("status = 'added' AND username = 'busy'")


@pytest.mark.parametrize("job", [rename, categorize, apply_rules, classify])
def test_a_hot_key_is_spread_over_tasks(spark, ledger, shuffled_joins, job):
    # The largest description is asked for so that the joined rows keep their width.
    found = job(spark, ledger).groupBy(F.spark_partition_id().alias("task"))
    tasks = found.agg(F.count("*").alias("rows"), F.max("description")).collect()
    assert sum(row["rows"] for row in tasks) == ROWS * 7 // 10
    assert len(tasks) > 1


def test_suggestions_for_a_hot_name_are_spread_over_tasks(spark, ledger, shuffled_joins, monkeypatch):
    stored = []
    monkeypatch.setattr(prediction, "checkpointed", lambda df: stored.append(checkpointed(df)) or stored[-1])
    rules = spark.createDataFrame([("Shop", "food")], "account_name string, category string")
    prediction.predict_categories(ledger, rules)
    by_name = next(df for df in stored if "user_payee" in df.columns).where("rule = 'food'")
    assert by_name.count() == ROWS * 7 // 10
    assert by_name.select(F.spark_partition_id()).distinct().count() > 1
