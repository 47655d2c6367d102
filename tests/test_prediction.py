"""Category suggestions: every Uncategorized row gets one, and held-out accuracy beats the majority guess."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerflow.operators.prediction import predict_categories
from ledgerflow.sources.tables import distinct_arrivals, read_table


def test_every_uncategorized_row_gets_a_suggestion(spark, odd_dir):
    ledger = read_table(spark, odd_dir, "ledger")
    rules = read_table(spark, odd_dir, "payee_rules")
    got = predict_categories(ledger, rules)
    targets = distinct_arrivals(ledger.where("category = 'Uncategorized'").select("username", "batch_id", "source_file", "row_no"))
    assert got.count() == targets.count()
    assert got.where(F.col("predicted_category").isNull()).count() == 0


def test_held_out_accuracy_beats_majority(spark, data_root):
    ledger = read_table(spark, f"{data_root}/sf0.01", "ledger")
    rules = read_table(spark, f"{data_root}/sf0.01", "payee_rules")
    labelled = distinct_arrivals(ledger.where("category IS NOT NULL AND category <> 'Uncategorized'"))
    held = F.abs(F.xxhash64("username", "batch_id", "source_file", "row_no")) % 10 == 0
    train, test = labelled.where(~held), labelled.where(held)
    targets = test.select("username", "batch_id", "source_file", "row_no", "account_name", "description")
    predicted = predict_categories(train, rules.limit(0), targets)
    scored = predicted.join(test.select("username", "batch_id", "source_file", "row_no", "category"),
                            ["username", "batch_id", "source_file", "row_no"])
    accuracy = scored.where(F.col("predicted_category") == F.col("category")).count() / scored.count()
    majority = test.groupBy("category").count().agg(F.max("count")).first()[0] / test.count()
    assert scored.count() == test.count()
    assert accuracy > majority
