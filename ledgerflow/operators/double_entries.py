"""Hand-entered transactions that a bank import stored a second time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.manual import MANUAL_SOURCE
from ledgerflow.schemas import ARRIVAL_KEY
from ledgerflow.session import checkpointed
from ledgerflow.sources.tables import distinct_arrivals

AMOUNTS = ["username", "debit", "credit"]
ENTERED = ["username", "manual_batch_id", "manual_row_no"]
IMPORTED = ["username", "batch_id", "source_file", "row_no"]
#: The order in which possible pairs of a user are taken.
PAIR_ORDER = ["days_apart", *ENTERED[1:], *IMPORTED[1:]]


def find_double_entries(ledger: DataFrame, days: int = 3) -> DataFrame:
    """Pairs of a hand-entered and an imported row of the same user and amounts, at most ``days`` apart.

    Each row is in one pair at most; nearer dates go first, then earlier rows.

    Rows of the same day pair by their rank, without being joined each with each.
    Among the rest, a pair that is first for both of its rows can be taken at once:
    nothing before it wants either. Rounds of such pairs give what taking
    one pair after the other would.
    """
    rows = distinct_arrivals(ledger.where("txn_date IS NOT NULL").select(*ARRIVAL_KEY, "txn_date", "debit", "credit"))
    rows = rows.withColumns({name: F.coalesce(name, F.lit(0)) for name in ("debit", "credit")}).where("debit != 0 OR credit != 0")
    by_hand = F.col("source_file") == MANUAL_SOURCE
    # Only amounts that a user has of both kinds can pair.
    kinds = rows.groupBy(*AMOUNTS).agg(F.min(by_hand).alias("all"), F.max(by_hand).alias("any")).where("any AND NOT all")
    order = Window.partitionBy(*AMOUNTS, "txn_date", by_hand).orderBy("batch_id", "source_file", "row_no")
    rows = checkpointed(rows.join(kinds.select(*AMOUNTS), AMOUNTS, "left_semi").withColumn("rank", F.row_number().over(order)))
    entered = rows.where(by_hand).withColumnsRenamed({"batch_id": "manual_batch_id", "row_no": "manual_row_no"}).drop("source_file")
    imported = rows.where(~by_hand)

    same_day = entered.join(imported, [*AMOUNTS, "txn_date", "rank"]).withColumn("days_apart", F.lit(0))
    taken = checkpointed(same_day.select(*AMOUNTS, *PAIR_ORDER))
    near = F.explode(F.sequence(F.date_sub("txn_date", days), F.date_add("txn_date", days)))
    pairs = (
        entered.join(taken, ENTERED, "left_anti")
        .select(*AMOUNTS, *ENTERED[1:], F.col("txn_date").alias("entered_on"), near.alias("txn_date"))
        .join(imported.join(taken, IMPORTED, "left_anti"), [*AMOUNTS, "txn_date"])
        .withColumn("days_apart", F.abs(F.datediff("entered_on", "txn_date")))
    )
    pairs = checkpointed(pairs.select(*AMOUNTS, *PAIR_ORDER))
    while not pairs.isEmpty():
        place = F.struct(*PAIR_ORDER)
        first = [pairs.groupBy(*key).agg(F.min(place).alias("first")).select("username", "first.*") for key in (ENTERED, IMPORTED)]
        chosen = checkpointed(pairs.join(first[0].intersect(first[1]), ["username", *PAIR_ORDER], "left_semi"))
        taken = taken.unionByName(chosen)
        pairs = checkpointed(pairs.join(chosen, ENTERED, "left_anti").join(chosen, IMPORTED, "left_anti"))
    return taken.select(*ENTERED, *IMPORTED[1:], "debit", "credit", "days_apart")
