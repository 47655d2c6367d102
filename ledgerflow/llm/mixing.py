"""Mixing of sources to target weights, with a limit on repetition.

Capped water-filling: every source asks for its weight's share of the mix. A
source that would be repeated more than the allowed number of times is held at
that size, and what it leaves is shared again by weight until no source is over.
A source then gives all its documents as many whole times as its target holds,
and a seeded choice of documents once more for the fraction that remains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.text import chosen_by_id, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Groups a source's documents are dealt to by hash, so that no task orders a whole source.
SLOTS = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, epochs: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` (words of the mix) of each source.

    Sources take ``weights`` in turn, ordered by code point with null last. The
    targets add up to ``share`` of all words, or less if every source is at
    ``epochs`` times its size. The table holds one small row per source, which
    is what one task numbers.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.lit([float(w) for w in weights]), F.pmod(place, F.lit(len(weights))) + 1)
    sources = stored(sources.withColumn("weight", weight), "sources")
    cap = F.col("source_size") * float(epochs)
    asked = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    # Words per unit of weight among sources below their caps; a cap once reached holds.
    level, over = 0.0, F.lit(False)
    while True:
        free, held = sources.agg(
            F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(over, cap)), F.lit(0.0)),
        ).first()
        if not free or (asked - held) / free <= level:
            break
        level = (asked - held) / free
        over = F.col("weight") * level > cap
    return sources.select("source", "source_size", F.least(cap, F.col("weight") * level).alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (1, 2, 3),
    share: float = 1.0,
    epochs: int = 3,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document; one row per input row.

    ``size`` counts a text's words (null: 0). ``copies`` is the number of whole
    repetitions. In each source at most one document is repeated in part, for
    the words that its target still lacks; ``taken`` counts all words. A source
    without words has a target of 0. The same rows and seed give the same mix;
    rows with the same ``doc_id`` are chosen each. Further columns are left out,
    and an empty table gives no rows.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select("doc_id", "source", size.alias("size")), "sizes")
    targets = source_targets(sizes, weights, share, epochs)

    order = F.xxhash64(F.lit(seed), "doc_id")
    dealt = sizes.withColumns({"order": order, "slot": F.pmod(order, F.lit(SLOTS)).cast("int")})
    earlier_slots = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = dealt.groupBy("source", "slot").agg(F.sum("size").alias("held"))
    slots = slots.select("source", "slot", F.coalesce(F.sum("held").over(earlier_slots), F.lit(0)).alias("before"))
    slots = slots.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source")).drop(F.col("t.source"))

    in_slot = Window.partitionBy("source", "slot").orderBy("order", "doc_id", "size")
    earlier = F.coalesce(F.sum("size").over(in_slot.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    dealt = dealt.withColumn("earlier", earlier)
    joined = dealt.alias("d").join(slots.alias("s"), F.expr("d.source <=> s.source AND d.slot = s.slot"))
    whole = F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0))
    lacking = F.round(F.col("target") - whole * F.col("source_size")) - F.col("before") - F.col("earlier")
    part = F.greatest(F.lit(0), F.least(lacking, F.col("size"))).cast("long")
    return joined.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (whole * F.col("size") + part).cast("long").alias("taken"),
        (whole + F.when((part > 0) & (2 * part >= F.col("size")), 1).otherwise(0)).cast("int").alias("copies"),
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix, each as many times as it is taken (a part counts from half on).

    Rows without an id are taken each for itself.
    """

    def choose(docs: DataFrame) -> DataFrame:
        copies = mix_sources(docs, **settings).groupBy("doc_id").agg(F.max("copies").alias("copies"))
        repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        return docs.join(copies, "doc_id").withColumn("repeat", repeats).select(docs.columns)

    return chosen_by_id(docs, choose, 1 << 62)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mix a folder's ``documents``: sources weigh 1, 2, 3 in turn and are repeated 3 times at most."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
