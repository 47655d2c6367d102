"""Near-duplicate documents by Jaccard similarity of their word shingles.

Each distinct shingle set keeps its smallest hashes, a bottom-k sketch from one
hash function. Inverted lists of retained values bring similar documents
together, the sketch of the union estimates their similarity, and the full sets
confirm it. Only components are wanted, so each list compares its documents with
one of them, its hub. Documents unlike their hub are then compared only with those
that differ from it in the same shingles: thousands of copies do not become
millions of pairs.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import chosen_by_id, shingle_sets, stored, text_slices
from ledgerflow.operators.keyed import with_keys_of

#: Hashes that a sketch keeps.
SKETCH = 128
#: Chance that sketches hide a pair that is just similar enough.
MISS = 1e-6
#: Documents compared with one copy of a much-copied document's text.
COMPARED = 256


def surely_shared(k: int, percent: int, miss: float = MISS) -> int:
    """Of ``k`` retained values of a union, how many both sets hold, but for the chance ``miss``."""
    p, total = percent / 100, 0.0
    for shared in range(k + 1):
        total += comb(k, shared) * p**shared * (1 - p) ** (k - shared)
        if total > miss:
            return shared
    return k


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Per document: the size and a digest of its shingle set, and the set's smallest hashes."""

    def sketch(batches):
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text"), width)
            columns = [
                batch.column("doc_id"),
                pa.array(map(len, sets), pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()),
                pa.array([(s[:SKETCH] >> np.uint64(1)).astype(np.int64) for s in sets], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "sketch"])

    schema = "doc_id long, n_shingles long, digest binary, sketch array<long>"
    return docs.select("doc_id", "text").mapInArrow(sketch, schema)


def inverted_lists(sets: DataFrame, percent: int) -> DataFrame:
    """``value``, ``doc_id``, ``n_shingles``, ``hub``: documents by the rarest values they retain.

    Similar sets share so many retained values that one of each set's rarest few
    is among them; passages that many documents quote so stay out of the lists.
    ``hub`` is the list's document whose values are commonest.
    """
    values = sets.select("doc_id", F.explode("sketch").alias("value"))
    spread = values.groupBy("value").agg(F.count("*").alias("spread"))
    least = F.when(
        F.col("n_shingles") <= SKETCH * percent // 100, F.ceil(F.col("n_shingles") * percent / 100)
    ).otherwise(surely_shared(SKETCH, percent))
    ranked = (
        values.join(spread.where("spread > 1"), "value")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("spread", "value"))).alias("shared"))
        .join(sets.select("doc_id", "n_shingles"), "doc_id")
    )
    # Values that no other document retains are the rarest; they link nothing, so only the rest of the rarest is listed.
    rarest = F.slice("shared", F.lit(1), F.greatest(F.size("shared") - least + 1, F.lit(0)).cast("int"))
    common = F.aggregate("shared", F.lit(0).cast("long"), lambda total, x: total + x["spread"])
    lists = (
        ranked.select("doc_id", "n_shingles", common.alias("common"), F.explode(rarest).alias("of"))
        .select(F.col("of.value").alias("value"), "doc_id", "n_shingles", "common")
    )
    lists = stored(lists, "inverted-lists")
    hubs = lists.groupBy("value").agg(F.max(F.struct("common", -F.col("doc_id"), "n_shingles")).alias("hub"))
    hubs = hubs.select("value", (-F.col("hub.col2")).alias("hub"), F.col("hub.n_shingles").alias("hub_shingles"))
    return lists.drop("common").join(hubs, "value")


def similar_sizes(a, b, percent: int):
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def of_pairs(table: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows of ``table`` whose ``doc_id`` is in one of the stored pairs (a, b)."""
    paired = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "paired")
    return with_keys_of(table, paired, ["doc_id"])


def estimated(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose union's sketch does not rule them out."""
    sketch = of_pairs(sets.select("doc_id", "sketch"), pairs)
    both = (
        pairs.join(sketch.toDF("a", "sketch_a"), "a")
        .join(sketch.toDF("b", "sketch_b"), "b")
        .withColumn("union", F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH))
        .withColumn("shared", F.size(F.array_intersect("union", F.array_intersect("sketch_a", "sketch_b"))))
    )
    least = F.when(F.size("union") < SKETCH, F.size("union") * percent / 100).otherwise(surely_shared(SKETCH, percent))
    return both.where(F.col("shared") >= least).select("a", "b")


def compared(pairs: DataFrame, docs: DataFrame, percent: int, width: int) -> DataFrame:
    """Pairs (a, b) by their full shingle sets, of ``n_a`` and ``n_b`` shingles.

    ``alike`` tells whether they are similar, ``changed`` how many shingles only
    one has. Where ``a`` has several partners, ``changes`` holds these.

    Only paired documents are read on. The text of ``a`` travels once for every few
    hundred partners, to wherever they are compared; a task holds one such set at a time.
    """
    docs = of_pairs(docs.select("doc_id", "text"), pairs)
    many = pairs.groupBy("a").agg(F.count("*").alias("partners"))
    parts = F.ceil(F.col("partners") / COMPARED)
    dealt = pairs.join(many, "a").select("a", F.pmod(F.xxhash64("b"), parts).alias("part"), F.col("b").alias("doc_id"), "partners")
    heads = many.select("a", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"), F.col("a").alias("doc_id"), "partners")
    texts = dealt.unionByName(heads).join(docs, "doc_id")
    texts = texts.withColumn("other", F.col("a") != F.col("doc_id"))
    schema = "a long, b long, n_a long, n_b long, alike boolean, changed long, changes array<long>"
    arrow = [pa.int64()] * 4 + [pa.bool_(), pa.int64(), pa.list_(pa.int64())]
    names = [column.split()[0] for column in schema.split(", ")]

    def compare(batches):
        head, of = None, None
        for batch in text_slices(batches):
            rows = zip(*(batch.column(c).to_pylist() for c in ("a", "part", "doc_id", "partners")), strict=True)
            found = []
            for (a, part, doc_id, partners), held in zip(rows, shingle_sets(batch.column("text"), width), strict=True):
                if a == doc_id:
                    head, of = held, (a, part)
                elif of == (a, part):
                    added = np.setdiff1d(held, head, assume_unique=True)
                    lost = np.setdiff1d(head, held, assume_unique=True)
                    changed, both = len(added) + len(lost), len(head) + len(held)
                    changes = np.concatenate([added, lost] if partners > 1 else [added[:0]]).view(np.int64)
                    alike = (100 + percent) * changed <= (100 - percent) * both
                    found.append((a, doc_id, len(head), len(held), alike, changed, changes))
            columns = zip(*found, strict=True) if found else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, arrow, strict=True)], names)

    together = texts.repartition("a", "part").sortWithinPartitions("a", "part", "other")
    return together.select("a", "part", "doc_id", "partners", "text").mapInArrow(compare, schema)


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``component_id``, the smallest document reachable over links (a, b).

    Every document points its neighbours to the smallest one it sees, in turn
    for larger and smaller neighbours, until all point to their component's
    smallest. Documents that are smallest, or without links, are left out.
    """
    edges, before = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v"), None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        lower = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(lower.union(least).distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 40))).first()
        if now == before:
            return edges.select(F.col("u").alias("doc_id"), F.col("v").alias("component_id"))
        before = now


def with_components(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs (a, b) with the components of both."""
    for side in "ab":
        own = found.toDF(side, f"component_{side}")
        pairs = pairs.join(own, side, "left").withColumn(f"component_{side}", F.coalesce(f"component_{side}", side))
    return pairs


def placed_changes(members: DataFrame, percent: int) -> DataFrame:
    """The changes that members have in common with others of their hub, each member's rarest first.

    ``at`` is a change's place in that order, those of one member alone included.
    Of each member come as many as a text similar to it can lack, and one more.
    """
    known = members.select("a", "b", "n_a", "n_b", "component_a", "component_b", "changed")
    changes = members.select("a", "b", F.explode("changes").alias("change"))
    common = changes.groupBy("a", "change").agg(F.count("*").alias("holders")).where("holders > 1")
    ranked = changes.join(common, ["a", "change"]).groupBy("a", "b").agg(
        F.sort_array(F.collect_list(F.struct("holders", "change"))).alias("common")
    )
    placed = known.join(ranked, ["a", "b"]).select(*known.columns, F.size("common").alias("n"), F.posexplode("common"))
    placed = placed.withColumns({"at": F.col("changed") - F.col("n") + F.col("pos"), "change": F.col("col.change")})
    return placed.where(f"at * {percent} <= {100 - percent} * n_b").drop("n", "pos", "col")


def sharing_changes(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that can be similar among the documents compared with one hub.

    Texts that are similar to each other, one of them not to their hub, differ
    from the hub in part in the same shingles, so that one of the rarest of each is
    among them. Passages that many documents quote are not rare, and copies changed
    each in its own way share hardly any of their rarest changes: no pairs arise from
    them. Where the first shared change stands bounds how many shingles two texts
    can share.

    Components that changed the same shingle are paired first, then their
    documents: those of one component never meet, however many they are.
    """
    hubs = members.where("component_a != component_b").select("a").distinct()
    placed = stored(placed_changes(members.join(hubs, "a", "left_semi"), percent), "changes")
    x = placed.where("component_a != component_b")
    # x differs from the hub by more than similar texts do, which leaves y the first half of its changes.
    y = placed.where(f"2 * at * {100 + percent} < changed * {100 + percent} + {100 - percent} * (n_b - n_a)")
    changed_by = ["a", "change", "component_b"]
    others = y.select(F.col("a"), F.col("change"), F.col("component_b").alias("other")).distinct()
    across = x.select(*changed_by).distinct().join(others, ["a", "change"]).where("component_b != other")
    x, y = x.join(across, changed_by).alias("x"), y.alias("y")
    differing = f"{100 - percent} * (x.n_b + y.n_b)"
    more = f"{100 + percent} * (x.changed - y.changed)"
    return (
        x.join(y, F.expr("x.a = y.a AND x.change = y.change AND x.other = y.component_b"))
        .where(f"2 * x.at * {100 + percent} <= {differing} + {more} AND 2 * y.at * {100 + percent} <= {differing} - {more}")
        .where(similar_sizes(F.col("x.n_b"), F.col("y.n_b"), percent))
        .select(F.least("x.b", "y.b").alias("a"), F.greatest("x.b", "y.b").alias("b"))
        .distinct()
    )


def near_groups(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Components of documents whose shingle sets overlap by at least ``percent`` of their union.

    One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` reachable) and ``kept`` (whether that is its own). Words
    are lower-cased (A-Z). A text with fewer than ``width`` words is one
    shingle; null and wordless texts are linked with nothing. Rows that share a
    ``doc_id`` should share their text. Further columns are left out, and an
    empty table gives no rows.
    """
    sketched = stored(sketches(docs, width).withColumn("row", F.monotonically_increasing_id()), "sketches")
    classes = sketched.where("n_shingles > 0").groupBy("digest").agg(F.min(F.struct("doc_id", "row")).alias("first"))
    classes = stored(classes.select("digest", F.col("first.doc_id").alias("class_id"), "first.row"), "shingle-classes")
    sets = stored(with_keys_of(sketched, classes, ["row"]).select("doc_id", "n_shingles", "sketch"), "sets")

    lists = inverted_lists(sets, percent).where("doc_id != hub")
    pairs = lists.groupBy(F.col("hub").alias("a"), F.col("doc_id").alias("b")).agg(
        F.first(similar_sizes(F.col("n_shingles"), F.col("hub_shingles"), percent)).alias("similar_sizes")
    )
    pairs = stored(pairs, "hub-pairs")
    several = pairs.groupBy("a").agg(F.count("*").alias("partners")).where("partners > 1")
    single = estimated(pairs.where("similar_sizes").join(several, "a", "left_anti"), sets, percent)
    pairs = pairs.join(several, "a", "left_semi").select("a", "b").union(single)
    members = stored(compared(pairs, docs, percent, width), "compared")
    links = members.where("alike").select("a", "b")
    found = components(links)

    # Whatever is not in its hub's component may still be similar to others compared with that hub.
    members = with_components(members.where("size(changes) > 0"), found)
    rest = stored(sharing_changes(members, percent), "sharing-changes")
    rest = stored(estimated(rest, sets, percent), "pairs")
    if not rest.isEmpty():
        found = components(links.union(compared(rest, docs, percent, width).where("alike").select("a", "b")))

    named = classes.join(found.withColumnRenamed("doc_id", "class_id"), "class_id", "left")
    named = stored(named.select("digest", F.coalesce("component_id", "class_id").alias("component_id")), "named-classes")
    component = F.coalesce("component_id", "doc_id")
    return sketched.drop("sketch", "row").join(named, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def drop_near_copies(docs: DataFrame, **settings) -> DataFrame:
    """The documents without near copies: one document of each component stays.

    That is a row without an id only if no row of its component has one.
    """

    def choose(docs: DataFrame) -> DataFrame:
        kept = near_groups(docs, **settings).where("kept").select("doc_id").distinct()
        return docs.join(kept, "doc_id", "left_semi").select(docs.columns)

    # Components keep their smallest id.
    return chosen_by_id(docs, choose, 1 << 62)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder with its group of near copies, which share 85 % of their shingles."""
    return near_groups(spark.read.parquet(f"{folder}/documents.parquet"), percent=85)
