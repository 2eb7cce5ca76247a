"""Mixing sources to target weights with a low-discrepancy schedule.

Sources get a share of all words by weight, but never more than ``MOST_REPEATS`` times what they hold;
what a source can't take goes to the others by weight. The mix is a sequence of slots. Slot ``i``
belongs to the source in whose part of the cumulated shares the fractional part of ``i`` times the
golden ratio falls, which spreads every source evenly over the whole sequence. Slots are ranked within
their source, and each takes the next block of equally many words of the source's shuffled documents,
starting over when they run out. So the schedule alone decides how much of each source the mix takes:
as many blocks as it has slots, which is its share up to a few blocks.

A source and all of its documents are spread over many tasks: running totals and ranks are computed
within ranges of rows and then moved by the totals of the ranges before.

Null texts hold no words and are never taken. A null source is a source of its own. The order of the
documents depends only on their ids, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratewise.llm.storage import materialise
from cratewise.operators.keys import rank_within, with_dense_key

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
WORDS_PER_SLOT = 512
LEAST_SLOTS = 1 << 18  # smaller corpora take smaller blocks, so that small sources also meet their targets
GOLDEN = 0.6180339887498949
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MOST_REPEATS) -> DataFrame:
    """``(number, source, source_size, target)`` from ``(source, source_size)``.

    Sources in the order of their names' code points, null last, weigh ``weights`` in turn.
    """
    sources = (with_dense_key(sizes, "number", [F.col("source").isNull(), F.col("source")])
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("number") - 1, F.lit(len(weights))) + 1).cast("int")))
               .withColumn("most", F.col("source_size") * repeats))
    sources = materialise(sources, "sources")
    level, full = 0.0, None  # words for each unit of weight
    while True:
        # sources that the level fills stay full at any higher level
        is_full = F.col("weight") * F.lit(level) >= F.col("most")
        seen = sources.agg(F.sum("source_size").alias("words"), F.count_if(is_full).alias("full"),
                           F.sum(F.when(is_full, F.col("most")).otherwise(0)).alias("taken"),
                           F.sum(F.when(is_full, 0).otherwise(F.col("weight"))).alias("weight")).first()
        if seen["full"] == full or not seen["weight"]:
            break
        level, full = (seen["words"] - seen["taken"]) / seen["weight"], seen["full"]
    return sources.select("number", "source", "source_size",
                          F.least(F.col("weight") * F.lit(level), F.col("most")).cast("double").alias("target"))


def running_total(rows: DataFrame, group: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the group before this one."""
    ranged = materialise(rows.repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id()), "ranges")
    parts = ranged.groupBy("_part", group).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", group, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(offsets, ["_part", group])
            .withColumn(name, F.col("_before") + F.coalesce(F.sum(value).over(within), F.lit(0))).drop("_part", "_before"))


def schedule(targets: DataFrame, slots: int) -> DataFrame:
    """``(slot, number, rank, slots)``: the source of each slot, the slot's rank in it from 0, and
    how many slots the source has."""
    shares = running_total(targets.filter("target > 0").withColumn("all", F.lit(0)), "all", ["number"], "target", "low")
    total = F.lit(float(targets.agg(F.sum("target")).first()[0] or 1))
    # points and the parts of the cumulated shares meet in buckets of the unit interval
    buckets = max(1, min(slots, 4096))
    bucket = lambda x: F.least(F.floor(x * buckets), F.lit(buckets - 1))
    parts = (shares.select("number", (F.col("low") / total).alias("low"), ((F.col("low") + F.col("target")) / total).alias("high"))
             .withColumn("bucket", F.explode(F.sequence(bucket(F.col("low")), bucket(F.col("high"))))))
    points = (targets.sparkSession.range(slots).withColumnRenamed("id", "slot")
              .withColumn("point", F.pmod((F.col("slot") + 0.5) * GOLDEN, F.lit(1.0))).withColumn("bucket", bucket(F.col("point"))))
    hit = points.join(parts, "bucket").filter("point >= low and point < high").select("slot", "number")
    # a source too small for any point gets one slot at the end
    missed = shares.join(hit.select("number").distinct(), "number", "left_anti")
    hit = hit.union(missed.select((F.col("number") + slots).alias("slot"), "number"))
    ranked = rank_within(hit, "rank", ["slot"], ["number"]).select("slot", "number", (F.col("rank") - 1).alias("rank"))
    return ranked.join(hit.groupBy("number").agg(F.count(F.lit(1)).alias("slots")), "number")


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[int, ...] = WEIGHTS, repeats: int = MOST_REPEATS) -> tuple[DataFrame, DataFrame]:
    """The documents with their source's target, and the mix.

    The first table is ``(row, doc_id, size, number, source_size, target)``, a row for each document.
    The second is ``(slot, row, turn, words)``: how many words of a document each slot takes, in the
    order of the mix; ``turn`` counts how often the source has started over.
    """
    sized = materialise(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(text).alias("size"))
                        .withColumn("row", F.monotonically_increasing_id()), "sizes")
    targets = materialise(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, repeats), "targets")
    rows = (sized.join(targets, sized["source"].eqNullSafe(targets["source"]))
            .select("row", "doc_id", "size", "number", "source_size", "target"))
    words = sized.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    block = max(1, min(WORDS_PER_SLOT, words // LEAST_SLOTS))
    plan = schedule(targets, max(1, -(-words // block)))

    shuffled = running_total(rows.filter("size > 0").withColumn("h", F.xxhash64("doc_id", F.lit(11))),
                             "number", ["h", "doc_id", "row"], "size", "start")
    per_source = plan.select("number", "slots").distinct()
    # the source's documents, repeated end to end, cut into one block for each slot
    spans = (shuffled.join(per_source, "number")
             .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
             .withColumn("from", F.col("turn") * F.col("source_size") + F.col("start"))
             .withColumn("to", F.least(F.col("from") + F.col("size"), F.col("slots") * block))
             .filter(F.col("from") < F.col("to")))
    rank = F.explode(F.sequence(F.floor(F.col("from") / block), F.floor((F.col("to") - 1) / block)))
    blocks = (spans.withColumn("rank", rank)
              .withColumn("words", F.least("to", (F.col("rank") + 1) * block) - F.greatest("from", F.col("rank") * block))
              .select("number", "rank", "row", "turn", "words"))
    return rows, plan.join(blocks, ["number", "rank"]).select("slot", "row", "turn", "words")


def mixed_documents(docs: DataFrame, **columns: str) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)``: how many words the mix takes of each document."""
    rows, mix = mix_sources(docs, **columns)
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    return (rows.join(taken, "row", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken")))


def mixed_copies(docs: DataFrame, **columns: str) -> DataFrame:
    """``(doc_id, slot)``: a row for each time the mix takes at least half of a document, with the
    slot where that copy starts. Ordered by slot, the copies are the mix in whole documents."""
    rows, mix = mix_sources(docs, **columns)
    copies = mix.groupBy("row", "turn").agg(F.sum("words").alias("taken"), F.min("slot").alias("slot"))
    return copies.join(rows, "row").filter(F.col("taken") * 2 >= F.col("size")).select("doc_id", "slot")
