"""Line dedup by the spread over sites: lines that many sites share are boilerplate, and long ones are copies.

Lines are compared without regard to case and white space, by two 64-bit hashes. Only lines with more
occurrences than ``MOST_SITES`` are looked at more closely: a HyperLogLog sketch of their sites, merged
from partial sketches, estimates how far they spread. Near the threshold the sites are counted exactly.
Lines of ``LONG_WORDS`` words or more don't repeat by chance, so for them two different sites are enough.

A shared line stays in the document with the smallest id that holds it and goes from all others,
so a passage that was copied everywhere isn't lost. Other lines stay as they are, in order. Lines of
fewer than ``LEAST_WORDS`` words repeat by chance and always stay, as do null texts. All documents
without a site count as one site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.llm.storage import materialise

MOST_SITES = 5
LEAST_WORDS = 3
LONG_WORDS = 50
SKETCH_BITS = 10
NEAR = 0.2  # six standard errors of such a sketch
BROADCAST_LINES = 100_000
SPACES = r"[\x20\x09-\x0D]+"


def plain_line(line: Column) -> Column:
    """A line in lower case with single spaces and none at its ends."""
    return F.trim(F.regexp_replace(F.lower(line), SPACES, " "))


def line_hashes(text: str | Column, least_words: int, long_words: int | None = None) -> Column:
    """For each line of a text ``(a, b)``: two hashes, or nulls if it has fewer words.

    With ``long_words``, ``long`` tells whether the line has at least that many.
    """
    spaces = lambda line: F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    long = lambda line: [] if long_words is None else [(spaces(line) >= long_words - 1).alias("long")]
    return F.transform(F.transform(F.split(text, "\n"), plain_line), lambda line: F.when(
        (line != "") & line.like("%" + " %" * (least_words - 1)),
        F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"), *long(line))))


def spread_lines(lines: DataFrame, most: int) -> DataFrame:
    """``(a, b)`` of the lines that occur on more than ``most`` sites, from ``(a, b, site)``."""
    often = lines.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > most).select("a", "b")
    sketched = materialise(
        lines.join(often, ["a", "b"]).groupBy("a", "b")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites")), "sketches")
    near = F.abs(F.col("sites") - most) <= F.lit(NEAR * most + 1)
    exact = (lines.join(sketched.filter(near).select("a", "b"), ["a", "b"]).select("a", "b", "site").distinct()
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("sites")))
    return sketched.filter(~near).union(exact).filter(F.col("sites") > most).select("a", "b")


def copied_lines(lines: DataFrame) -> DataFrame:
    """``(a, b)`` of the lines that occur on at least two sites, from ``(a, b, site)``."""
    return (lines.groupBy("a", "b").agg(F.min("site").alias("one"), F.max("site").alias("other"))
            .filter("one != other").select("a", "b"))


def remove_shared_lines(docs: DataFrame, most: int = MOST_SITES, least_words: int = LEAST_WORDS,
                        long_words: int = LONG_WORDS, doc_id: str = "doc_id", text: str = "text",
                        site: str = "source") -> DataFrame:
    """``docs`` without the lines that more than ``most`` sites share, and with ``lines_removed``.

    Lines of at least ``long_words`` words go from two sites on.
    Repeated rows are treated alike. A text that consists of such lines alone becomes empty.
    """
    key = [F.col(doc_id).alias("_id"), F.xxhash64(text).alias("_hash")]
    lines = materialise(
        docs.select(*key, F.coalesce(F.concat(F.lit("="), F.col(site).cast("string")), F.lit("")).alias("site"),
                    F.posexplode(line_hashes(text, least_words, long_words)).alias("place", "line"))
        .filter("line is not null").select("_id", "_hash", "site", "place", "line.a", "line.b", "line.long"), "lines")
    shared = spread_lines(lines.filter("not long"), most).union(copied_lines(lines.filter("long")))
    first = materialise(lines.join(shared, ["a", "b"]).groupBy("a", "b").agg(F.min("_id").alias("first")), "shared")
    if first.count() <= BROADCAST_LINES:
        first = F.broadcast(first)
    # a document's own lines at most
    gone = (lines.join(first, ["a", "b"]).filter("_id != first").groupBy("_id", "_hash")
            .agg(F.collect_set("place").alias("_gone")))
    every = F.split(F.col(text), "\n")
    rest = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_gone")
    joined = docs.select(*(F.col(f"`{c}`") for c in docs.columns), *key).join(gone, ["_id", "_hash"], "left")
    # exploding one element computes the split once
    changed = joined.withColumn("_lines", F.explode(F.array(F.when(F.col("_gone").isNotNull(), every))))
    kept = F.when(F.col("_gone").isNull(), F.col(text)).otherwise(
        F.array_join(F.transform(rest, lambda i: F.get("_lines", i)), "\n"))
    return changed.select(*(kept.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns),
                          F.coalesce(F.size("_gone"), F.lit(0)).alias("lines_removed"))
