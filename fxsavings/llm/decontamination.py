"""Benchmark items that leaked into documents, by size-partitioned MinHash containment.

An item has leaked into a document that holds at least ``containment`` of the
item's distinct shingles (runs of five words; words are lower-cased runs of
letters, marks and digits).  The document may be of any length.

Search: each item keeps a MinHash sketch, its shingles with the smallest hash
values.  Items are partitioned by size, and the sketch of a partition is one
shingle longer than what its largest item may miss.  A document with enough of
an item therefore holds a shingle of its sketch, so the search loses nothing.
One pass looks up the shingles of all documents in those of the items; documents
that met a sketch are verified on the exact number of the item's shingles they
hold.  Everything runs as column expressions and joins; shingles are compared by
64-bit hashes.

Defined results: null texts hold no words; a text of one to four words is one
shingle, so such an item is found in documents that consist of it; a repeated
item id with another text is an item of its own; rows that share a document id
are judged apart, and those without an id are found like others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxsavings.llm.stages import broadcast_if_small, read_table, stage

SHINGLE = 5
CONTAINMENT = 0.8


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")


def _shingles(words: str) -> Column:
    """Hashes of all runs of ``SHINGLE`` words; of the whole text if it has fewer; null if it has none."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (SHINGLE - 1), F.lit(1)))
    return F.when(F.size(words) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE))))


def item_shingles(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``item``, ``item_id``, number ``n`` and ``hash`` of each item's shingles, and whether its sketch holds them."""
    worded = items.select(F.col("item_id").cast("long"), _words("text").alias("words"))
    known = worded.select("item_id", F.array_sort(F.array_distinct(_shingles("words"))).alias("hashes")).where("hashes is not null").distinct()
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("hashes"))) + 1) - 1  # of the item's size partition
    sketch = F.floor(largest * F.lit(1 - containment) + F.lit(1e-9)) + 1
    each = known.select(F.xxhash64("item_id", "hashes").alias("item"), "item_id", F.size("hashes").alias("n"), sketch.alias("sketch"), F.posexplode("hashes").alias("place", "hash"))
    return each.select("item", "item_id", "n", "hash", (F.col("place") < F.col("sketch")).alias("in_sketch"))


def leaked_items(docs: DataFrame, items: DataFrame, keys: list[str], containment: float = CONTAINMENT) -> DataFrame:
    """``keys``, ``item_id``, ``matched`` and ``containment`` of every leak.

    ``keys`` name the columns of ``docs`` that identify a row; ``text`` is searched.
    The items' shingles are written out first: they are broadcast only if they are few.
    """
    known = broadcast_if_small(stage(item_shingles(items, containment), "item-shingles"))
    worded = docs.select(*keys, _words("text").alias("words"))
    hashed = worded.select(*keys, F.explode(_shingles("words")).alias("hash"))
    met = hashed.join(known, "hash").groupBy(*keys, "item", "item_id", "n")
    counted = met.agg(F.countDistinct("hash").alias("matched"), F.max("in_sketch").alias("in_sketch"))
    leaks = counted.where(F.col("in_sketch") & (F.col("matched") >= F.col("n") * containment - 1e-9))
    return leaks.select(*keys, "item_id", "matched", (F.col("matched") / F.col("n")).alias("containment"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document and benchmark item of which the document holds at least 80 percent."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    found = leaked_items(docs, read_table(spark, tables_dir, "benchmark"), ["doc_id", "text_hash"])
    return found.groupBy("doc_id", "item_id").agg(F.max("matched").alias("matched"), F.max("containment").alias("containment"))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` into which no item leaked, unchanged."""
    keys = [F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("_id"), F.xxhash64("text").alias("_text")]
    leaks = leaked_items(docs.select(*keys, "text"), items, ["_id", "_text"]).select("_id", "_text").distinct()
    rows = docs.select(*keys, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.join(broadcast_if_small(stage(leaks, "leaks")), ["_id", "_text"], "left_anti").select("row.*")
