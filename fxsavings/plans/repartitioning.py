"""Moves topics to more partitions, as their producers would have filled them.

Old records then lie where producers put new ones with the same key, so orders
still meet their quotes partition by partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxsavings.config import ENVELOPE_COLUMNS, ORDER_EVENTS, QUOTE_EVENTS, shared_work_dir, table_path
from fxsavings.functions.keys import producer_partition
from fxsavings.sources.topics import order_events, quote_events

PARTITIONS = 8
_OFFSETS_A_BLOCK = 1_000_000


def move_records(envelopes: DataFrame, partitions: int = PARTITIONS, block: int = _OFFSETS_A_BLOCK) -> DataFrame:
    """Distinct records with their ``new_partition`` and ``new_offset``.

    A record without a key keeps its partition, modulo the new number.  New offsets
    count from 0 without gaps in the order of old offset, then old partition.  They are
    numbered in blocks of old offsets, so that no task sorts a whole partition.
    """
    target = F.coalesce(producer_partition(F.col("key"), partitions), F.col("partition") % partitions)
    moved = envelopes.withColumn("new_partition", target).withColumn("_block", F.floor(F.col("offset") / block))
    group = ["topic", "new_partition", "_block"]
    sizes = moved.select(*group, "partition", "offset").distinct().groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("topic", "new_partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*group, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    # Copies share their offset, so they meet in the task that numbers them.
    once = moved.repartition(*group).distinct()
    place = F.row_number().over(Window.partitionBy(*group).orderBy("offset", "partition"))
    return once.join(starts, group).withColumn("new_offset", F.col("_start") + place - 1).drop("_block", "_start")


def write_moved(moved: DataFrame, path: str) -> DataFrame:
    """Write moved records as a topic archive that also names their old places; returns what was written."""
    places = {"partition": F.col("new_partition"), "offset": F.col("new_offset")}
    columns = [places.get(c, F.col(c)).alias(c) for c in ENVELOPE_COLUMNS]
    archive = moved.select(*columns, F.col("partition").alias("old_partition"), F.col("offset").alias("old_offset"))
    archive.write.parquet(path)
    return moved.sparkSession.read.schema(archive.schema).parquet(path)


def topic_repartition(spark: SparkSession, tables_dir: str, partitions: int = PARTITIONS, out_dir: str | None = None) -> DataFrame:
    """Write the order and quote topics with ``partitions`` partitions; returns where each record went."""
    out_dir = out_dir or shared_work_dir(spark, "moved-topics")
    orders = write_moved(move_records(order_events(spark, tables_dir), partitions), table_path(out_dir, ORDER_EVENTS))
    quotes = write_moved(move_records(quote_events(spark, tables_dir), partitions), table_path(out_dir, QUOTE_EVENTS))
    return orders.unionByName(quotes).select(
        "topic",
        F.col("old_partition").alias("partition"),
        F.col("old_offset").alias("offset"),
        "key",
        "timestamp",
        F.col("partition").alias("new_partition"),
        F.col("offset").alias("new_offset"),
    )
