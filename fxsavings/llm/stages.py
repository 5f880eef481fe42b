"""Helpers shared by the text operations: reading tables and staging results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxsavings.config import shared_work_dir, table_path

# Spark setting: drop a query's shuffle files as soon as its result is written.
_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder with one parquet dataset per table."""
    return spark.read.parquet(table_path(tables_dir, name))


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later passes start from the files, so a lost executor costs no earlier
    step, and the shuffle files of the steps before are freed at once.
    """
    spark = df.sparkSession
    path = shared_work_dir(spark, purpose)
    before = spark.conf.get(_CLEAN_SHUFFLES, "false")
    spark.conf.set(_CLEAN_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_CLEAN_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """A staged table of narrow rows, marked for broadcast if it has few enough of them."""
    return F.broadcast(df) if df.count() <= rows else df


def text_groups(
    batches: Iterable[pa.RecordBatch], text_col: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of about ``max_bytes`` of text (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(text_col))), 0).to_pylist()
        start = total = 0
        for i, n in enumerate(sizes):
            if total and total + n > max_bytes:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += n
        if start < len(sizes):
            yield batch.slice(start)
