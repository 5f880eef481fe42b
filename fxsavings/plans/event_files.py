"""Savings from text files of orders and quotes, from the rate table to published results.

Lines carry no time.  Files of one folder were sent together, so an order and a
quote of the same folder and key belong together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxsavings.config import ORDERS_TOPIC, QUOTES_TOPIC, RECORD_FIELDS, materialize, shared_work_dir
from fxsavings.functions.keys import key_from_long
from fxsavings.plans.common import convert_quotes_at, savings_rows, with_saving
from fxsavings.plans.ingest import classify_lines, producer_lines, rate_ingestion
from fxsavings.sources.sinks import write_audit_log, write_result_topic


def _side(lines: DataFrame, topic: str, prefix: str) -> DataFrame:
    own = lines.where((F.col("topic") == topic) & F.col("reason").isNull() & ~F.col("value_is_null"))
    return own.select(
        F.regexp_extract("path", "^(.*)/", 1).alias(f"{prefix}folder"),
        F.col("line_number").alias(f"{prefix}line"),
        F.col("key").alias(f"{prefix}key"),
        *[F.col(c).alias(f"{prefix}{c}") for c in RECORD_FIELDS],
    )


def file_savings(lines: DataFrame, current: DataFrame) -> DataFrame:
    """All pairs of an order and a convertible quote, with ``savingAmount`` or ``exclusion``.

    ``lines`` are classified lines with decimal keys, ``current`` the rate per pair.
    """
    quotes = convert_quotes_at(_side(lines, QUOTES_TOPIC, "q_"), current.withColumn("updated_at", F.lit(None).cast("timestamp")))
    orders = _side(lines, ORDERS_TOPIC, "o_")
    same = (F.col("o_folder") == F.col("q_folder")) & (F.col("o_key") == F.col("q_key"))
    return with_saving(orders.join(quotes, same)).withColumn("key", F.col("o_key"))


def event_file_savings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Capture the rates, load the files, publish the savings; returns one row per saving.

    Writes under ``out_dir``, which must be new: ``rates`` (the published changelog), ``topics``
    (the two event topics), ``rejected`` lines, ``excluded`` pairs, ``optimized-orders``
    and ``audit-log``.
    """
    out_dir = out_dir or shared_work_dir(spark, "event-files")
    current = rate_ingestion(spark, tables_dir, state_dir=f"{out_dir}/rates")
    lines = materialize(classify_lines(producer_lines(spark, tables_dir), "text"))
    value = F.encode(F.expr("substr(value, instr(value, ',') + 1)"), "UTF-8")
    records = lines.where(F.col("reason").isNull()).select("topic", key_from_long(F.col("key")).alias("key"), value.alias("value"))
    records.write.partitionBy("topic").parquet(f"{out_dir}/topics")
    lines.where(F.col("reason").isNotNull()).select("path", "line_number", "value", "reason").write.parquet(f"{out_dir}/rejected")

    pairs = materialize(file_savings(lines, current))
    place = [F.col("o_folder").alias("folder"), F.col("o_line").alias("order_line"), F.col("q_line").alias("quote_line"), F.col("key")]
    pairs.where(F.col("exclusion").isNotNull()).select(*place, F.col("exclusion").alias("reason")).write.parquet(f"{out_dir}/excluded")
    saved = pairs.where(F.col("exclusion").isNull())
    write_result_topic(savings_rows(saved), f"{out_dir}/optimized-orders")
    write_audit_log(savings_rows(saved), f"{out_dir}/audit-log")
    return saved.select(*place, F.col("o_orderId").alias("orderId"), F.col("o_providerCode").alias("providerCode"), "savingAmount")
