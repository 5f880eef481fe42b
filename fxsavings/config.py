"""Constants, record schemas and session helpers shared by every job."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import types as T

# Topic names used by the savings application.
ORDERS_TOPIC = "orders"
QUOTES_TOPIC = "provider-codes"
RATES_TOPIC = "mysql-masterdata-EXCHANGE_RATE"
RESULTS_TOPIC = "optimized-orders"
RATE_TOPIC_PREFIX = "mysql-masterdata-"
RATE_TABLE_NAME = "EXCHANGE_RATE"

# Every quote is converted into this currency; order amounts are read as if
# they were already in it.
TARGET_CURRENCY = "EUR"

# Orders and quotes of one key pair when their record times are at most this
# far apart, either way, both ends included.
JOIN_WINDOW_MS = 30_000

# Scale of the published saving.
SAVING_SCALE = 2
SAVING_TYPE = T.DecimalType(38, SAVING_SCALE)

# Table names inside a tables directory (one parquet dataset each).
ORDER_EVENTS = "order_events"
QUOTE_EVENTS = "quote_events"
RATE_CHANGELOG = "rate_changelog"
RATE_TABLE = "exchange_rate"
PRODUCER_LINES = "producer_lines"

# Columns of a topic read in full (the layout of Spark's Kafka source).
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]

# The SQL rate table, all columns NOT NULL.
RATE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.LongType(), False),
        T.StructField("EXCHANGE_RATE_DATE", T.TimestampType(), False),
        T.StructField("FROM_CURRENCY", T.StringType(), False),
        T.StructField("TO_CURRENCY", T.StringType(), False),
        T.StructField("RATE", T.StringType(), False),
        T.StructField("LAST_UPDATE", T.TimestampType(), False),
    ]
)

# Payload of order and quote records: field name -> kind.
RECORD_FIELDS = {
    "orderId": "long",
    "providerCode": "string",
    "amount": "double",
    "currency": "string",
}

# Payload of rate changelog keys and values.
RATE_KEY_FIELDS = {"FROM_CURRENCY": "string", "TO_CURRENCY": "string"}
RATE_VALUE_FIELDS = {"FROM_CURRENCY": "string", "TO_CURRENCY": "string", "RATE": "string"}


def table_path(tables_dir: str, name: str) -> str:
    """Location of one named table inside a tables directory."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    Jobs that cut lineage, keep streaming progress or stage output write
    there.  The location is the cluster's ``spark.checkpoint.dir`` (or the
    context's checkpoint directory); without either, the session's warehouse
    directory, which is also shared storage on a cluster.  A machine-local
    folder would not survive the loss of an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_fxsavings_work")
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Compute ``df`` once for several later passes, cutting its lineage.

    Writes a reliable checkpoint into the cluster's checkpoint folder (shared
    storage, so the result survives the loss of an executor); without one,
    the rows are persisted in memory and on disk and can be recomputed.
    """
    from pyspark import StorageLevel

    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
