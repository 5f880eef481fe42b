"""Ingestion jobs: the rate table into the rate topic, and keyed text lines into topics.

Rate capture is a repeated batch job (Spark has no streaming JDBC source):
each poll fixes an upper bound, reads the rows after the saved cursor,
writes them, and only then saves the next cursor.  Each poll writes into its
own output folder with overwrite semantics, so a poll repeated after a stop
replaces its earlier output instead of adding copies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxsavings.config import (
    PRODUCER_LINES,
    RATE_TABLE_NAME,
    RATE_TOPIC_PREFIX,
    RECORD_FIELDS,
    shared_work_dir,
    table_path,
)
from fxsavings.functions.json_codec import encode_json_object, with_json_fields
from fxsavings.functions.keys import long_from_decimal_text, long_from_key
from fxsavings.operators.latest import latest_by_key
from fxsavings.sources.rate_changelog import with_decoded_rate
from fxsavings.sources.rate_table import (
    RATE_COLUMNS,
    Cursor,
    captured_rows,
    next_cursor,
    rate_table,
    validate_rate_table,
)
from fxsavings.sources.savings_table import read_stored

PAIR = ["FROM_CURRENCY", "TO_CURRENCY"]


# --- the rate table ---------------------------------------------------------


def rate_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full read of the rate table, after checking NOT NULL columns and a unique ID."""
    return validate_rate_table(rate_table(spark, tables_dir))


def _cursor_of(ts: dt.datetime | None, id_: int | None) -> Cursor | None:
    if ts is None:
        return None
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return Cursor((ts - epoch) // dt.timedelta(microseconds=1), int(id_ or 0))


def rate_incremental_capture(
    spark: SparkSession,
    tables_dir: str,
    cursor_ts: dt.datetime | None = None,
    cursor_id: int | None = None,
    upper: dt.datetime | None = None,
) -> DataFrame:
    """Rows after the cursor ``(cursor_ts, cursor_id)`` and below ``upper``, with the next cursor.

    ``next_cursor_ts`` / ``next_cursor_id`` repeat on every row: the greatest
    (LAST_UPDATE, ID) returned.  No rows means no output (the cursor stays).
    """
    rows = captured_rows(rate_table(spark, tables_dir), _cursor_of(cursor_ts, cursor_id), upper)
    nxt = next_cursor(rows)
    if nxt is None:
        return rows.select(
            *RATE_COLUMNS,
            F.lit(None).cast("timestamp").alias("next_cursor_ts"),
            F.lit(None).cast("long").alias("next_cursor_id"),
        )
    return rows.select(
        *RATE_COLUMNS,
        F.timestamp_micros(F.lit(nxt.last_update_us)).alias("next_cursor_ts"),
        F.lit(nxt.id).cast("long").alias("next_cursor_id"),
    )


def changelog_records(
    rows: DataFrame,
    prefix: str = RATE_TOPIC_PREFIX,
    table: str = RATE_TABLE_NAME,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Captured rows as rate-topic records keyed by currency pair, audit columns removed.

    key: ``{"FROM_CURRENCY":…,"TO_CURRENCY":…}``; value adds ``"RATE"``; both
    compact UTF-8 JSON.  ``ID`` and ``LAST_UPDATE`` travel beside the record
    (never inside it) so consumers can order the changes of a pair.
    """
    key = encode_json_object({c: F.col(c) for c in PAIR})
    value = encode_json_object({c: F.col(c) for c in [*PAIR, "RATE"]})
    return rows.select(
        "ID",
        "LAST_UPDATE",
        key.alias("key"),
        value.alias("value"),
        F.lit(prefix + table).alias("topic"),
        *keep,
    )


def rate_changelog_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rate-table row as a rate-topic record (no cursor: a first full poll)."""
    return changelog_records(rate_table(spark, tables_dir))


def write_changelog(records: DataFrame, out_path: str, mode: str = "append") -> None:
    """Write rate-topic records so that each pair's records are in (LAST_UPDATE, ID) order.

    Records are hash partitioned by their key (a pair lands in one file, as
    in one topic partition) and sorted within each partition.
    """
    (
        records.repartition("key")
        .sortWithinPartitions("key", "LAST_UPDATE", "ID")
        .write.mode(mode)
        .parquet(out_path)
    )


class RateCapture:
    """Repeated capture polls of the rate table that survive stops.

    State lives under ``state_dir`` (a shared folder): the rate topic fed by
    the polls, one folder per poll, and for each completed poll a small file
    with the cursor after it.  That file is written last, so a stop in between
    repeats the poll, which overwrites its own folder.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.state_path = f"{self.state_dir}/state"
        self.changelog_path = f"{self.state_dir}/changelog"

    def load_state(self) -> tuple[int, Cursor | None]:
        """Number of the next poll and the cursor it starts from."""
        saved = read_stored(self.spark, self.state_path, "last_update_us long, id long, poll int")
        newest = saved.orderBy(F.desc("poll")).first()
        if newest is None:
            return 1, None
        cursor = None if newest["id"] is None else Cursor(newest["last_update_us"], newest["id"])
        return newest["poll"] + 1, cursor

    def _save_state(self, poll: int, cursor: Cursor | None) -> None:
        row = (cursor.last_update_us, cursor.id) if cursor else (None, None)
        saved = self.spark.createDataFrame([row], "last_update_us long, id long")
        saved.coalesce(1).write.mode("overwrite").parquet(f"{self.state_path}/poll={poll}")

    def poll(self, table: DataFrame, number: int, upper: dt.datetime | None, cursor: Cursor | None) -> Cursor | None:
        """Capture one poll: publish its records (table columns beside them), then save the state.

        The published records keep the captured row's columns next to the
        key and value, so one write serves both the rate topic and the record
        of what each poll captured.
        """
        rows = captured_rows(table, cursor, upper).persist()
        try:
            nxt = next_cursor(rows) or cursor
            published = changelog_records(
                rows, keep=("EXCHANGE_RATE_DATE", "FROM_CURRENCY", "TO_CURRENCY", "RATE")
            )
            write_changelog(published, f"{self.changelog_path}/poll={number}", "overwrite")
        finally:
            rows.unpersist()
        self._save_state(number, nxt)
        return nxt

    def run(self, table: DataFrame, bounds: list[dt.datetime | None], max_polls: int | None = None) -> int:
        """Run the polls not yet done (resuming after a stop); returns how many ran."""
        first, cursor = self.load_state()
        done = 0
        for number in range(first, len(bounds) + 1):
            if max_polls is not None and done >= max_polls:
                break
            cursor = self.poll(table, number, bounds[number - 1], cursor)
            done += 1
        return done

    def captured(self) -> DataFrame:
        """Captured rows with the number of the poll that captured them."""
        return self.spark.read.parquet(self.changelog_path).select(*RATE_COLUMNS, "poll")

    def changelog(self) -> DataFrame:
        """The rate-topic records the polls published (key, value, topic, ID, LAST_UPDATE)."""
        return self.spark.read.parquet(self.changelog_path).select("key", "value", "topic", "ID", "LAST_UPDATE")


    def current(self) -> DataFrame:
        """Current rate per pair, folded from the published records in (LAST_UPDATE, ID) order."""
        published = with_decoded_rate(self.changelog().withColumnRenamed("LAST_UPDATE", "timestamp"))
        return latest_by_key(published, keys=PAIR, order=["ts", "ID"], values=["RATE"]).select(*PAIR, "RATE")


def rate_ingestion(
    spark: SparkSession,
    tables_dir: str,
    cursor_ts: dt.datetime | None = None,
    cursor_id: int | None = None,
    upper: dt.datetime | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Poll the rate table once, publish what is new, and fold all that was published.

    With a ``state_dir`` used before, the poll resumes from the cursor saved
    there; otherwise it starts after ``(cursor_ts, cursor_id)``.
    """
    capture = RateCapture(spark, state_dir or shared_work_dir(spark, "rate-ingestion"))
    number, cursor = capture.load_state()
    capture.poll(rate_table(spark, tables_dir), number, upper, cursor or _cursor_of(cursor_ts, cursor_id))
    return capture.current()


def daily_bounds(table: DataFrame) -> list[dt.datetime | None]:
    """One poll bound per UTC day boundary of LAST_UPDATE, then an open bound after the last row."""
    row = table.agg(
        F.min(F.unix_micros("LAST_UPDATE")).alias("lo"), F.max(F.unix_micros("LAST_UPDATE")).alias("hi")
    ).first()
    if row["lo"] is None:
        return [None]
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    lo = epoch + dt.timedelta(microseconds=row["lo"])
    hi = epoch + dt.timedelta(microseconds=row["hi"])
    day = dt.datetime.combine(lo.date(), dt.time(), tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    bounds: list[dt.datetime | None] = []
    while day <= hi:
        bounds.append(day)
        day += dt.timedelta(days=1)
    bounds.append(None)
    return bounds


def rate_capture_resume(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, stop_after: int | None = None
) -> DataFrame:
    """Capture the rate table in daily polls that resume from the saved cursor.

    Every row is captured exactly once, by the first poll whose bound exceeds
    its LAST_UPDATE.  ``stop_after`` stops after that many polls; calling
    again with the same ``state_dir`` resumes.  Returns the captured rows with
    their poll number.
    """
    table = rate_table(spark, tables_dir)
    capture = RateCapture(spark, state_dir or shared_work_dir(spark, "rate-capture"))
    capture.run(table, daily_bounds(table), max_polls=stop_after)
    return capture.captured().select(
        "ID", "LAST_UPDATE", *PAIR, "RATE", F.col("poll").cast("int").alias("poll")
    )


# --- keyed text lines -------------------------------------------------------


def producer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, PRODUCER_LINES)).select("path", "line_number", "value")


def topic_of_file(path) -> object:
    """Topic named by a file: ``orders.txt`` -> orders, ``provider-codes.txt`` -> provider-codes."""
    return F.regexp_extract(path, r"([^/]+)\.txt$", 1)


def split_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines split at their first comma; ``has_comma`` marks the valid ones."""
    distinct = lines.select("path", "line_number", "value").distinct()
    pos = F.instr(F.col("value"), ",")
    return distinct.select(
        "path",
        "line_number",
        "value",
        (pos > 0).alias("has_comma"),
        F.when(pos > 0, F.expr("substring(value, 1, instr(value, ',') - 1)")).alias("key_text"),
        F.when(pos > 0, F.expr("substr(value, instr(value, ',') + 1)")).alias("value_text"),
        topic_of_file(F.col("path")).alias("topic"),
    )


def ingest_lines(lines: DataFrame) -> DataFrame:
    """Topic records from key,json lines: exact UTF-8 bytes before and after the first comma."""
    return split_lines(lines).where(F.col("has_comma")).select(
        "path",
        "line_number",
        "topic",
        F.encode("key_text", "UTF-8").alias("key"),
        F.encode("value_text", "UTF-8").alias("value"),
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines without a comma (empty lines included), reported with path and line number."""
    return split_lines(lines).where(~F.col("has_comma")).select(
        "path", "line_number", "value", F.lit("no_comma").alias("reason")
    )


def keyed_line_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load keyed text lines into topic records, split at the first comma."""
    return ingest_lines(producer_lines(spark, tables_dir))


def keyed_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed text lines that cannot be loaded (no comma)."""
    return rejected_lines(producer_lines(spark, tables_dir))


def write_line_records(records: DataFrame, out_path: str, mode: str = "append") -> None:
    """Append ingested records to one folder per topic."""
    records.write.mode(mode).partitionBy("topic").parquet(out_path)


def classify_lines(lines: DataFrame, key_format: str) -> DataFrame:
    """Distinct lines with their typed record, or the ``reason`` why there is none."""
    split = split_lines(lines).withColumn("_payload", F.encode("value_text", "UTF-8"))
    key_bytes = F.encode("key_text", "UTF-8")
    if key_format == "long":
        key = long_from_key(key_bytes)
        key_error = F.when(F.octet_length(key_bytes) != 8, F.lit("key_length"))
    elif key_format == "text":
        key = long_from_decimal_text(F.col("key_text"))
        key_error = F.when(key.isNull(), F.lit("bad_key"))
    else:
        raise ValueError(f"unknown key format {key_format!r}")
    decoded = with_json_fields(split, "_payload", RECORD_FIELDS, prefix="_p_")
    reason = F.when(~F.col("has_comma"), F.lit("no_comma")).otherwise(
        F.coalesce(key_error, F.col("_p_error"))
    )
    return decoded.select(
        "path",
        "line_number",
        "topic",
        "value",
        key.alias("key"),
        *[F.col(f"_p_{c}").alias(c) for c in RECORD_FIELDS],
        F.col("_p_is_null").alias("value_is_null"),
        reason.alias("reason"),
    )


def parse_lines(lines: DataFrame, key_format: str = "long") -> DataFrame:
    """Typed order or quote records from keyed lines; rejected lines are left out."""
    return classify_lines(lines, key_format).where(F.col("reason").isNull()).select(
        "path", "line_number", "topic", "key", *RECORD_FIELDS
    )


def parse_rejects(lines: DataFrame, key_format: str = "long") -> DataFrame:
    """Keyed lines whose key or JSON fails, with the reason."""
    return classify_lines(lines, key_format).where(F.col("reason").isNotNull()).select(
        "path", "line_number", "value", "reason"
    )


def keyed_line_parse(spark: SparkSession, tables_dir: str, key_format: str = "long") -> DataFrame:
    """Parse keyed lines into typed records with a long key (``long`` or ``text`` keys)."""
    return parse_lines(producer_lines(spark, tables_dir), key_format)


def keyed_line_parse_rejects(spark: SparkSession, tables_dir: str, key_format: str = "long") -> DataFrame:
    return parse_rejects(producer_lines(spark, tables_dir), key_format)

