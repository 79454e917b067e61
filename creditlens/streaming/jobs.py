"""Structured Streaming versions of the incremental jobs.

Each job reads a source table as a stream of appended files and persists every micro-batch with
``foreachBatch`` in a way that makes a replayed batch harmless:

- the daily applications, the delinquency alerts and the decision velocity store what a batch adds
  (distinct keys, or one roll-up per order and day) in a folder named after the batch id, which a
  replay overwrites; reading reduces all batches together, so the result does not depend on how
  rows were spread over batches, and nothing is kept in streaming state;
- the monthly distribution keeps one value per user and month in Spark's state store and stores
  the updated ones per batch; reading takes the largest per key;
- the deduplicated log appends only records that its sink does not hold yet.

So a restart from the checkpoint neither loses nor repeats rows, and a row counts however late it
arrives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from creditlens import policy
from creditlens.functions.columns import (
    date_literal,
    month_label,
    payload_token,
    token_number,
    units,
)
from creditlens.plans.multilender import count_distribution
from creditlens.sources.tables import CATALOG_PREFIX


def stream_table(spark: SparkSession, directory: str, schema: T.StructType,
                 file_pattern: str | None = None, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """A stream of the Parquet files landing in ``directory`` (optionally only those whose
    name matches ``file_pattern``), read with the declared schema."""
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory)


def table_stream(spark: SparkSession, source_dir: str, table: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of one source table stored as ``{source_dir}/{table}.parquet``, or of the
    catalog table of that name when ``source_dir`` is ``catalog:DATABASE``.

    When that path is a folder of part files (the usual layout) the stream watches the folder;
    when it is a single file, the stream watches ``source_dir`` for files of that name. The
    check lists the path's files only and reads no data.
    """
    if source_dir.startswith(CATALOG_PREFIX):
        database = source_dir[len(CATALOG_PREFIX):]
        reader = spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.table(f"{database}.{table}" if database else table)
        return stream.select(*schema.fieldNames())
    path = f"{source_dir.rstrip('/')}/{table}.parquet"
    files = spark.read.schema(schema).parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{table}.parquet")
    if single_file:
        return stream_table(spark, source_dir, schema, f"{table}.parquet", max_files_per_trigger)
    return stream_table(spark, path, schema, None, max_files_per_trigger)


def _start(df: DataFrame, checkpoint: str, batch_fn, output_mode: str = "append",
           available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint).foreachBatch(batch_fn)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _write_batch(batch: DataFrame, sink: str, batch_id: int) -> None:
    batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")


def _stored(spark: SparkSession, sink: str, schema: T.StructType | str) -> DataFrame:
    """The rows stored in ``sink``: none when no batch has been written yet."""
    try:
        return spark.read.schema(schema).parquet(sink)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# Deduplicated decision log --------------------------------------------------------------


def start_decision_log_dedupe(stream: DataFrame, sink: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Store each decision record once in ``sink``, partitioned by log date.

    Replays are identical rows, so a record is identified by (log_date, record_id); a batch
    appends only records absent from the partitions of its own log dates.
    """
    fields, schema = stream.columns, stream.schema

    def write(batch: DataFrame, batch_id: int) -> None:
        days = [r[0] for r in batch.select("log_date").distinct().collect()]
        if not days:
            return
        held = _stored(batch.sparkSession, sink, schema).where(F.col("log_date").isin(days))
        keys = ["log_date", "record_id"]
        rows = batch.dropDuplicates(keys).join(held.select(*keys), keys, "left_anti")
        (rows.select(*fields).hint("rebalance", "log_date")
         .write.mode("append").partitionBy("log_date").parquet(sink))

    return _start(stream, checkpoint, write, available_now=available_now)


def read_decision_log_dedupe(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """The deduplicated records stored by the dedupe stream."""
    return _stored(spark, sink, schema).select(*schema.fieldNames())


# Monthly multi-lender distribution ------------------------------------------------------


def start_multi_lender_monthly(stream: DataFrame, sink: str, checkpoint: str,
                               now: dt.datetime, start: dt.date = dt.date(2018, 4, 1),
                               scene: int = policy.MULTI_LENDER_SCENE,
                               feature: str = policy.FEATURE_12MON,
                               available_now: bool = True) -> StreamingQuery:
    """Keep the per-user, per-month largest token (text order) as streaming state; every
    batch's updated keys are stored under the batch id."""
    per_user = stream.where(
        (F.col("scene") == scene)
        & F.col("log_date").between(date_literal(start), date_literal(now.date()))
    ).groupBy("user_id", month_label(F.col("log_date")).alias("month")).agg(
        F.max(payload_token("payload", feature)).alias("value"))
    return _start(per_user, checkpoint, lambda b, i: _write_batch(b, sink, i), "update",
                  available_now)


def read_multi_lender_monthly(spark: SparkSession, sink: str) -> DataFrame:
    """The monthly distribution from the stored per-user maxima."""
    stored = _stored(spark, sink, "user_id bigint, month string, value string")
    per_user = stored.groupBy("user_id", "month").agg(F.max("value").alias("value")).select(
        "user_id", "month", token_number(F.col("value")).alias("v"))
    return count_distribution(per_user)


# Daily applications ---------------------------------------------------------------------


def start_daily_applications(stream: DataFrame, sink: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Store the distinct applications of each batch with their day, applicant and outcome."""
    keys = stream.select(
        F.to_date("created_at").alias("day"), "application_id", "user_id",
        F.coalesce(F.col("state") == policy.APPROVED_STATE, F.lit(False)).alias("approved"))
    return _start(keys, checkpoint, lambda b, i: _write_batch(b.distinct(), sink, i),
                  available_now=available_now)


def read_daily_applications(spark: SparkSession, sink: str) -> DataFrame:
    """Distinct applications, approvals and applicants per day over all stored batches."""
    stored = _stored(spark, sink,
                     "day date, application_id bigint, user_id bigint, approved boolean")
    return stored.groupBy("day").agg(
        F.count_distinct("application_id").alias("applications"),
        F.count_distinct(F.when(F.col("approved"), F.col("application_id"))).alias("approvals"),
        F.count_distinct("user_id").alias("applicants"))


# New 30+ delinquent orders --------------------------------------------------------------


def start_new_delinquent_orders(stream: DataFrame, sink: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Store one roll-up per order and snapshot day of each batch.

    Days on which an order is not late are stored too: a later batch may bring the row of the same
    day that makes it late, and an alert covers all rows of its day.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(_order_days(batch), sink, batch_id)

    return _start(stream, checkpoint, write, available_now=available_now)


def _order_days(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_id", "snapshot_date").agg(
        F.min("user_id").alias("user_id"), F.max("days_overdue").alias("days_overdue"),
        F.max("outstanding_cents").alias("outstanding_cents"))


def read_new_delinquent_orders(spark: SparkSession, sink: str, threshold: int = 30) -> DataFrame:
    """One alert per order: the first snapshot day that shows it ``threshold`` or more days late,
    with that day's largest lateness and outstanding and its smallest user id."""
    stored = _stored(spark, sink, "order_id bigint, snapshot_date date, user_id bigint, "
                                  "days_overdue int, outstanding_cents bigint")
    first = _order_days(stored).where(F.col("days_overdue") >= threshold).groupBy("order_id").agg(
        F.min(F.struct("snapshot_date", "user_id", "days_overdue", "outstanding_cents")).alias("f"))
    return first.select(
        "order_id", F.col("f.snapshot_date").alias("first_date"), F.col("f.user_id").alias("user_id"),
        F.col("f.days_overdue").alias("days_overdue"),
        units(F.col("f.outstanding_cents")).alias("outstanding"))


# Decision velocity alerts ---------------------------------------------------------------


def start_decision_velocity(stream: DataFrame, sink: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Store the distinct records of each batch with their user and log day."""
    keys = stream.where(F.col("user_id").isNotNull()).select("user_id", "log_date", "record_id")
    return _start(keys, checkpoint, lambda b, i: _write_batch(b.distinct(), sink, i),
                  available_now=available_now)


def read_decision_velocity_alerts(spark: SparkSession, sink: str,
                                  threshold: int = 50) -> DataFrame:
    """Users whose distinct records on one log day reach ``threshold``."""
    stored = _stored(spark, sink, "user_id bigint, log_date date, record_id bigint")
    return stored.groupBy("user_id", "log_date").agg(
        F.count_distinct("record_id").alias("records")).where(F.col("records") >= threshold)


DECISION_LOG_DEDUPE_SQL = "SELECT DISTINCT * FROM decision_logs"

DAILY_APPLICATIONS_SQL = """
SELECT CAST(created_at AS DATE) AS day, count(DISTINCT application_id) AS applications,
       count(DISTINCT CASE WHEN state = 350 THEN application_id END) AS approvals,
       count(DISTINCT user_id) AS applicants
FROM credit_applications GROUP BY 1
"""

NEW_DELINQUENT_ORDERS_SQL = """
WITH f AS (SELECT order_id, min(snapshot_date) AS first_date FROM order_snapshots
           WHERE days_overdue >= 30 GROUP BY 1)
SELECT f.order_id, f.first_date, min(s.user_id) AS user_id, max(s.days_overdue) AS days_overdue,
       CAST(max(s.outstanding_cents) AS DOUBLE) / 100 AS outstanding
FROM f JOIN order_snapshots s ON s.order_id = f.order_id AND s.snapshot_date = f.first_date
GROUP BY 1, 2
"""

DECISION_VELOCITY_ALERTS_SQL = """
SELECT user_id, log_date, count(DISTINCT record_id) AS records FROM decision_logs
WHERE user_id IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT record_id) >= 50
"""
