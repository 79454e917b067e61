"""Incremental loads into date-partitioned stores.

Both loads replace exactly the days they cover, also those that the source has no rows for, so a
re-run, or a resumed run after a stop, converges to the same store and never duplicates rows,
while partitions outside the load stay as they were.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.columns import date_literal
from creditlens.sources.schemas import SCHEMAS
from creditlens.sources.store import read_store, replace_day, replace_partitions, store_dir


def snapshot_day_load(snapshots: DataFrame, day: dt.date, location: str) -> DataFrame:
    """Load one day of the order snapshot into a store partitioned by ``snapshot_date``,
    replacing only that day. Repeated source rows are stored as often as they occur.
    Returns the stored rows of that day."""
    spark: SparkSession = snapshots.sparkSession
    rows = snapshots.where(F.col("snapshot_date") == date_literal(day))
    replace_day(rows, location, "snapshot_date", day)
    stored = read_store(spark, location, SCHEMAS["order_snapshots"])
    return stored.where(F.col("snapshot_date") == date_literal(day)).select(
        *SCHEMAS["order_snapshots"].fieldNames())


def decision_log_append(logs: DataFrame, lo: dt.date, hi: dt.date, location: str) -> DataFrame:
    """Load decision records with ``lo <= log_date <= hi`` into a store partitioned by
    ``log_date``, replacing those days; a replayed record (an identical row) is stored once.
    Late arrivals are stored under the day they landed. Returns the stored rows of the range.
    """
    spark: SparkSession = logs.sparkSession
    in_range = F.col("log_date").between(date_literal(lo), date_literal(hi))
    replace_partitions(logs.where(in_range).distinct(), location, "log_date")
    stored = read_store(spark, location, SCHEMAS["decision_logs"])
    # Days of the range that the source no longer has keep their old partitions: empty those.
    gone = stored.where(in_range).select("log_date").distinct().join(
        logs.where(in_range).select("log_date").distinct(), "log_date", "left_anti")
    for day in [r.log_date for r in gone.collect()]:
        replace_day(logs.limit(0), location, "log_date", day)
    stored = read_store(spark, location, SCHEMAS["decision_logs"])
    return stored.where(in_range).select(*SCHEMAS["decision_logs"].fieldNames())


SNAPSHOT_DAY_LOAD_SQL = """
SELECT * FROM order_snapshots WHERE snapshot_date = DATE '2018-12-14'
"""

DECISION_LOG_APPEND_SQL = """
SELECT DISTINCT * FROM decision_logs
WHERE log_date BETWEEN DATE '2018-04-01' AND DATE '2018-12-15'
"""


# Join key of each source table for co-location: almost every report rolls up or joins on
# the user, so user-keyed tables are bucketed by the user id. The decision log is not: one user may
# have a tenth of its rows, and its reports read ranges of days, so it is partitioned by day.
BUCKET_KEYS = {
    "credit_applications": "user_id",
    "credit_limits": "user_id",
    "credit_grants": "user_id",
    "user_profiles": "user_id",
    "user_managers": "user_id",
    "user_regions": "region_user_id",
    "loan_orders": "user_id",
    "repayments": "user_id",
    "order_snapshots": "user_id",
    "decision_logs": None,
    "managers": None,
}


def bucket_sources(tables, database: str, buckets: int) -> list[str]:
    """Store every source table as a catalog table of ``database``, bucketed and sorted by its
    user key into ``buckets`` buckets (the managers list as it is, the decision log by day).

    Reports reading ``catalog:DATABASE`` then roll up and join on the user without shuffling
    either side: the bucketing of equal-sized tables satisfies the user clustering that
    aggregations and sort-merge joins need. Each table is written to a fresh version folder and
    registered over it, replacing the earlier registration; earlier folders are kept. Returns
    the table names written.
    """
    spark: SparkSession = tables.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    version = uuid.uuid4().hex
    written = []
    for name, key in BUCKET_KEYS.items():
        location = f"{store_dir(spark, 'bucketed')}/{database}/{name}/version={version}"
        writer = tables[name].write.mode("overwrite").format("parquet").option("path", location)
        if key:
            writer = writer.bucketBy(buckets, key).sortBy(key)
        elif name == "decision_logs":
            writer = writer.partitionBy("log_date")
        writer.saveAsTable(f"{database}.{name}")
        written.append(f"{database}.{name}")
    return written
