"""What the risk engine's decision log shows over time: bursts of requests, changes of volume, and
distinct users of any range of days."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.columns import month_label
from creditlens.sources.store import replace_table

SUMMARY_TABLE = "daily_user_summaries"
SKETCH_BITS = 14  # about 1 % standard error, at most 16 KB a day and scene


def decision_sessions(logs: DataFrame) -> DataFrame:
    """Bursts of decisions per user, split where thirty minutes pass without a request.

    Two requests in the same half hour of the clock always belong together. So requests are added up
    per user and half hour before the gaps are looked at, and a user with very many requests has no
    more rows then than the log has half hours.
    """
    records = logs.where("user_id is not null and logged_at is not null").select(
        "record_id", "user_id", "logged_at", "scene").dropDuplicates(["record_id"])
    slots = records.groupBy("user_id", F.window("logged_at", "30 minutes").alias("slot")).agg(
        F.min("logged_at").alias("started_at"), F.max("logged_at").alias("ended_at"), F.count("*").alias("decisions"),
        F.collect_set("scene").alias("scenes"))
    in_order = Window.partitionBy("user_id").orderBy("started_at")
    gap = F.col("started_at") >= F.lag("ended_at").over(in_order) + F.expr("interval 30 minutes")
    return (slots.withColumn("new", F.coalesce(gap, F.lit(True)).cast("int"))
            .withColumn("session", F.sum("new").over(in_order)).groupBy("user_id", "session").agg(
                F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                F.sum("decisions").alias("decisions"),
                F.size(F.array_distinct(F.flatten(F.collect_list("scenes")))).cast("bigint").alias("scenes")).drop("session"))


def level_shifts(volumes: list[int], baseline: int = 28, slack: float = 0.5, limit: float = 5.0) -> Iterator[tuple[int, bool, float, float]]:
    """(day number, upwards, mean before, mean after) of each lasting change of a daily volume.

    Two sums collect how far the volume lies above and below the baseline's mean, in standard
    deviations beyond the slack (CUSUM). When one passes the limit, the days from there on are the
    next baseline.
    """
    start = 0
    while start + baseline <= len(volumes):
        known = pd.Series(volumes[start : start + baseline], dtype=float)
        mean, spread, up, down = known.mean(), max(known.std(ddof=0), 1.0), 0.0, 0.0
        for day in range(start + baseline, len(volumes)):
            z = (volumes[day] - mean) / spread
            up, down = max(0.0, up + z - slack), max(0.0, down - z - slack)
            if max(up, down) > limit + 1e-6:
                after = volumes[day : day + baseline]
                yield day, up > down, mean, sum(after) / len(after)
                break
        else:
            return
        start = day


def decision_volume_shifts(logs: DataFrame) -> DataFrame:
    """Days on which a scene's daily number of records moves to a new level, up or down.

    Records are counted in Spark; each scene's counts, one number a day, are then followed in order.
    """
    daily = logs.select("scene", "log_date", "record_id").distinct().groupBy("scene", "log_date").agg(F.count("*").alias("n"))

    def follow(days: pd.DataFrame) -> pd.DataFrame:
        volumes = days.set_index(pd.to_datetime(days.log_date)).n.sort_index().asfreq("D", fill_value=0)
        found = [(days.scene.iloc[0], volumes.index[day].date(), "up" if up else "down", before, after)
                 for day, up, before, after in level_shifts(volumes.tolist())]
        return pd.DataFrame(found, columns=["scene", "day", "direction", "level_before", "level_after"])

    return daily.groupBy("scene").applyInPandas(
        follow, "scene int, day date, direction string, level_before double, level_after double")


def user_summaries(logs: DataFrame) -> DataFrame:
    """One small summary of the users of each scene and log day, which can be merged with others."""
    return logs.where("user_id is not null").groupBy("scene", "log_date").agg(
        F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users"))


def store_user_summaries(logs: DataFrame, name: str = SUMMARY_TABLE) -> DataFrame:
    """Stores the summaries of all days in the log; returns the stored table."""
    return replace_table(user_summaries(logs), name)


def add_summary_days(logs: DataFrame, name: str = SUMMARY_TABLE) -> DataFrame:
    """Adds the days of ``logs`` to the stored summaries, or replaces them there. Rows of other days
    stay as they are, and their log is not read."""
    held, fresh = logs.sparkSession.table(name), user_summaries(logs)
    days = fresh.select("log_date").distinct()
    return replace_table(held.join(days, "log_date", "left_anti").select(*fresh.columns).unionByName(fresh), name)


def distinct_users(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated distinct users per scene and range (columns ``first_day`` and ``last_day``, both
    included, and any others), from the stored summaries alone."""
    inside = (F.col("log_date") >= F.col("first_day")) & (F.col("log_date") <= F.col("last_day"))
    return summaries.join(F.broadcast(ranges), inside).groupBy("scene", *ranges.columns).agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"))


def distinct_users_any_range(summaries: DataFrame) -> DataFrame:
    """Estimated distinct users per scene of every range of whole calendar months in the summaries."""
    first, last = summaries.agg(F.min("log_date"), F.max("log_date")).first()
    months = pd.period_range(first, last, freq="M") if first else []
    ranges = summaries.sparkSession.createDataFrame(
        [(a.start_time.date(), b.end_time.date()) for i, a in enumerate(months) for b in months[i:]], "first_day date, last_day date")
    return distinct_users(summaries, ranges).select(
        "scene", month_label(F.col("first_day"), padded=True).alias("first_month"),
        month_label(F.col("last_day"), padded=True).alias("last_month"), "users")


DECISION_SESSIONS_SQL = """
WITH records AS (SELECT DISTINCT record_id, user_id, logged_at, scene FROM decision_logs
                 WHERE user_id IS NOT NULL AND logged_at IS NOT NULL),
marked AS (SELECT *, CASE WHEN logged_at < lag(logged_at) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh
           FROM records WINDOW w AS (PARTITION BY user_id ORDER BY logged_at, record_id)),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY logged_at, record_id
                                        ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT user_id, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS decisions,
       count(DISTINCT scene) AS scenes
FROM numbered GROUP BY user_id, session
"""
