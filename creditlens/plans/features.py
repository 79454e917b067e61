"""Which of the values that the risk engine logs tell bad loans from good ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens import policy
from creditlens.functions.columns import date_literal, real_user
from creditlens.operators.scans import running_max, running_sums, sorted_ranges
from creditlens.sources.store import stored_once

SEASONED_DAYS = 60
VALUES_PER_TASK = 500_000


def logged_values(logs: DataFrame) -> DataFrame:
    """Every numeric feature value in the log: ``(user_id, feature, at, value)``.

    True counts as 1 and false as 0. Text and null are no values, and a payload that is not a JSON list
    of named values has none.
    """
    items = F.try_variant_get(F.try_parse_json("payload"), "$", "array<struct<name:string,value:variant>>")
    number = F.when(F.schema_of_variant("item.value") != "STRING", F.try_variant_get("item.value", "$", "double"))
    return (logs.select("user_id", F.col("logged_at").alias("at"), F.explode(items).alias("item"))
            .select("user_id", F.col("item.name").alias("feature"), "at", number.alias("value"))
            .where("feature is not null and value is not null"))


def values_before_loans(loans: DataFrame, logs: DataFrame) -> DataFrame:
    """Each loan (``user_id, created_at, late``) with the latest value of every feature logged before it,
    the largest of those logged at that time.

    Loans and logged values of a user and feature are put in one order of time, in which the latest value
    is carried forward. The order is cut into ranges, so a user with very many records is no single task.
    More values are dealt to more tasks, so that the memory of a task does not grow with the log.
    """
    # Hashing the loans spares each task from sorting its payloads.
    last = loans.groupBy("user_id").agg(F.max("created_at").alias("last_loan_at")).hint("shuffle_hash")
    values = stored_once(logged_values(logs.join(last, "user_id").where("logged_at < last_loan_at")), "values")
    wanted = values.select("user_id", "feature").distinct().join(loans.hint("shuffle_hash"), "user_id").select(
        "user_id", "feature", F.col("created_at").alias("at"), "late")
    # NULL sorts first, so a value logged at the very time of a loan comes after it.
    events = wanted.withColumn("known", F.lit(None).cast("struct<at:timestamp_ntz,value:double>")).unionByName(
        values.select("user_id", "feature", "at", F.lit(None).cast("boolean").alias("late"), F.struct("at", "value").alias("known")))
    tasks = values.count() // VALUES_PER_TASK
    more = tasks > int(logs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = sorted_ranges(events, "user_id", "feature", "at", "known", number=tasks if more else None)
    if more:
        ranges = ranges.repartition(tasks, "user_id", "feature", "part")
    return running_max(ranges, ["user_id", "feature"], ["at", "known"], latest=F.col("known")).where(
        "late is not null and latest is not null").select("feature", "late", "latest.value")


def feature_power(logs: DataFrame, orders: DataFrame, repayments: DataFrame, as_of: dt.date) -> DataFrame:
    """Per feature, the chance that a loan which turned thirty days late had a higher value than one
    that did not (the area under the ROC curve; equal values count half).

    Loans are booked ones of real users with instalments, at least sixty days old. They are counted per
    feature and value before they are compared.
    """
    turned = F.coalesce((F.col("days_overdue") >= 30) | (F.col("repaid_days_overdue") >= 30), F.lit(False))
    outcomes = repayments.groupBy("order_id").agg(F.max(turned).alias("late"))
    loans = orders.where((F.col("state") >= policy.APPROVED_STATE) & (F.col("total_amount") > 0) & real_user()
                         & (F.to_date("created_at") <= F.date_sub(date_literal(as_of), SEASONED_DAYS))).join(
        outcomes, "order_id").select("user_id", "created_at", "late")
    counts = values_before_loans(stored_once(loans, "loans"), logs).groupBy("feature", "value").agg(
        F.count_if("late").alias("bad"), F.count_if(~F.col("late")).alias("good"))
    placed = running_sums(sorted_ranges(counts, "feature", "value"), ["feature"], ["value"], good_so_far=F.col("good"))
    below = F.col("good_so_far") - F.col("good") / 2
    return placed.groupBy("feature").agg(
        F.sum(F.col("bad") + F.col("good")).alias("loans"), F.sum("bad").alias("late_loans"),
        F.try_divide(F.sum(F.col("bad") * below), F.sum("bad").cast("double") * F.sum("good")).alias("auc"))


FEATURE_POWER_SQL = """
WITH loans AS (
  SELECT order_id, user_id, created_at, late
  FROM loan_orders JOIN (SELECT order_id, bool_or(coalesce(days_overdue >= 30, false) OR coalesce(repaid_days_overdue >= 30, false)) AS late
                         FROM repayments GROUP BY order_id) USING (order_id)
  WHERE state >= 350 AND total_amount > 0 AND user_id NOT BETWEEN 3000000 AND 5000000
    AND CAST(created_at AS DATE) <= DATE '2018-12-15' - 60),
items AS (
  SELECT user_id, logged_at, unnest(json_extract(payload, '$[*]')) AS item
  FROM decision_logs WHERE user_id IN (SELECT user_id FROM loans) AND json_valid(payload)),
named AS (
  SELECT user_id, logged_at, item->>'$.name' AS feature,
         CASE json_type(item, '$.value') WHEN 'BOOLEAN' THEN CASE item->>'$.value' WHEN 'true' THEN 1.0 ELSE 0.0 END
              WHEN 'VARCHAR' THEN NULL ELSE TRY_CAST(item->>'$.value' AS DOUBLE) END AS value
  FROM items),
found AS (
  SELECT order_id, late, feature, max({'at': logged_at, 'value': value}).value AS value
  FROM loans JOIN named USING (user_id) WHERE logged_at < created_at AND value IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS place
           FROM found WINDOW w AS (PARTITION BY feature ORDER BY value))
SELECT feature, count(*) AS loans, count(*) FILTER (late) AS late_loans,
       CASE WHEN bool_or(late) AND NOT bool_and(late) THEN
         (sum(place) FILTER (late) - count(*) FILTER (late) * (count(*) FILTER (late) + 1) / 2)
         / (count(*) FILTER (late) * count(*) FILTER (NOT late)) END AS auc
FROM ranked GROUP BY feature
"""
