"""History kept or rebuilt from daily data: order periods, month-end delinquency, and the check of
a day's order snapshot against the instalments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.functions.columns import date_literal, lateness_bucket, units
from creditlens.sources.store import replace_table

ORDER_HISTORY_TABLE = "order_history"
STATE = ("user_id", "account_date", "order_type", "principal_cents", "outstanding_cents", "next_due_date", "bucket")
HISTORY = ("order_id", "valid_from", "valid_to", "is_current", *STATE)
THRESHOLDS = (1, 7, 30)
LOST = 7  # the stage of debt that is more than 180 days late


def _states(snapshots: DataFrame) -> DataFrame:
    """Each order's state on each snapshot day, once; the day count is reduced to its bucket."""
    return snapshots.withColumn("bucket", lateness_bucket()).select("order_id", "snapshot_date", *STATE).distinct()


def order_history(snapshots: DataFrame) -> DataFrame:
    """One row per order and period of successive snapshot days on which its state stays the same.

    A snapshot day without the order ends its period; a calendar day without any snapshot does not.
    """
    days = snapshots.agg(F.array_sort(F.collect_set("snapshot_date")).alias("days"))  # one date per day
    numbered = days.select(F.posexplode("days").alias("day_no", "snapshot_date"), F.array_max("days").alias("last"))
    # Within one state, successive days keep the same distance from their running number.
    same = Window.partitionBy("order_id", *STATE).orderBy("day_no")
    return (_states(snapshots).join(numbered, "snapshot_date")
            .withColumn("run", F.col("day_no") - F.row_number().over(same))
            .groupBy("order_id", *STATE, "run")
            .agg(F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("valid_to"),
                 F.max("last").alias("last"))
            .withColumn("is_current", F.col("valid_to") == F.col("last")).select(*HISTORY))


def extend_order_history(history: DataFrame, snapshots: DataFrame, day: dt.date) -> DataFrame:
    """The history with one later snapshot day added, equal to a rebuild from all days.

    A day that the history covers already, or that has no rows, changes nothing. Only the current
    periods are compared with the new day.
    """
    fresh = _states(snapshots.where(F.col("snapshot_date") == date_literal(day)))
    last = history.agg(F.max("valid_to")).first()[0]
    if (last is not None and day <= last) or fresh.isEmpty():
        return history
    fresh = fresh.select("order_id", *STATE, F.col("snapshot_date").alias("valid_from"),
                         F.col("snapshot_date").alias("valid_to"))
    current = history.where("is_current").drop("is_current").unionByName(fresh).groupBy("order_id", *STATE).agg(
        F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")).withColumn(
        "is_current", F.col("valid_to") == date_literal(day))
    return history.where("not is_current").unionByName(current).select(*HISTORY)


def add_snapshot_day(spark: SparkSession, snapshots: DataFrame, day: dt.date,
                     name: str = ORDER_HISTORY_TABLE) -> DataFrame:
    """Adds a snapshot day to the stored history; returns the stored table."""
    return replace_table(extend_order_history(spark.table(name), snapshots, day), name)


def owed_orders(repayments: DataFrame, orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Debt (``cents``) and lateness (``late``) of each order at each month's end before ``as_of``, and
    on that day, with the order's product.

    Rebuilt from instalments: each is owed in full from its booking until it was repaid. When a
    repaid one has no later date than ``as_of``, it counts as repaid the day before at the latest.
    """
    today, booked = date_literal(as_of), F.to_date("created_at")
    unpaid = F.coalesce(F.col("outstanding_cents") > 0, F.lit(False)) | F.coalesce(F.col("days_overdue") > 0, F.lit(False))
    repaid = F.least(F.date_add("due_date", F.coalesce("repaid_days_overdue", F.lit(0))), F.date_sub(today, 1))
    owed = repayments.distinct().select(
        "order_id", "principal_cents", "due_date", booked.alias("start"), F.when(unpaid, today).otherwise(repaid).alias("end"),
    ).where("start <= end")
    month_ends = F.transform(F.sequence(F.trunc("start", "month"), F.trunc("end", "month"), F.expr("interval 1 month")),
                             lambda d: F.last_day(d))
    report_days = F.concat(F.filter(month_ends, lambda d: (d <= F.col("end")) & (d < today)),
                           F.when(F.col("end") == today, F.array(today)).otherwise(F.array().cast("array<date>")))
    products = orders.select("order_id", "product_id").distinct()
    return (owed.join(products, "order_id", "left")
            .select("order_id", "product_id", "principal_cents", "due_date", F.explode(report_days).alias("report_day"))
            .groupBy("order_id", "product_id", "report_day")
            .agg(F.max(F.datediff("report_day", "due_date")).alias("late"), F.sum("principal_cents").alias("cents")))


def delinquency_history(repayments: DataFrame, orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Debt and delinquency per product at each month's end before ``as_of``, and on that day."""
    return owed_orders(repayments, orders, as_of).groupBy("report_day", "product_id").agg(
        F.count("*").alias("active_orders"),
        *[F.count(F.when(F.col("late") >= n, 1)).alias(f"overdue_orders_{n}") for n in THRESHOLDS],
        units(F.sum("cents")).alias("outstanding"),
        *[units(F.sum(F.when(F.col("late") >= n, F.col("cents")))).alias(f"overdue_amount_{n}") for n in THRESHOLDS])


def loss_allowance(repayments: DataFrame, orders: DataFrame, as_of: dt.date) -> DataFrame:
    """How much of each product's debt on ``as_of`` is expected to become more than 180 days late.

    Debt is sorted into stages: 0 is not late, 1 to 6 are up to 30, 60 and so on to 180 days late, 7 is
    later still. The flow rate of a stage is the share of its debt that was found one stage further a
    month later, over all month-ends so far; a stage that never held debt loses all of it. The rates
    from a stage onwards, multiplied, give its loss rate.
    """
    month_end = as_of.replace(day=1) - dt.timedelta(days=1)
    stage = F.when(F.col("late") < 1, 0).when(F.col("late") <= 180, F.ceil(F.col("late") / 30)).otherwise(LOST)
    day = F.col("report_day")

    def debt(days: Column) -> list[Column]:
        return [F.coalesce(F.sum(F.when(days & (F.col("stage") == s), F.col("cents"))), F.lit(0)) for s in range(LOST + 1)]

    sums = owed_orders(repayments, orders, as_of).withColumn("stage", stage).groupBy("product_id").agg(
        F.array(*debt(day == date_literal(as_of))).alias("now"), F.array(*debt(day <= date_literal(month_end))).alias("reached"),
        F.array(*debt(day < date_literal(month_end))).alias("left"))
    rates = [F.lit(1.0)]
    for s in reversed(range(LOST)):
        # least() passes over the NULL of a division by zero, which leaves 1.
        rates.insert(0, rates[0] * F.least(F.lit(1.0), F.try_divide(F.col("reached")[s + 1], F.col("left")[s])))
    return (sums.select("product_id", "now", F.posexplode(F.array(*rates)).alias("stage", "loss_rate"))
            .withColumn("outstanding", units(F.get("now", F.col("stage")))).where("outstanding > 0")
            .select("product_id", "stage", "outstanding", "loss_rate", (F.col("outstanding") * F.col("loss_rate")).alias("allowance")))


def balance_reconciliation(snapshots: DataFrame, repayments: DataFrame, day: dt.date) -> DataFrame:
    """Orders whose balance or lateness on the day's snapshot differs from their instalments, or
    that one side lacks; one row per order and failed check.

    An instalment with an unknown value makes the order's value unknown, which is no difference.
    Settled orders may lack a snapshot row.
    """
    def known(total, column: str):
        return F.when(F.count(column) == F.count("*"), total(column))

    shown = snapshots.where(F.col("snapshot_date") == date_literal(day)).select(
        "order_id", F.col("outstanding_cents").alias("s_cents"), F.col("days_overdue").alias("s_late"),
        F.lit(True).alias("shown")).distinct()
    due = repayments.distinct().groupBy("order_id").agg(
        known(F.sum, "outstanding_cents").alias("i_cents"), known(F.max, "days_overdue").alias("i_late"),
        F.coalesce(F.max(F.col("outstanding_cents") > 0), F.lit(False)).alias("owing"))
    failed = F.array_compact(F.array(
        F.when(F.col("owing") & F.col("shown").isNull(), "missing_snapshot"),
        F.when(F.col("owing").isNull(), "missing_instalments"),
        F.when(F.col("s_cents") != F.col("i_cents"), "balance"),
        F.when(F.col("s_late") != F.col("i_late"), "lateness")))
    return shown.join(due, "order_id", "full").select(
        "order_id", F.explode(failed).alias("issue"), units("s_cents").alias("snapshot_outstanding"),
        units("i_cents").alias("instalment_outstanding"), F.col("s_late").alias("snapshot_days_overdue"),
        F.col("i_late").alias("instalment_days_overdue"))


LOSS_ALLOWANCE_SQL = """
WITH owed AS (
  SELECT order_id, principal_cents, due_date, CAST(created_at AS DATE) AS first_day,
         CASE WHEN outstanding_cents > 0 OR days_overdue > 0 THEN DATE '2018-12-15'
              ELSE least(due_date + coalesce(repaid_days_overdue, 0), DATE '2018-12-14') END AS last_day
  FROM (SELECT DISTINCT * FROM repayments)),
days AS (
  SELECT last_day(CAST(m AS DATE)) AS day FROM range(DATE '2015-01-01', DATE '2018-12-01', INTERVAL 1 MONTH) r(m)
  UNION ALL SELECT DATE '2018-12-15'),
per_order AS (
  SELECT day, order_id, max(day - due_date) AS late, sum(principal_cents) AS cents
  FROM owed JOIN days ON day BETWEEN first_day AND owed.last_day GROUP BY ALL),
debt AS (
  SELECT product_id, day, CASE WHEN late < 1 THEN 0 WHEN late <= 30 THEN 1 WHEN late <= 60 THEN 2 WHEN late <= 90 THEN 3
                               WHEN late <= 120 THEN 4 WHEN late <= 150 THEN 5 WHEN late <= 180 THEN 6 ELSE 7 END AS stage,
         CAST(sum(cents) AS DOUBLE) AS cents
  FROM per_order LEFT JOIN loan_orders USING (order_id) GROUP BY ALL),
flows AS (
  SELECT p.product_id, s.stage,
         (SELECT sum(cents) FROM debt d WHERE d.product_id IS NOT DISTINCT FROM p.product_id
            AND d.stage = s.stage + 1 AND day < DATE '2018-12-15') AS reached,
         (SELECT sum(cents) FROM debt d WHERE d.product_id IS NOT DISTINCT FROM p.product_id
            AND d.stage = s.stage AND day < DATE '2018-11-30') AS held
  FROM (SELECT DISTINCT product_id FROM debt) p, (SELECT unnest(range(7)) AS stage) s)
SELECT product_id, CAST(stage AS INT) AS stage, cents / 100 AS outstanding, loss_rate, cents / 100 * loss_rate AS allowance
FROM (SELECT *, coalesce((SELECT product(CASE WHEN coalesce(held, 0) = 0 THEN 1.0 ELSE least(1.0, coalesce(reached, 0) / held) END)
                          FROM flows f WHERE f.product_id IS NOT DISTINCT FROM d.product_id AND f.stage >= d.stage), 1.0) AS loss_rate
      FROM debt d WHERE day = DATE '2018-12-15' AND cents > 0)
"""
