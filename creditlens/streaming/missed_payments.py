"""Alerts for instalments whose due date has passed without a payment.

Due dates and payments are two streams of dated events. They are joined on the instalment, and a due
date waits in Spark's state for a payment that is in time. Once the streams' time has passed the end
of the due date none can follow, and the join gives the due date up as unmatched: that is the alert.
No further event of that order is needed, and what was given up is gone from the state, so an alert
comes once, also after a restart from the checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditlens.functions.columns import date_literal, units

NO_ORDER = -1
EVENTS = "event string, event_at timestamp, order_id bigint, installment_no int, user_id bigint, due_date date, principal_cents bigint"
ALERTS = "order_id bigint, installment_no int, user_id bigint, due_date date, principal double"


def payment_events(repayments: DataFrame, as_of: dt.date) -> DataFrame:
    """The instalments as dated events up to ``as_of``: each falls ``due``, and is ``paid`` if it was.

    A last instalment, of no order, falls due and is paid just after the start of ``as_of``. It tells
    both streams that this day has come, and causes no alert.
    """
    known = {c: F.coalesce(c, F.lit(0)) for c in ("outstanding_cents", "days_overdue", "repaid_days_overdue")}
    fields = ["order_id", "installment_no", "user_id", "due_date", "principal_cents"]
    rows = repayments.distinct()
    due = rows.select(F.lit("due").alias("event"), F.col("due_date").alias("day"), *fields)
    paid = rows.where((known["outstanding_cents"] <= 0) & (known["days_overdue"] <= 0)).select(
        F.lit("paid").alias("event"), F.date_add("due_date", known["repaid_days_overdue"]).alias("day"), *fields)
    events = due.unionByName(paid).where(F.col("day") < date_literal(as_of)).select(
        "event", F.col("day").cast("timestamp").alias("event_at"), *fields)
    clock = repayments.sparkSession.createDataFrame([(e, NO_ORDER, 0) for e in ("due", "paid")], "event string, order_id bigint, installment_no int")
    return events.unionByName(clock.withColumn("event_at", date_literal(as_of).cast("timestamp") + F.expr("interval 1 second")),
                              allowMissingColumns=True)


def start_missed_payments(events: DataFrame, sink: str, checkpoint: str, delay: str = "0 seconds",
                          available_now: bool = True) -> StreamingQuery:
    """Follows a stream of payment events and stores each alert once in ``sink``.

    ``delay`` is how far an event may lag behind the latest one; alerts wait as much longer.
    """
    keys = ("order_id", "installment_no")
    timed = events.withWatermark("event_at", delay)
    due = timed.where("event = 'due'")
    paid = timed.where("event = 'paid'").select(*[F.col(k).alias(f"paid_{k}") for k in keys], F.col("event_at").alias("paid_at"))
    in_time = (F.col("order_id") == F.col("paid_order_id")) & (F.col("installment_no") == F.col("paid_installment_no")) & (
        F.col("paid_at") < F.col("event_at") + F.expr("interval 1 day"))
    missed = due.join(paid, in_time, "left_outer").where("paid_at is null")
    alerts = missed.select(*keys, "user_id", "due_date", units("principal_cents").alias("principal"))
    writer = alerts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_missed_payments(spark: SparkSession, sink: str) -> DataFrame:
    """The alerts stored so far."""
    return spark.read.schema(ALERTS).parquet(sink).select("order_id", "installment_no", "user_id", "due_date", "principal")


MISSED_PAYMENTS_SQL = """
SELECT DISTINCT order_id, installment_no, user_id, due_date, CAST(principal_cents AS DOUBLE) / 100 AS principal
FROM repayments
WHERE due_date < DATE '2018-12-15'
  AND (coalesce(outstanding_cents, 0) > 0 OR coalesce(days_overdue, 0) > 0 OR coalesce(repaid_days_overdue, 0) > 0)
"""
