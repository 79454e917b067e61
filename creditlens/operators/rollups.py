"""Roll-ups of instalments and daily order snapshots to the user or order grain.

Money stays in ``BIGINT`` cents through every sum; callers convert to units once, at the
end, so results do not depend on row order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens import policy
from creditlens.functions.columns import date_literal, units
from creditlens.operators.cohorts import time_window


def repayment_rollup(
    repayments: DataFrame,
    keys: Sequence[str] = ("user_id",),
    since: dt.date | dt.datetime | None = None,
    until: dt.date | dt.datetime | None = None,
    before: dt.date | dt.datetime | None = None,
) -> DataFrame:
    """Per key group, the worst current and repaid lateness, summed principal and outstanding
    cents, and the earliest due date and booking time.

    Rows are bounded on ``created_at`` when bounds are given. Every row counts, identical
    repeats too; NULL keys form their own group.
    """
    return (
        repayments.where(time_window("created_at", since, until, before))
        .groupBy(*keys)
        .agg(
            F.max("days_overdue").alias("days_overdue"),
            F.max("repaid_days_overdue").alias("repaid_days_overdue"),
            F.sum("principal_cents").alias("principal_cents"),
            F.sum("outstanding_cents").alias("outstanding_cents"),
            F.min("due_date").alias("first_due_date"),
            F.min("created_at").alias("first_created_at"),
        )
    )


def repayment_rollup_units(rollup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The public layout of a repayment roll-up, with money in units."""
    return rollup.select(
        *keys,
        "days_overdue",
        "repaid_days_overdue",
        units("principal_cents").alias("principal"),
        units("outstanding_cents").alias("outstanding"),
        "first_due_date",
        "first_created_at",
    )


def snapshot_rollup(
    snapshots: DataFrame,
    day: dt.date,
    booked_until: dt.date | None = None,
) -> DataFrame:
    """Per user on one snapshot day: worst lateness, outstanding, principal in total, general
    and special-purpose (a NULL order type is in neither split), and the earliest next due date.

    One pass over the day's partition computes all splits with conditional sums.
    """
    cond = F.col("snapshot_date") == date_literal(day)
    if booked_until is not None:
        cond = cond & (F.col("account_date") <= date_literal(booked_until))
    special = F.col("order_type") == policy.SPECIAL_ORDER_TYPE
    general = F.col("order_type") != policy.SPECIAL_ORDER_TYPE
    return (
        snapshots.where(cond)
        .groupBy("user_id")
        .agg(
            F.max("days_overdue").alias("days_overdue"),
            F.sum("outstanding_cents").alias("outstanding_cents"),
            F.sum("principal_cents").alias("principal_cents"),
            F.sum(F.when(general, F.col("principal_cents"))).alias("principal_general_cents"),
            F.sum(F.when(special, F.col("principal_cents"))).alias("principal_special_cents"),
            F.min("next_due_date").alias("next_due_date"),
        )
    )


def snapshot_rollup_units(rollup: DataFrame) -> DataFrame:
    """The public layout of a snapshot roll-up, with money in units."""
    return rollup.select(
        "user_id",
        "days_overdue",
        units("outstanding_cents").alias("outstanding"),
        units("principal_cents").alias("principal"),
        units("principal_general_cents").alias("principal_general"),
        units("principal_special_cents").alias("principal_special"),
        "next_due_date",
    )


def _repayment_rollup_sql(keys: str) -> str:
    return f"""
SELECT {keys}, max(days_overdue) AS days_overdue,
       max(repaid_days_overdue) AS repaid_days_overdue,
       CAST(sum(principal_cents) AS DOUBLE) / 100 AS principal,
       CAST(sum(outstanding_cents) AS DOUBLE) / 100 AS outstanding,
       min(due_date) AS first_due_date, min(created_at) AS first_created_at
FROM repayments GROUP BY {keys}
"""


USER_REPAYMENT_ROLLUP_SQL = _repayment_rollup_sql("user_id")
ORDER_REPAYMENT_ROLLUP_SQL = _repayment_rollup_sql("user_id, order_id")

USER_SNAPSHOT_ROLLUP_SQL = """
SELECT user_id, max(days_overdue) AS days_overdue,
       CAST(sum(outstanding_cents) AS DOUBLE) / 100 AS outstanding,
       CAST(sum(principal_cents) AS DOUBLE) / 100 AS principal,
       CAST(sum(CASE WHEN order_type <> 250 THEN principal_cents END) AS DOUBLE) / 100
         AS principal_general,
       CAST(sum(CASE WHEN order_type = 250 THEN principal_cents END) AS DOUBLE) / 100
         AS principal_special,
       min(next_due_date) AS next_due_date
FROM order_snapshots WHERE snapshot_date = DATE '2018-12-15'
GROUP BY user_id
"""
