"""Enrichment joins: manager attributes and the tracked-product order detail."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens import policy
from creditlens.functions.columns import real_user, units
from creditlens.operators.cohorts import time_window
from creditlens.operators.rollups import repayment_rollup


def manager_attributes(managers: DataFrame) -> DataFrame:
    """Managers with their columns named as they appear next to a customer row."""
    return managers.select(
        F.col("manager_id").alias("_mgr_id"),
        "manager_name",
        "employed",
        F.col("department").alias("manager_department"),
        F.col("district").alias("manager_district"),
        F.col("center").alias("manager_center"),
        "hire_date",
    )


def attach_manager(df: DataFrame, managers: DataFrame, id_col: str = "manager_id") -> DataFrame:
    """Left-join every managers row of ``id_col``; unknown managers keep the row with NULL
    attributes, and a manager listed twice doubles the row.

    The managers list is small next to customer tables; Spark broadcasts it when its measured
    size is under the broadcast threshold and otherwise shuffles, so no size is assumed here.
    """
    attrs = manager_attributes(managers)
    return df.join(attrs, df[id_col] == attrs["_mgr_id"], "left").drop("_mgr_id")


def product_order_detail(
    orders: DataFrame,
    repayments: DataFrame,
    regions: DataFrame,
    product_id: int = policy.TRACKED_PRODUCT,
    since: dt.date | dt.datetime | None = dt.datetime(2017, 12, 9),
    until: dt.date | dt.datetime | None = None,
    before: dt.date | dt.datetime | None = None,
) -> DataFrame:
    """Approved positive-amount orders of real users for one product, each joined on order id
    to its order-level repayment roll-up and on user to every sales-region row of the user.

    Orders and repayment rows are both bounded by ``since`` / ``until`` (inclusive) /
    ``before`` (exclusive) on their creation time. Money stays in cents
    (``principal_cents``, ``outstanding_cents``); see :func:`order_detail_units`.
    """
    booked = orders.where(
        (F.col("total_amount") > 0)
        & (F.col("state") >= policy.APPROVED_STATE)
        & (F.col("product_id") == product_id)
        & time_window("created_at", since, until, before)
        & real_user("user_id")
    ).select("order_id", "user_id", F.to_date("created_at").alias("day"))
    rollup = repayment_rollup(
        repayments, ("user_id", "order_id"), since=since, until=until, before=before
    ).select(
        F.col("order_id").alias("_r_order_id"),
        "days_overdue",
        "principal_cents",
        "outstanding_cents",
    )
    region = regions.select(
        F.col("region_user_id").alias("_region_user"), "business", "district", "center"
    )
    return (
        booked.join(rollup, booked["order_id"] == rollup["_r_order_id"], "inner")
        .join(region, F.col("user_id") == region["_region_user"], "inner")
        .select(
            "day", "business", "district", "center", "user_id", "order_id",
            "days_overdue", "principal_cents", "outstanding_cents",
        )
    )


def order_detail_units(detail: DataFrame) -> DataFrame:
    """Public layout of the order detail, money in units."""
    return detail.select(
        "day", "business", "district", "center", "user_id", "order_id", "days_overdue",
        units("principal_cents").alias("principal"),
        units("outstanding_cents").alias("outstanding"),
    )
