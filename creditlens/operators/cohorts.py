"""Cohorts of applicants and borrowers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens import policy
from creditlens.functions.columns import real_user, ts_literal


def exclude_test_users(df: DataFrame, user_col: str = "user_id",
                       lo: int = policy.TEST_USER_LO, hi: int = policy.TEST_USER_HI) -> DataFrame:
    """Drop rows of test accounts (ids ``lo``..``hi`` inclusive) and rows without a user."""
    return df.where(real_user(user_col, lo, hi))


def time_window(ts_col: str, since: dt.date | dt.datetime | None = None,
                until: dt.date | dt.datetime | None = None,
                before: dt.date | dt.datetime | None = None):
    """Timestamp bounds: ``since <= ts``, ``ts <= until`` and ``ts < before``, each optional.

    A date bound means its midnight, so ``until`` as a date drops later times of that day.
    """
    c = F.col(ts_col)
    cond = F.lit(True)
    if since is not None:
        cond = cond & (c >= ts_literal(since))
    if until is not None:
        cond = cond & (c <= ts_literal(until))
    if before is not None:
        cond = cond & (c < ts_literal(before))
    return cond


def approved_applicants(
    applications: DataFrame,
    sub_types: Iterable[int] | None = policy.AUTO_SUB_TYPES,
    credit_types: Iterable[int] | None = (10, 20, 130),
    since: dt.date | dt.datetime | None = dt.datetime(2017, 11, 20),
    until: dt.date | dt.datetime | None = dt.datetime(2018, 12, 10),
    channel: int | None = None,
) -> DataFrame:
    """One row per approved real applicant: the largest sub-type and the earliest time.

    Rows qualify with state at least 350, sub-type and credit type in the given sets, creation
    time within the bounds, the channel when given, and a real (non-test, non-NULL) user. The
    sub-type and the time may come from different applications.
    """
    cond = (F.col("state") >= policy.APPROVED_STATE) & time_window("created_at", since, until)
    if sub_types is not None:
        cond = cond & F.col("sub_business_type").isin(*list(sub_types))
    if credit_types is not None:
        cond = cond & F.col("credit_type").isin(*list(credit_types))
    if channel is not None:
        cond = cond & (F.col("auth_channel") == channel)
    return (
        exclude_test_users(applications.where(cond))
        .groupBy("user_id")
        .agg(
            F.max("sub_business_type").alias("sub_business_type"),
            F.min("created_at").alias("first_created_at"),
        )
    )


APPROVED_APPLICANTS_SQL = """
SELECT user_id, max(sub_business_type) AS sub_business_type,
       min(created_at) AS first_created_at
FROM credit_applications
WHERE state >= 350 AND sub_business_type IN (4040, 4041, 4043, 4046, 4047)
  AND credit_type IN (10, 20, 130)
  AND created_at >= TIMESTAMP '2017-11-20' AND created_at <= TIMESTAMP '2018-12-10'
  AND user_id IS NOT NULL AND NOT (user_id BETWEEN 3000000 AND 5000000)
GROUP BY user_id
"""
