"""Column expressions shared by the reports.

All are built from Spark's built-in functions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditlens import policy


def ts_literal(value: dt.datetime | dt.date | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal; a date means its midnight.

    Built by casting text, which does not depend on the session time zone.
    """
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value: dt.date | dt.datetime | str) -> Column:
    """A ``DATE`` literal; a timestamp keeps only its date."""
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def units(cents: Column | str) -> Column:
    """Hundredths of the currency unit to units, as a double; NULL stays NULL."""
    return F.col(cents) / F.lit(100) if isinstance(cents, str) else cents / F.lit(100)


def real_user(user_id: Column | str = "user_id",
              lo: int = policy.TEST_USER_LO, hi: int = policy.TEST_USER_HI) -> Column:
    """True for a non-NULL user id outside the test-account range (inclusive bounds)."""
    c = F.col(user_id) if isinstance(user_id, str) else user_id
    return c.isNotNull() & ~c.between(lo, hi)


def reclassify_product(sub_type: Column, applied_at: Column, base_auth_at: Column,
                       days: int = policy.RECLASSIFY_DAYS) -> Column:
    """Auto sub-type 4043 counts as 4041 when applied at most ``days`` calendar days after base
    credit (a negative gap counts; an unknown gap keeps 4043)."""
    gap = F.datediff(F.to_date(applied_at), F.to_date(base_auth_at))
    return (
        F.when((sub_type == policy.RECLASSIFY_FROM) & (gap <= days), F.lit(policy.RECLASSIFY_TO))
        .otherwise(sub_type)
    )


def segment_label(user_type: Column | str = "user_type", other: str | None = None) -> Column:
    """Customer segment of a user type; unknown types give ``other`` (NULL by default)."""
    c = F.col(user_type) if isinstance(user_type, str) else user_type
    expr = None
    for label, types in policy.SEGMENTS:
        cond = c.isin(*types)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other)) if other is not None else expr


SEGMENT_USER_TYPES: tuple[int, ...] = tuple(t for _, types in policy.SEGMENTS for t in types)


def percent_label(num: Column, den: Column, places: int = 2) -> Column:
    """``num / den`` as a percentage text such as ``12.5%``; NULL on a zero or NULL denominator."""
    ratio = F.round(F.try_divide(num * F.lit(100), den), places)
    return F.concat(ratio.cast("string"), F.lit("%"))


def payload_token(payload: Column | str, feature: str) -> Column:
    """Token of a named feature in a decision-log payload.

    The payload is JSON-like text holding ``{"name":"F","value":V}`` items. The token is taken
    at the first place where the quoted feature name is followed directly by ``,"value":``: a
    minus sign and digits, or else the longest run of ASCII letters, digits and ``|``. No such
    place gives the empty string; a NULL payload gives NULL.
    """
    c = F.col(payload) if isinstance(payload, str) else payload
    pattern = '"' + re.escape(feature) + '","value":(-[0-9]+|[A-Za-z0-9|]+)'
    return F.regexp_extract(c, pattern, 1)


INTEGER_TOKEN = r"^-?[0-9]+$"


def token_number(token: Column) -> Column:
    """The token as a whole number when it is an optional minus and digits, else NULL."""
    return F.when(token.rlike(INTEGER_TOKEN), token.try_cast("bigint"))


def month_label(day: Column, padded: bool = False) -> Column:
    """Year and month of a date as text: ``2018-4`` unpadded, ``2018-04`` padded."""
    if padded:
        return F.date_format(day, "yyyy-MM")
    return F.concat(F.year(day).cast("string"), F.lit("-"), F.month(day).cast("string"))


def lateness_bucket(days_overdue: Column | str = "days_overdue") -> Column:
    """Lateness bucket of a days-overdue value; NULL gives ``unknown``."""
    c = F.col(days_overdue) if isinstance(days_overdue, str) else days_overdue
    expr = F.when(c.isNull(), F.lit(policy.UNKNOWN_BUCKET))
    for label, lower in reversed(policy.LATENESS_BUCKETS[1:]):
        expr = expr.when(c >= lower, F.lit(label))
    return expr.otherwise(F.lit(policy.LATENESS_BUCKETS[0][0]))


LATENESS_LABELS: tuple[str, ...] = tuple(
    [label for label, _ in policy.LATENESS_BUCKETS] + [policy.UNKNOWN_BUCKET]
)


def envelope(now: dt.datetime) -> list[Column]:
    """Export envelope columns: empty index, export time and layout version 1."""
    return [
        F.lit("").alias("export_index"),
        ts_literal(now).alias("exported_at"),
        F.lit(1).cast("int").alias("export_version"),
    ]


def count_where(cond: Column) -> Column:
    """Aggregate: number of rows where ``cond`` is true."""
    return F.count(F.when(cond, F.lit(1)))
