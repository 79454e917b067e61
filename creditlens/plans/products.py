"""Tracked-product reports: order detail, delinquency rates, monthly volumes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens import policy
from creditlens.functions.columns import month_label, percent_label, real_user, units
from creditlens.operators.enrich import order_detail_units, product_order_detail
from creditlens.operators.measures import entity_measures

THRESHOLDS = (1, 7, 30)


REGION_KEYS = ("day", "business", "district", "center")


def _region_measures(detail: DataFrame) -> DataFrame:
    """Distinct orders and summed cents per (day, business, district, center) of the detail."""
    out = F.col("outstanding_cents")
    late = F.col("days_overdue")
    counts = {"orders": None, "active_orders": out > 0}
    counts.update({f"overdue_orders_{n}": late >= n for n in THRESHOLDS})
    sums = {"principal_cents": F.col("principal_cents"), "outstanding_cents": out}
    sums.update({f"overdue_cents_{n}": F.when(late >= n, out) for n in THRESHOLDS})
    return entity_measures(detail, list(REGION_KEYS), "order_id", counts=counts, sums=sums)


def product_delinquency_by_region(detail: DataFrame) -> DataFrame:
    """Overdue orders and amounts per order day and sales region, from the order detail.

    An order whose user has two regions counts in both. Amounts are unrounded units, NULL where
    no row contributes.
    """
    return _region_measures(detail).select(
        *REGION_KEYS, "orders", "active_orders", *[f"overdue_orders_{n}" for n in THRESHOLDS],
        units("principal_cents").alias("principal"),
        units("outstanding_cents").alias("outstanding"),
        *[units(f"overdue_cents_{n}").alias(f"overdue_amount_{n}") for n in THRESHOLDS])


def product_delinquency(detail: DataFrame) -> DataFrame:
    """One row of overdue rates, by order count and by amount, from the order detail.

    Orders are counted distinctly within each (day, business, district, center) group and the
    groups are then added up, so an order whose user has two region rows counts twice. Rates
    use unrounded sums; amounts are rounded to whole units. Empty input gives one NULL row.
    """
    groups = _region_measures(detail)
    total = groups.agg(*[F.sum(c).alias(c) for c in groups.columns if c not in REGION_KEYS])
    cols = [F.col("orders"), F.col("active_orders")]
    for n in THRESHOLDS:
        cols += [F.col(f"overdue_orders_{n}"),
                 percent_label(F.col(f"overdue_orders_{n}"), F.col("active_orders"))
                 .alias(f"order_rate_{n}")]
    cols += [F.round(units("principal_cents"), 0).alias("principal"),
             F.round(units("outstanding_cents"), 0).alias("outstanding")]
    for n in THRESHOLDS:
        cols += [F.round(units(f"overdue_cents_{n}"), 0).alias(f"overdue_amount_{n}"),
                 percent_label(F.col(f"overdue_cents_{n}"), F.col("outstanding_cents"))
                 .alias(f"amount_rate_{n}")]
    return total.select(*cols)


def product_orders_by_region(orders: DataFrame, repayments: DataFrame, regions: DataFrame,
                             product_id: int = policy.TRACKED_PRODUCT,
                             since: dt.datetime = dt.datetime(2018, 7, 1),
                             until: dt.datetime | None = dt.datetime(2018, 7, 31),
                             whole_end_day: bool = False) -> DataFrame:
    """One month's approved orders with region, lateness and balances, sorted by order day.

    The upper bound ``until`` is compared with the creation timestamp, so by default orders
    later on the last day drop out; ``whole_end_day`` counts that whole day instead.
    """
    if whole_end_day and until is not None:
        before = dt.datetime.combine(until.date() + dt.timedelta(days=1), dt.time())
        detail = product_order_detail(orders, repayments, regions, product_id, since,
                                      before=before)
    else:
        detail = product_order_detail(orders, repayments, regions, product_id, since, until)
    return order_detail_units(detail).orderBy("day")


def product_monthly_volume(detail: DataFrame, padded: bool = False) -> DataFrame:
    """Principal lent per month label of the order day, sorted by the label as text."""
    return (
        detail.groupBy(month_label(F.col("day"), padded).alias("month"))
        .agg(units(F.sum("principal_cents")).alias("principal"))
        .orderBy("month")
    )


def product_monthly_volume_all(orders: DataFrame) -> DataFrame:
    """Orders, borrowers and amount lent per product and zero-padded month, for booked orders
    of real users (no region or repayment join)."""
    booked = orders.where(
        (F.col("state") >= policy.APPROVED_STATE) & (F.col("total_amount") > 0)
        & real_user("user_id")
    )
    return booked.groupBy(
        "product_id", month_label(F.col("created_at"), padded=True).alias("month")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("user_id").alias("users"),
        units(F.sum("total_amount")).alias("amount"),
    )


_DETAIL_SQL = """
(SELECT CAST(o.created_at AS DATE) AS day, g.business, g.district, g.center, o.user_id,
        o.order_id, r.days_overdue, r.principal_cents, r.outstanding_cents
 FROM (SELECT * FROM loan_orders
       WHERE total_amount > 0 AND state >= 350 AND product_id = 202013
         AND created_at >= TIMESTAMP '{since}' {obound}
         AND NOT (user_id BETWEEN 3000000 AND 5000000)) o
 JOIN (SELECT user_id, order_id, max(days_overdue) AS days_overdue,
              sum(principal_cents) AS principal_cents,
              sum(outstanding_cents) AS outstanding_cents
       FROM repayments WHERE created_at >= TIMESTAMP '{since}' {rbound}
       GROUP BY user_id, order_id) r ON o.order_id = r.order_id
 JOIN user_regions g ON g.region_user_id = o.user_id)
"""


def _detail_sql(since: str = "2017-12-09", upper: str = "") -> str:
    return _DETAIL_SQL.format(
        since=since,
        obound=upper.format(c="created_at"),
        rbound=upper.format(c="created_at"),
    )


PRODUCT_ORDER_DETAIL_SQL = f"""
SELECT day, business, district, center, user_id, order_id, days_overdue,
       CAST(principal_cents AS DOUBLE) / 100 AS principal,
       CAST(outstanding_cents AS DOUBLE) / 100 AS outstanding
FROM {_detail_sql()} d
"""

PRODUCT_ORDERS_BY_REGION_SQL = f"""
SELECT day, business, district, center, user_id, order_id, days_overdue,
       CAST(principal_cents AS DOUBLE) / 100 AS principal,
       CAST(outstanding_cents AS DOUBLE) / 100 AS outstanding
FROM {_detail_sql('2018-07-01', "AND {c} <= TIMESTAMP '2018-07-31 00:00:00'")} d
ORDER BY day
"""

PRODUCT_ORDERS_BY_REGION_WHOLE_DAY_SQL = f"""
SELECT day, business, district, center, user_id, order_id, days_overdue,
       CAST(principal_cents AS DOUBLE) / 100 AS principal,
       CAST(outstanding_cents AS DOUBLE) / 100 AS outstanding
FROM {_detail_sql('2018-07-01', "AND {c} < TIMESTAMP '2018-08-01 00:00:00'")} d
ORDER BY day
"""

PRODUCT_MONTHLY_VOLUME_SQL = f"""
SELECT CAST(year(day) AS VARCHAR) || '-' || CAST(month(day) AS VARCHAR) AS month,
       CAST(sum(principal_cents) AS DOUBLE) / 100 AS principal
FROM {_detail_sql()} d
GROUP BY 1 ORDER BY 1
"""

PRODUCT_MONTHLY_VOLUME_ALL_SQL = """
SELECT product_id, strftime(created_at, '%Y-%m') AS month, count(*) AS orders,
       count(DISTINCT user_id) AS users, CAST(sum(total_amount) AS DOUBLE) / 100 AS amount
FROM loan_orders
WHERE state >= 350 AND total_amount > 0 AND user_id IS NOT NULL
  AND NOT (user_id BETWEEN 3000000 AND 5000000)
GROUP BY 1, 2
"""


def _pct(num: str, den: str) -> str:
    # Half-up rounding of num * 100 / den to two places, in exact integer arithmetic,
    # printed with at least one fraction digit.
    scaled = f"((CAST({num} AS HUGEINT)) * 20000 + ({den})) // (2 * CAST({den} AS HUGEINT))"
    return (f"CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE "
            f"CAST({scaled} // 100 AS VARCHAR) || '.' || "
            f"CASE WHEN {scaled} % 100 = 0 THEN '0' "
            f"WHEN {scaled} % 10 = 0 THEN CAST(({scaled} % 100) // 10 AS VARCHAR) "
            f"ELSE lpad(CAST({scaled} % 100 AS VARCHAR), 2, '0') END || '%' END")


PRODUCT_DELINQUENCY_SQL = f"""
WITH g AS (
  SELECT day, business, district, center,
         count(DISTINCT order_id) AS orders,
         count(DISTINCT CASE WHEN outstanding_cents > 0 THEN order_id END) AS active_orders,
         count(DISTINCT CASE WHEN days_overdue >= 1 THEN order_id END) AS o1,
         count(DISTINCT CASE WHEN days_overdue >= 7 THEN order_id END) AS o7,
         count(DISTINCT CASE WHEN days_overdue >= 30 THEN order_id END) AS o30,
         sum(principal_cents) AS p, sum(outstanding_cents) AS o,
         sum(CASE WHEN days_overdue >= 1 THEN outstanding_cents END) AS a1,
         sum(CASE WHEN days_overdue >= 7 THEN outstanding_cents END) AS a7,
         sum(CASE WHEN days_overdue >= 30 THEN outstanding_cents END) AS a30
  FROM {_detail_sql()} d GROUP BY 1, 2, 3, 4),
t AS (
  SELECT CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(active_orders) AS BIGINT) AS act,
         CAST(sum(o1) AS BIGINT) AS o1, CAST(sum(o7) AS BIGINT) AS o7,
         CAST(sum(o30) AS BIGINT) AS o30, CAST(sum(p) AS BIGINT) AS p,
         CAST(sum(o) AS BIGINT) AS o, CAST(sum(a1) AS BIGINT) AS a1,
         CAST(sum(a7) AS BIGINT) AS a7, CAST(sum(a30) AS BIGINT) AS a30
  FROM g)
SELECT orders, act AS active_orders,
       o1 AS overdue_orders_1, {_pct('o1', 'act')} AS order_rate_1,
       o7 AS overdue_orders_7, {_pct('o7', 'act')} AS order_rate_7,
       o30 AS overdue_orders_30, {_pct('o30', 'act')} AS order_rate_30,
       round(CAST(p AS DOUBLE) / 100, 0) AS principal,
       round(CAST(o AS DOUBLE) / 100, 0) AS outstanding,
       round(CAST(a1 AS DOUBLE) / 100, 0) AS overdue_amount_1, {_pct('a1', 'o')} AS amount_rate_1,
       round(CAST(a7 AS DOUBLE) / 100, 0) AS overdue_amount_7, {_pct('a7', 'o')} AS amount_rate_7,
       round(CAST(a30 AS DOUBLE) / 100, 0) AS overdue_amount_30,
       {_pct('a30', 'o')} AS amount_rate_30
FROM t
"""
