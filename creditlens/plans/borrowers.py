"""Reports on borrowers as a whole: how soon loans turn late, who is tied to whom, who owes most."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens import policy
from creditlens.functions.columns import date_literal, real_user, units
from creditlens.operators.components import connected_components
from creditlens.operators.scans import running_sums, sorted_ranges


def time_to_first_30_late(orders: DataFrame, repayments: DataFrame, as_of: dt.date) -> DataFrame:
    """Per product and month since booking, the share of loans that are not yet thirty days late.

    Loans still running, and settled ones, count as observed without an event up to ``as_of``, so
    young loans do not make a product look better (the Kaplan-Meier estimate). A month has thirty
    days and is listed while some loan has been observed that long.

    Loans are counted per product and day first; what follows works on at most one row per product
    and day of the product's life.
    """
    booked = F.to_date("created_at")
    late_on = F.date_add("due_date", 30)
    late = (F.col("days_overdue") >= 30) | (F.col("repaid_days_overdue") >= 30)
    first_late = repayments.groupBy("order_id").agg(
        F.min(F.when(late & (late_on <= date_literal(as_of)), late_on)).alias("late_on"))
    loans = orders.where((F.col("state") >= policy.APPROVED_STATE) & (F.col("total_amount") > 0) & real_user()
                         & (booked <= date_literal(as_of))).join(first_late, "order_id")
    days = loans.groupBy("product_id", F.datediff(F.coalesce("late_on", date_literal(as_of)), booked).alias("time")).agg(
        F.count("*").alias("loans"), F.count("late_on").alias("late"))
    # The end of each month is a day of its own, also where no loan ended.
    ends = days.groupBy("product_id").agg(F.max("time").alias("last")).where("last >= 30").select(
        "product_id", F.explode(F.sequence(F.lit(30), "last", F.lit(30))).alias("time"), F.lit(0).alias("loans"), F.lit(0).alias("late"))
    days = days.unionByName(ends).groupBy("product_id", "time").agg(F.sum("loans").alias("loans"), F.sum("late").alias("late"))
    since = Window.partitionBy("product_id").orderBy(F.desc("time")).rowsBetween(Window.unboundedPreceding, 0)
    until = Window.partitionBy("product_id").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    return (days.withColumn("at_risk", F.sum("loans").over(since))
            .select("product_id", "time", "at_risk", F.sum("late").over(until).alias("late"),
                    F.product(1 - F.col("late") / F.col("at_risk")).over(until).alias("survival"))
            .where("time > 0 and time % 30 = 0")
            .select("product_id", (F.col("time") / 30).cast("int").alias("month"), "at_risk", "late", "survival"))


def linked_customers(orders: DataFrame, repayments: DataFrame) -> DataFrame:
    """Customers tied together by orders that name more than one of them, directly or through others.

    An order names the user of its own row and those of its instalments. One row per customer of a
    group of two or more: the group's smallest user id, its number of users and of orders that name
    several of them. Test accounts tie nobody.
    """
    named = orders.select("order_id", "user_id").unionByName(repayments.select("order_id", "user_id")).where(
        real_user() & F.col("order_id").isNotNull()).distinct()
    # Every user of an order is tied to its smallest one, so an order with many users has few links.
    ties = named.groupBy("order_id").agg(F.min("user_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(named.join(ties, "order_id").select(F.col("user_id").alias("a"), F.col("first").alias("b")))
    users = groups.groupBy("root").agg(F.count("*").alias("group_users"))
    shared = ties.join(groups, F.col("first") == F.col("id")).groupBy("root").agg(F.count("*").alias("group_orders"))
    return groups.join(users, "root").join(shared, "root").select(
        F.col("id").alias("user_id"), F.col("root").alias("group_id"), "group_users", "group_orders")


def balance_percentiles(repayments: DataFrame) -> DataFrame:
    """Exact rank of every borrower by money owed, with percentile and the share of all debt held by
    those who owe as much or more. Equal debts share a rank.

    Borrowers are counted per distinct debt, and the counts are added up over sorted ranges, so the
    whole order never passes through one task.
    """
    owed = repayments.where(real_user()).distinct().groupBy("user_id").agg(F.sum("outstanding_cents").alias("cents")).where("cents > 0")
    debts = owed.groupBy("cents").agg(F.count("*").alias("n")).withColumn("place", -F.col("cents"))
    total = owed.agg(F.count("*").alias("users"), F.sum("cents").alias("cents")).first()
    placed = running_sums(sorted_ranges(debts, "place"), [], ["place"], users=F.col("n"), debt=F.col("cents") * F.col("n"))
    above = F.col("users") - F.col("n")
    return owed.join(placed, "cents").select(
        "user_id", units("cents").alias("outstanding"), (above + 1).alias("rank"),
        (100 * (total.users - above) / total.users).alias("percentile"), (F.col("debt") / F.lit(total.cents)).alias("debt_share"))


TIME_TO_FIRST_30_LATE_SQL = """
WITH late AS (
  SELECT order_id, min(CASE WHEN (days_overdue >= 30 OR repaid_days_overdue >= 30)
                             AND due_date + 30 <= DATE '2018-12-15' THEN due_date + 30 END) AS late_on
  FROM repayments GROUP BY order_id),
loans AS (
  SELECT product_id, late_on, date_diff('day', CAST(created_at AS DATE), CAST(coalesce(late_on, DATE '2018-12-15') AS DATE)) AS t
  FROM loan_orders JOIN late USING (order_id)
  WHERE state >= 350 AND total_amount > 0 AND (user_id < 3000000 OR user_id > 5000000)
    AND CAST(created_at AS DATE) <= DATE '2018-12-15'),
steps AS (
  SELECT a.product_id, a.t, 1 - a.d / (SELECT count(*) FROM loans l WHERE l.product_id = a.product_id AND l.t >= a.t) AS f
  FROM (SELECT product_id, t, count(*) AS d FROM loans WHERE late_on IS NOT NULL GROUP BY ALL) a),
months AS (SELECT product_id, unnest(range(1, max(t) // 30 + 1)) AS m FROM loans GROUP BY product_id)
SELECT product_id, CAST(m AS INT) AS month,
       (SELECT count(*) FROM loans l WHERE l.product_id = g.product_id AND l.t >= 30 * m) AS at_risk,
       (SELECT count(*) FROM loans l WHERE l.product_id = g.product_id AND l.t <= 30 * m AND late_on IS NOT NULL) AS late,
       coalesce((SELECT product(f) FROM steps s WHERE s.product_id = g.product_id AND s.t <= 30 * m), 1.0) AS survival
FROM months g
"""

LINKED_CUSTOMERS_SQL = """
WITH RECURSIVE named AS (
  SELECT DISTINCT order_id, user_id
  FROM (SELECT order_id, user_id FROM loan_orders UNION ALL SELECT order_id, user_id FROM repayments)
  WHERE user_id NOT BETWEEN 3000000 AND 5000000),
links AS (SELECT DISTINCT x.user_id AS a, y.user_id AS b FROM named x JOIN named y USING (order_id) WHERE x.user_id <> y.user_id),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
grouped AS (SELECT a AS user_id, least(a, min(b)) AS group_id FROM reached GROUP BY a)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_users,
       (SELECT count(*) FROM (SELECT order_id FROM named n JOIN grouped h USING (user_id)
                              WHERE h.group_id = g.group_id GROUP BY order_id HAVING count(*) > 1)) AS group_orders
FROM grouped g
"""

BALANCE_PERCENTILES_SQL = """
WITH owed AS (
  SELECT user_id, sum(outstanding_cents) AS cents FROM (SELECT DISTINCT * FROM repayments)
  WHERE user_id NOT BETWEEN 3000000 AND 5000000 GROUP BY user_id HAVING sum(outstanding_cents) > 0)
SELECT user_id, CAST(cents AS DOUBLE) / 100 AS outstanding, rank() OVER (ORDER BY cents DESC) AS rank,
       100.0 * cume_dist() OVER (ORDER BY cents) AS percentile,
       CAST(sum(cents) OVER (ORDER BY cents DESC) AS DOUBLE) / CAST(sum(cents) OVER () AS DOUBLE) AS debt_share
FROM owed
"""
