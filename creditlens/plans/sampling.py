"""Samples and comparisons of populations: audit draws, drift of applicants, paths into lateness."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens import policy
from creditlens.functions.columns import date_literal, month_label, real_user
from creditlens.sources.store import stored_once

CONTEXT_FEATURES = ("multi_lender_12mon", "prior_orders")
CODE_FEATURES = ("sub_business_type", "auth_channel")
#: Lateness of an instalment: label and inclusive lower bound in days.
PATH_BUCKETS = (("on_time", None), ("1-6", 1), ("7-29", 7), ("30+", 30))


def audit_sample(orders: DataFrame, regions: DataFrame, n: int = 20, seed: int = 0) -> DataFrame:
    """``n`` booked orders of every product and sales district, or all where there are fewer.

    The orders with the smallest seeded hashes are drawn, so the same orders and seed give the same
    draw, and a change in one group leaves the others' draws alone. Each task keeps its own ``n``
    smallest per group before they meet. ``weight`` is how many orders a drawn one stands for.
    """
    district = regions.groupBy(F.col("region_user_id").alias("user_id")).agg(F.min(F.trim("district")).alias("district"))
    booked = orders.where((F.col("state") >= policy.APPROVED_STATE) & (F.col("total_amount") > 0) & real_user()).select(
        "order_id", "user_id", "product_id").join(district, "user_id", "left")
    group = ["product_id", "district"]
    by_hash = Window.partitionBy(*group).orderBy(F.xxhash64(F.lit(seed), "order_id"), "order_id")
    drawn = booked.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= n)
    sizes = booked.groupBy(*[F.col(c).alias(f"{c}_") for c in group]).agg(F.count("*").alias("stratum_orders"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in group])
    return drawn.join(sizes, same).select(
        "order_id", "product_id", "district", "stratum_orders",
        (F.col("stratum_orders") / F.least("stratum_orders", F.lit(n))).alias("weight"))


def applicant_drift(applications: DataFrame, context: DataFrame) -> DataFrame:
    """Population stability index of each month's applicants against those of the month before.

    ``context`` has what was known at each application (``customer_records.application_context``).
    Numbers are cut at the deciles of the earlier month, codes are taken as they are, and unknown
    values are a group of their own. Applications are counted per month and value first; bins are
    fitted and applied to these counts.
    """
    codes = applications.dropDuplicates(["application_id"]).where(real_user()).select(
        "application_id", month_label("created_at", padded=True).alias("month"), *CODE_FEATURES)
    features = [*CONTEXT_FEATURES, *CODE_FEATURES]
    values = codes.join(context.select("application_id", *CONTEXT_FEATURES), "application_id").select("month", F.explode(
        F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("bigint").alias("value")) for f in features])).alias("f"))
    counts = stored_once(values.groupBy("month", "f.feature", "f.value").agg(F.count("*").alias("n")), "feature-counts")

    group = Window.partitionBy("month", "feature")
    so_far = group.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    known = counts.where("value is not null").select(
        "month", "feature", "value", "n", F.sum("n").over(so_far).alias("up_to"), F.sum("n").over(group).alias("all"))
    # A value is a cut if one of the nine deciles is first reached at it.
    tenths = [(10 * F.col("up_to") >= k * F.col("all")) & (10 * (F.col("up_to") - F.col("n")) < k * F.col("all")) for k in range(1, 10)]
    cuts = known.where(F.col("feature").isin(*CONTEXT_FEATURES) & reduce(lambda a, b: a | b, tenths)).groupBy(
        _next_month().alias("base_for"), F.col("feature").alias("cut_feature")).agg(F.collect_list("value").alias("cuts"))

    # Every month appears as itself and as the baseline of the next.
    both = counts.select("month", "feature", "value", "n", F.lit(0).alias("base")).unionByName(
        counts.select(_next_month().alias("month"), "feature", "value", F.lit(0).alias("n"), F.col("n").alias("base")))
    number = F.size(F.filter(F.coalesce("cuts", F.array().cast("array<bigint>")), lambda c: c < F.col("value")))
    binned = both.join(cuts, (F.col("month") == F.col("base_for")) & (F.col("feature") == F.col("cut_feature")), "left").withColumn(
        "bin", F.when(F.col("value").isNotNull() & F.col("feature").isin(*CONTEXT_FEATURES), number.cast("bigint")).otherwise(F.col("value")))
    bins = binned.groupBy("month", "feature", "bin").agg(F.sum("n").alias("n"), F.sum("base").alias("base")).select(
        "month", "feature", F.sum("n").over(group).alias("applications"), F.sum("base").over(group).alias("before"), "n", "base")
    p, q = (F.greatest(F.col(a) / F.col(b), F.lit(0.0001)) for a, b in (("n", "applications"), ("base", "before")))
    return bins.where("applications > 0 and before > 0").groupBy("month", "feature").agg(
        F.first("applications").alias("applications"), F.sum((p - q) * F.ln(p / q)).alias("drift"))


def _next_month():
    """The label of the calendar month after column ``month``."""
    return F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM")


def lateness_paths(repayments: DataFrame, as_of: dt.date, share: float = 0.01) -> DataFrame:
    """Sequences of lateness that precede an order's first thirty days late, and how often orders that
    never got there show them.

    A history contains a path if its buckets occur in that order, also with others in between. Paths
    grow by one bucket at a time from those in at least ``share`` of the late orders' histories
    (PrefixSpan): a longer path can't be more frequent than its beginning. Equal histories are
    counted once and then carried as one row, with the place where each path is first complete.
    """
    late = F.greatest(F.coalesce("days_overdue", F.lit(0)), F.coalesce("repaid_days_overdue", F.lit(0)))
    bucket = F.lit(PATH_BUCKETS[0][0])
    for label, least in PATH_BUCKETS[1:]:
        bucket = F.when(late >= least, label).otherwise(bucket)
    # Instalments of an order are few: it is repaid within a fixed number of months.
    due = repayments.where(F.col("due_date") < date_literal(as_of)).distinct().groupBy("order_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("installment_no", "due_date", bucket.alias("b")))), lambda x: x["b"]).alias("all"))
    last, first = PATH_BUCKETS[-1][0], F.array_position("all", PATH_BUCKETS[-1][0]).cast("int")
    histories = stored_once(due.where(first != 1).select(
        F.when(first > 0, F.slice("all", 1, first - 1)).otherwise(F.col("all")).alias("history"), (first > 0).cast("int").alias("late"),
    ).groupBy("history").agg(F.sum("late").alias("late"), F.sum(1 - F.col("late")).alias("other")), "histories")
    needed = share * (histories.agg(F.sum("late")).first()[0] or 0)

    found, grown = [], histories.select("*", F.lit("").alias("path"), F.lit(0).alias("at"))
    names = F.array(*[F.lit(label) for label, _ in PATH_BUCKETS if label != last])
    while True:
        rest = F.slice("history", F.col("at") + 1, F.size("history"))
        longer = grown.select("*", F.explode(names).alias("b")).withColumn("step", F.array_position(rest, F.col("b")).cast("int")).where(
            "step > 0").select("history", "late", "other", F.concat_ws(">", F.nullif("path", F.lit("")), "b").alias("path"),
                               (F.col("at") + F.col("step")).alias("at"))
        longer = stored_once(longer, "paths")
        frequent = stored_once(longer.groupBy("path").agg(F.sum("late").alias("late_orders"), F.sum("other").alias("other_orders")).where(
            (F.col("late_orders") >= needed) & (F.col("late_orders") > 0)), "frequent")
        found.append(frequent.withColumn("length", F.lit(len(found) + 1)))
        if frequent.isEmpty():
            return reduce(DataFrame.unionByName, found).select("path", "length", "late_orders", "other_orders")
        grown = longer.join(frequent.select("path"), "path")


AUDIT_SAMPLE_SIZES_SQL = """
WITH d AS (SELECT region_user_id AS user_id, min(trim(district)) AS district FROM user_regions GROUP BY ALL)
SELECT product_id, district, count(*) AS stratum_orders, least(count(*), 20) AS drawn
FROM loan_orders LEFT JOIN d USING (user_id)
WHERE state >= 350 AND total_amount > 0 AND user_id NOT BETWEEN 3000000 AND 5000000
GROUP BY ALL
"""
"""What the number of drawn orders per group must be."""
