"""Approximate reports: sketches where exact distinct counts or per-user counts are too costly.

HyperLogLog++ (``approx_count_distinct``) estimates distinct users with a fixed-size register
set per group; ``percentile_approx`` keeps a bounded quantile summary per group; heavy users are
found with a frequent-items summary of bounded size, and only the few candidates it yields
are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens import policy
from creditlens.functions.columns import month_label, segment_label, units
from creditlens.operators.rollups import repayment_rollup

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_daily_borrowers(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct borrowers per order day and product of approved orders."""
    return orders.where(F.col("state") >= policy.APPROVED_STATE).groupBy(
        F.to_date("created_at").alias("day"), "product_id"
    ).agg(F.approx_count_distinct("user_id", rsd).alias("borrowers"))


def approx_monthly_log_users(logs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact rows and estimated distinct users per log month and scene."""
    return logs.groupBy(
        month_label(F.col("log_date"), padded=True).alias("month"), "scene"
    ).agg(F.count(F.lit(1)).alias("rows"),
          F.approx_count_distinct("user_id", rsd).alias("users"))


def outstanding_quantiles_by_segment(profiles: DataFrame, repayments: DataFrame,
                                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of borrower outstanding per segment."""
    pairs = profiles.where(F.col("user_id").isNotNull()).select(
        segment_label("user_type", other="other").alias("segment"), "user_id").distinct()
    owing = pairs.join(repayment_rollup(repayments, ["user_id"]), "user_id", "inner").where(
        F.col("outstanding_cents") > 0).withColumn("outstanding", units("outstanding_cents"))
    q = F.percentile_approx("outstanding", [0.5, 0.9, 0.99], accuracy)
    return owing.groupBy("segment").agg(F.count(F.lit(1)).alias("borrowers"), q.alias("_q")
                                        ).select("segment", "borrowers",
                                                 F.col("_q")[0].alias("p50"),
                                                 F.col("_q")[1].alias("p90"),
                                                 F.col("_q")[2].alias("p99"))


def heavy_decision_users(logs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Users issuing at least ``min_share`` of all decision rows, without counting every user.

    A frequent-items pass with support ``min_share / 2`` (bounded memory per partition, merged
    across partitions) yields at most ``2 / min_share`` candidates and never misses a user at or
    above the support. Only those candidates are then counted, by a semi join against the
    bounded candidate list, and the ones reaching ``min_share`` of all rows are kept.
    """
    spark = logs.sparkSession
    users = logs.select("user_id")
    frequent = users.where(F.col("user_id").isNotNull()).stat.freqItems(
        ["user_id"], support=min_share / 2).first()[0] or []
    ids = sorted({int(u) for u in frequent if u is not None})
    candidates = spark.createDataFrame([(u,) for u in ids], "user_id bigint")
    total = users.agg(F.count(F.lit(1))).scalar()
    counted = users.join(F.broadcast(candidates), "user_id", "left_semi").groupBy(
        "user_id").agg(F.count(F.lit(1)).alias("rows_estimate"))
    return counted.where(F.col("rows_estimate") >= F.lit(min_share) * total).select(
        "user_id", "rows_estimate", (F.col("rows_estimate") / total).alias("share"))
