"""Portfolio analytics over the lending sources: delinquency views, roll rates, vintages,
receivable aging, application velocity and risk-engine log health."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens import policy
from creditlens.functions.columns import (
    LATENESS_LABELS,
    count_where,
    date_literal,
    lateness_bucket,
    month_label,
    payload_token,
    real_user,
    segment_label,
    token_number,
    units,
)
from creditlens.operators.measures import entity_measures
from creditlens.operators.rollups import repayment_rollup


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join two aggregates on nullable keys, NULL matching NULL."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def booked_orders(orders: DataFrame, real_users_only: bool = True) -> DataFrame:
    """Approved orders with a positive amount, of real users only unless asked otherwise."""
    cond = (F.col("state") >= policy.APPROVED_STATE) & (F.col("total_amount") > 0)
    if real_users_only:
        cond = cond & real_user("user_id")
    return orders.where(cond)


def delinquency_by_region(orders: DataFrame, repayments: DataFrame,
                          regions: DataFrame) -> DataFrame:
    """Order-level delinquency of booked loans of real users per sales region."""
    booked = booked_orders(orders).select("order_id", "user_id")
    rollup = repayment_rollup(repayments, ["user_id", "order_id"]).select(
        F.col("order_id").alias("_r_order"), "days_overdue", "outstanding_cents")
    region = regions.select(F.col("region_user_id").alias("_ru"), "business", "district",
                            "center")
    joined = (booked.join(rollup, booked["order_id"] == rollup["_r_order"], "inner")
              .join(region, F.col("user_id") == F.col("_ru"), "inner"))
    late = F.col("days_overdue")
    out = F.col("outstanding_cents")
    return entity_measures(
        joined, ["business", "district", "center"], "order_id",
        counts={"orders": None, "active_orders": out > 0,
                "overdue_orders_1": late >= 1, "overdue_orders_30": late >= 30},
        sums={"out_c": out, "over_c": F.when(late >= 30, out)},
    ).select("business", "district", "center", "orders", "active_orders", "overdue_orders_1",
             "overdue_orders_30", units("out_c").alias("outstanding"),
             units("over_c").alias("overdue_amount_30"))


def delinquency_by_segment(profiles: DataFrame, repayments: DataFrame) -> DataFrame:
    """Borrower delinquency per customer segment ('other' for unknown user types)."""
    pairs = profiles.where(F.col("user_id").isNotNull()).select(
        segment_label("user_type", other="other").alias("segment"), "user_id").distinct()
    joined = pairs.join(repayment_rollup(repayments, ["user_id"]), "user_id", "inner")
    late = F.col("days_overdue")
    out = F.col("outstanding_cents")
    return joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("users"),
        count_where(out > 0).alias("active_borrowers"),
        *[count_where(late >= n).alias(f"overdue_users_{n}") for n in policy.OVERDUE_THRESHOLDS],
        units(F.sum(out)).alias("outstanding"),
        units(F.sum(F.when(late >= 30, out))).alias("overdue_amount_30"),
    )


def delinquency_by_manager(links: DataFrame, repayments: DataFrame) -> DataFrame:
    """Delinquency of each manager's linked customers; users without instalments count only
    in ``users``. A user linked to two managers counts for both."""
    pairs = links.where(F.col("manager_id").isNotNull()).select("manager_id", "user_id").distinct()
    rollup = repayment_rollup(repayments, ["user_id"]).select(
        F.col("user_id").alias("_ru"), "days_overdue", "outstanding_cents")
    joined = pairs.join(rollup, pairs["user_id"] == rollup["_ru"], "left")
    late = F.col("days_overdue")
    out = F.col("outstanding_cents")
    return joined.groupBy("manager_id").agg(
        F.count_distinct("user_id").alias("users"),
        count_where(out > 0).alias("active_borrowers"),
        count_where(late >= 30).alias("overdue_users_30"),
        units(F.sum(out)).alias("outstanding"),
        units(F.sum(F.when(late >= 30, out))).alias("overdue_amount_30"),
    ).withColumn("overdue_rate_30",
                 F.try_divide(F.col("overdue_users_30"), F.col("active_borrowers")).cast("double"))


def top_overdue_managers(links: DataFrame, repayments: DataFrame, managers: DataFrame,
                         k: int = 20) -> DataFrame:
    """The ``k`` managers whose customers owe the most 30-day overdue principal.

    The top-k is taken per partition and merged (no global sort of all managers); the rank is
    numbered over the at most ``k`` rows that remain.
    """
    scored = delinquency_by_manager(links, repayments)
    top = scored.orderBy(F.col("overdue_amount_30").desc_nulls_last(),
                         F.col("manager_id").asc()).limit(k)
    names = managers.groupBy(F.col("manager_id").alias("_mid")).agg(
        F.min("manager_name").alias("manager_name"))
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("overdue_amount_30").desc_nulls_last(), F.col("manager_id"))))
    return ranked.join(names, ranked["manager_id"] == names["_mid"], "left").select(
        F.col("rank").cast("int").alias("rank"), "manager_id", "manager_name",
        "overdue_amount_30", "overdue_users_30").orderBy("rank")


def approval_funnel_daily(applications: DataFrame) -> DataFrame:
    """Daily funnel per sub-type and channel: distinct applications, applicants, approvals."""
    keyed = applications.select(
        F.to_date("created_at").alias("day"), "sub_business_type", "auth_channel",
        "application_id", "user_id", "state")
    keys = ["day", "sub_business_type", "auth_channel"]
    apps = entity_measures(
        keyed, keys, "application_id",
        counts={"applications": None,
                "approvals": F.col("state") == policy.APPROVED_STATE,
                "approved_any": F.col("state") >= policy.APPROVED_STATE})
    users = keyed.groupBy(*keys).agg(F.count_distinct("user_id").alias("applicants"))
    return join_on_keys(apps, users, keys).select(
        *keys, "applications", "applicants", "approvals", "approved_any",
        F.try_divide(F.col("approvals"), F.col("applications")).cast("double")
        .alias("approval_rate"))


def snapshot_day_change(snapshots: DataFrame, day: dt.date = dt.date(2018, 12, 15),
                        prev: dt.date = dt.date(2018, 12, 14)) -> DataFrame:
    """Per user, outstanding on two snapshot days (distinct rows) and the change.

    Both days are read in one pass and rolled up by one aggregation with a conditional sum
    per day, instead of two roll-ups and a full outer join.
    """
    d = F.col("snapshot_date")
    rows = snapshots.where(d.isin(date_literal(day), date_literal(prev))
                           & F.col("user_id").isNotNull()).distinct()
    out = F.col("outstanding_cents")
    per_user = rows.groupBy("user_id").agg(
        F.sum(F.when(d == date_literal(prev), out)).alias("prev"),
        F.sum(F.when(d == date_literal(day), out)).alias("day"))
    return per_user.select(
        "user_id", units("prev").alias("outstanding_prev"), units("day").alias("outstanding_day"),
        units(F.coalesce("day", F.lit(0)) - F.coalesce("prev", F.lit(0))).alias("change"))


def _order_transitions(snapshots: DataFrame, prev: dt.date, day: dt.date) -> DataFrame:
    """Per order on either day: how many rows it has on each day, its lateness bucket on
    each day (worst lateness of that day's rows) and its largest outstanding on ``day``."""
    d = F.col("snapshot_date")
    p, t = date_literal(prev), date_literal(day)
    per_order = snapshots.where(d.isin(p, t)).groupBy("order_id").agg(
        count_where(d == p).alias("_on_prev"),
        count_where(d == t).alias("_on_day"),
        F.max(F.when(d == p, F.col("days_overdue"))).alias("_late_prev"),
        F.max(F.when(d == t, F.col("days_overdue"))).alias("_late_day"),
        F.max(F.when(d == t, F.col("outstanding_cents"))).alias("_out_day"),
    )
    return per_order.select(
        "order_id", "_on_prev", "_on_day", "_out_day",
        lateness_bucket("_late_prev").alias("from_bucket"),
        lateness_bucket("_late_day").alias("to_bucket"),
    )


def roll_rate_matrix(snapshots: DataFrame, prev: dt.date = dt.date(2018, 12, 14),
                     day: dt.date = dt.date(2018, 12, 15)) -> DataFrame:
    """Order roll rates between lateness buckets from ``prev`` to ``day``."""
    both = _order_transitions(snapshots, prev, day).where(
        (F.col("_on_prev") > 0) & (F.col("_on_day") > 0))
    cells = both.groupBy("from_bucket", "to_bucket").agg(
        F.count(F.lit(1)).alias("orders"),
        units(F.sum("_out_day")).alias("outstanding_to"))
    # At most 36 (from, to) cells remain, so a window over them is tiny.
    total = F.sum("orders").over(Window.partitionBy("from_bucket"))
    return cells.select("from_bucket", "to_bucket", "orders",
                        (F.col("orders") / total).alias("share"), "outstanding_to")


def delinquency_roll_forecast(snapshots: DataFrame, prev: dt.date = dt.date(2018, 12, 14),
                              day: dt.date = dt.date(2018, 12, 15),
                              steps: int = 30) -> DataFrame:
    """Orders per lateness bucket projected ``steps`` days ahead with the observed roll rates.

    The transition matrix and the starting vector are aggregated from the snapshots; the
    projection is a fixed 6x6 matrix-vector iteration computed in a single row with Spark's
    higher-order functions, so no data goes through the driver. A bucket with no orders on
    ``prev`` keeps its orders. Every step preserves the total number of orders.
    """
    spark = snapshots.sparkSession
    labels = list(LATENESS_LABELS)
    n = len(labels)
    trans = _order_transitions(snapshots, prev, day)
    moves = trans.where((F.col("_on_prev") > 0) & (F.col("_on_day") > 0)).groupBy(
        "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("moved"))
    start = trans.where(F.col("_on_day") > 0).groupBy(
        F.col("to_bucket").alias("bucket")).agg(F.count(F.lit(1)).alias("orders"))
    grid = spark.createDataFrame(
        [(i, a, j, b) for i, a in enumerate(labels) for j, b in enumerate(labels)],
        "i int, from_bucket string, j int, to_bucket string")
    cells = grid.join(moves, ["from_bucket", "to_bucket"], "left").withColumn(
        "moved", F.coalesce("moved", F.lit(0)).cast("double"))
    row_total = F.sum("moved").over(Window.partitionBy("from_bucket"))
    cells = cells.withColumn(
        "p", F.when(row_total > 0, F.col("moved") / row_total)
        .otherwise(F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(F.lit(0.0))))
    vec_rows = spark.createDataFrame([(i, b) for i, b in enumerate(labels)],
                                     "i int, bucket string")
    x0_cells = vec_rows.join(start, "bucket", "left").select(
        F.lit("x").alias("kind"), F.col("i").alias("k"),
        F.coalesce("orders", F.lit(0)).cast("double").alias("v"))
    p_cells = cells.select(F.lit("p").alias("kind"), (F.col("i") * n + F.col("j")).alias("k"),
                           F.col("p").alias("v"))

    def ordered(kind: str):
        entries = F.collect_list(F.when(F.col("kind") == kind, F.struct("k", "v")))
        return F.transform(F.array_sort(entries), lambda e: e["v"])

    # One row holding the 36 transition probabilities and the 6 starting counts.
    inputs = p_cells.unionByName(x0_cells).agg(ordered("p").alias("P"),
                                                ordered("x").alias("x0"))
    idx = F.sequence(F.lit(0), F.lit(n - 1))

    def step(acc, _k):
        cur = acc["cur"]
        nxt = F.transform(idx, lambda b: F.aggregate(
            idx, F.lit(0.0), lambda s, a: s + F.element_at(cur, a + 1)
            * F.element_at(F.col("P"), a * n + b + 1)))
        return F.struct(nxt.alias("cur"), F.concat(acc["hist"], F.array(nxt)).alias("hist"))

    init = F.struct(F.col("x0").alias("cur"),
                    F.array().cast("array<array<double>>").alias("hist"))
    hist = inputs.select(
        F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step)["hist"].alias("hist"))
    names = F.array(*[F.lit(b) for b in labels])
    per_step = hist.select(F.posexplode("hist").alias("k", "x"))
    return per_step.select(
        (F.col("k") + 1).cast("int").alias("step"),
        F.posexplode("x").alias("b", "orders"),
    ).select("step", F.element_at(names, F.col("b") + 1).alias("bucket"), "orders")


def dpd_bucket_distribution(snapshots: DataFrame) -> DataFrame:
    """Orders, borrowers and balances per lateness bucket on each snapshot day, over distinct
    snapshot rows."""
    rows = snapshots.distinct().withColumn("bucket", lateness_bucket())
    keys = ["snapshot_date", "bucket"]
    orders = entity_measures(rows, keys, "order_id", counts={"orders": None},
                             sums={"out_c": F.col("outstanding_cents")})
    users = rows.groupBy(*keys).agg(F.count_distinct("user_id").alias("users"))
    return join_on_keys(orders, users, keys).select(
        *keys, "orders", "users", units("out_c").alias("outstanding"))


def vintage_delinquency(orders: DataFrame, repayments: DataFrame) -> DataFrame:
    """Per origination month: booked loans, principal, and the share ever 30+ days late."""
    booked = booked_orders(orders, real_users_only=False).select(
        "order_id", "total_amount", month_label(F.col("created_at"), padded=True)
        .alias("vintage"))
    per_order = repayments.groupBy(F.col("order_id").alias("_ro")).agg(
        F.max(F.when((F.col("days_overdue") >= 30) | (F.col("repaid_days_overdue") >= 30),
                     F.lit(1))).alias("_ever30"),
        F.sum("outstanding_cents").alias("_out"))
    joined = booked.join(per_order, booked["order_id"] == per_order["_ro"], "left")
    return joined.groupBy("vintage").agg(
        F.count(F.lit(1)).alias("orders"),
        units(F.sum("total_amount")).alias("principal"),
        F.count("_ever30").alias("ever_30_orders"),
        units(F.sum("_out")).alias("outstanding"),
    ).select("vintage", "orders", "principal", "ever_30_orders",
             (F.col("ever_30_orders") / F.col("orders")).alias("ever_30_rate"), "outstanding")


def multi_lender_band(ml: F.Column) -> F.Column:
    """Band of a largest multi-lender count: 'none' (0 or less), '1-3', '4-6', '7-9', '10+'."""
    return (F.when(ml <= 0, F.lit("none")).when(ml <= 3, F.lit("1-3"))
            .when(ml <= 6, F.lit("4-6")).when(ml <= 9, F.lit("7-9")).otherwise(F.lit("10+")))


def multi_lender_vs_overdue(logs: DataFrame, repayments: DataFrame,
                            scene: int = policy.MULTI_LENDER_SCENE) -> DataFrame:
    """30-day overdue rate of borrowers by their largest logged twelve-month count band."""
    ml = (
        logs.where((F.col("scene") == scene) & F.col("user_id").isNotNull())
        .select("user_id", token_number(payload_token("payload", policy.FEATURE_12MON))
                .alias("v"))
        .groupBy("user_id").agg(F.max("v").alias("ml"))
        .where(F.col("ml").isNotNull())
    )
    joined = ml.join(repayment_rollup(repayments, ["user_id"]), "user_id", "inner")
    return joined.groupBy(multi_lender_band(F.col("ml")).alias("band")).agg(
        F.count(F.lit(1)).alias("users"),
        count_where(F.col("days_overdue") >= 30).alias("overdue_users_30"),
    ).withColumn("overdue_rate_30", F.col("overdue_users_30") / F.col("users"))


def credit_utilisation_by_org(profiles: DataFrame) -> DataFrame:
    """Credit used against limits per sales business, district and center."""
    rows = profiles.distinct()
    keys = ["business", "district", "center"]
    agg = entity_measures(
        rows, keys, "user_id",
        counts={"users": None,
                "over_limit_users": F.col("used_credit_cents") > F.col("credit_limit_cents")},
        sums={"used_c": F.col("used_credit_cents"), "limit_c": F.col("credit_limit_cents")})
    return agg.select(
        *keys, "users", units("used_c").alias("used_credit"),
        units("limit_c").alias("credit_limit"),
        F.try_divide(F.col("used_c"), F.col("limit_c")).cast("double").alias("utilisation"),
        "over_limit_users")


def first_loan_lag(limits: DataFrame, orders: DataFrame) -> DataFrame:
    """Days from each user's earliest base authorisation to the first booked loan."""
    base = limits.groupBy("user_id").agg(F.min("base_auth_at").alias("base_auth_at")).where(
        F.col("base_auth_at").isNotNull())
    first = orders.where(F.col("state") >= policy.APPROVED_STATE).groupBy("user_id").agg(
        F.min("created_at").alias("first_order_at"))
    return base.join(first, "user_id", "inner").where(F.col("user_id").isNotNull()).select(
        "user_id", "base_auth_at", "first_order_at",
        F.datediff(F.to_date("first_order_at"), F.to_date("base_auth_at")).alias("lag_days"))


def application_velocity(applications: DataFrame, days: int = 30) -> DataFrame:
    """For each application, the user's distinct applications in ``(t - days, t]``.

    The count is ``cnt(t) - cnt(t - days)`` where ``cnt(x)`` is the number of the user's
    applications at or before ``x``. ``cnt`` is answered exactly from a running count within
    (user, day) partitions plus the user's total before that day, so a user with a very large
    share of all applications is spread over one task per day instead of one task overall,
    and no pairs of applications are ever formed.
    """
    apps = applications.where(F.col("user_id").isNotNull()).select(
        "application_id", "user_id", "created_at").distinct()
    epoch = date_literal(dt.date(1970, 1, 1))
    t = F.col("created_at")
    # Each application is one data point (w = 1) and two probes: cnt at t (+1) and at
    # t - days (-1). A fixed three-way expansion, never a pairing of applications.
    probes = F.array(
        F.struct(t.alias("ts"), F.lit(1).alias("w"), F.lit(0).alias("side")),
        F.struct(t.alias("ts"), F.lit(0).alias("w"), F.lit(1).alias("side")),
        F.struct((t - F.expr(f"INTERVAL {days} DAYS")).alias("ts"), F.lit(0).alias("w"),
                 F.lit(-1).alias("side")),
    )
    pts = apps.select("application_id", "user_id", "created_at",
                      F.explode(probes).alias("p")).select(
        "application_id", "user_id", "created_at", "p.ts", "p.w", "p.side",
        F.datediff(F.to_date(F.col("p.ts")), epoch).alias("chunk"))
    within = F.sum("w").over(Window.partitionBy("user_id", "chunk").orderBy("ts")
                             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    probed = pts.withColumn("within", within).where(F.col("side") != 0)
    chunks = pts.groupBy("user_id", "chunk").agg(F.sum("w").alias("n"))
    before = chunks.withColumn(
        "before", F.sum("n").over(Window.partitionBy("user_id").orderBy("chunk")
                                  .rowsBetween(Window.unboundedPreceding, -1))
    ).select("user_id", "chunk", "before")
    answered = probed.join(before, ["user_id", "chunk"], "inner")
    cnt = F.coalesce("before", F.lit(0)) + F.col("within")
    return answered.groupBy("application_id", "user_id", "created_at").agg(
        F.sum(cnt * F.col("side")).cast("bigint").alias("apps_30d"))


def _is_late():
    return F.col("logged_at").isNotNull() & (F.to_date("logged_at") < F.col("log_date"))


def decision_scene_daily(logs: DataFrame) -> DataFrame:
    """Daily risk-engine volume per scene with replays, missing payloads and late arrivals."""
    keys = ["log_date", "scene"]
    recs = entity_measures(logs, keys, "record_id", counts={"records": None},
                           sums={"rows": F.lit(1).cast("bigint"),
                                 "null_payloads": F.when(F.col("payload").isNull(), F.lit(1))
                                 .cast("bigint"),
                                 "late_rows": F.when(_is_late(), F.lit(1)).cast("bigint")})
    users = logs.groupBy(*keys).agg(F.count_distinct("user_id").alias("users"))
    return join_on_keys(recs, users, keys).select(
        *keys, "rows", "records", "users",
        F.coalesce("null_payloads", F.lit(0)).cast("bigint").alias("null_payloads"),
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"))


def late_log_arrivals(logs: DataFrame) -> DataFrame:
    """Log days that received records made on earlier days, with the delay.

    Counts distinct log rows. Payloads (up to kilobytes each) are compared by their SHA-256, so the
    text itself is never shuffled.
    """
    rows = logs.withColumn("payload", F.sha2("payload", 256)).distinct()
    late = _is_late()
    return rows.groupBy("log_date").agg(
        count_where(late).alias("late_rows"),
        F.max(F.when(late, F.datediff(F.col("log_date"), F.to_date("logged_at"))))
        .alias("max_lag_days"),
        F.count(F.lit(1)).alias("_all"),
    ).where(F.col("late_rows") > 0).select(
        "log_date", "late_rows", "max_lag_days",
        (F.col("late_rows") / F.col("_all")).alias("share"))


def top_decision_users(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most decision records and their share of all rows.

    Each partition keeps its own top ``k`` before they are merged, so no global sort of all
    users takes place; the rank is numbered over the at most ``k`` rows that remain.
    """
    total = logs.agg(F.count(F.lit(1))).scalar()
    per_user = logs.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"))
    top = per_user.orderBy(F.col("rows").desc(), F.col("user_id")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("user_id")))
        .cast("int").alias("rank"),
        "user_id", "rows", (F.col("rows") / total).alias("share")).orderBy("rank")


def aging_bucket(age: F.Column) -> F.Column:
    """Bucket of days past due: not yet due, then 1-30, 31-60, 61-90, 91-180, 181+."""
    expr = None
    for label, upper in policy.AGING_BUCKETS:
        expr = F.when(age <= upper, F.lit(label)) if expr is None else expr.when(
            age <= upper, F.lit(label))
    return expr.otherwise(F.lit(policy.AGING_LAST))


def receivables_aging(repayments: DataFrame, orders: DataFrame,
                      as_of: dt.date = dt.date(2018, 12, 15)) -> DataFrame:
    """Outstanding instalment principal by days past due, per product."""
    product = orders.select(F.col("order_id").alias("_o"), "product_id").distinct()
    rows = repayments.where(F.col("outstanding_cents") > 0)
    joined = rows.join(product, rows["order_id"] == product["_o"], "left").withColumn(
        "bucket", aging_bucket(F.datediff(date_literal(as_of), F.col("due_date"))))
    return entity_measures(
        joined, ["product_id", "bucket"], "order_id", counts={"orders": None},
        sums={"instalments": F.lit(1).cast("bigint"), "out_c": F.col("outstanding_cents")},
    ).select("product_id", "bucket", "instalments", "orders",
             units("out_c").alias("outstanding"))


def manager_tenure_delinquency(managers: DataFrame, links: DataFrame,
                               repayments: DataFrame) -> DataFrame:
    """30-day overdue rate of customers by manager hire year and employment status."""
    mgr = managers.select(F.col("manager_id").alias("_mid"),
                          F.year("hire_date").alias("hire_year"), "employed")
    pairs = links.select("manager_id", "user_id").distinct()
    joined = (pairs.join(mgr, pairs["manager_id"] == mgr["_mid"], "inner")
              .join(repayment_rollup(repayments, ["user_id"]), "user_id", "inner"))
    return joined.groupBy("hire_year", "employed").agg(
        F.count_distinct("manager_id").alias("managers"),
        F.count_distinct(F.when(F.col("outstanding_cents") > 0, F.col("user_id"))).alias("borrowers"),
        F.count_distinct(F.when(F.col("days_overdue") >= 30, F.col("user_id")))
        .alias("overdue_users_30"),
    ).withColumn("overdue_rate_30", F.try_divide("overdue_users_30", "borrowers").cast("double"))


def payload_token_quality(logs: DataFrame) -> DataFrame:
    """Per scene and month, how often the twelve-month token is present, numeric, negative,
    textual or missing."""
    tok = payload_token("payload", policy.FEATURE_12MON)
    rows = logs.select("scene", month_label(F.col("log_date"), padded=True).alias("month"),
                       F.col("payload").isNull().alias("_null"), tok.alias("t"))
    numeric = F.col("t").rlike(r"^-?[0-9]+$")
    return rows.groupBy("scene", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(F.col("_null")).alias("null_payload"),
        count_where(F.col("t") == "").alias("empty"),
        count_where(numeric).alias("numeric"),
        count_where(numeric & F.col("t").startswith("-")).alias("negative"),
        count_where((F.col("t") != "") & ~numeric).alias("text_token"),
    )


_USER_ROLLUP_SQL = """(SELECT user_id, max(days_overdue) AS days_overdue,
        sum(outstanding_cents) AS oc FROM repayments GROUP BY user_id)"""

_SEGMENT_SQL = """CASE WHEN user_type IN (0, 1, 3) THEN 'student'
     WHEN user_type = 240 THEN 'vocational' WHEN user_type IN (220, 230) THEN 'worker'
     WHEN user_type = 200 THEN 'cash_advance' ELSE 'other' END"""

_BUCKET_SQL = """CASE WHEN {c} IS NULL THEN 'unknown' WHEN {c} >= 180 THEN '180+'
     WHEN {c} >= 30 THEN '30-179' WHEN {c} >= 7 THEN '7-29' WHEN {c} >= 1 THEN '1-6'
     ELSE 'current' END"""

DELINQUENCY_BY_REGION_SQL = """
SELECT g.business, g.district, g.center, count(DISTINCT o.order_id) AS orders,
       count(DISTINCT CASE WHEN r.oc > 0 THEN o.order_id END) AS active_orders,
       count(DISTINCT CASE WHEN r.days_overdue >= 1 THEN o.order_id END) AS overdue_orders_1,
       count(DISTINCT CASE WHEN r.days_overdue >= 30 THEN o.order_id END) AS overdue_orders_30,
       CAST(sum(r.oc) AS DOUBLE) / 100 AS outstanding,
       CAST(sum(CASE WHEN r.days_overdue >= 30 THEN r.oc END) AS DOUBLE) / 100
         AS overdue_amount_30
FROM (SELECT * FROM loan_orders WHERE state >= 350 AND total_amount > 0
        AND NOT (user_id BETWEEN 3000000 AND 5000000)) o
JOIN (SELECT user_id, order_id, max(days_overdue) AS days_overdue,
             sum(outstanding_cents) AS oc FROM repayments GROUP BY 1, 2) r
  ON o.order_id = r.order_id
JOIN user_regions g ON g.region_user_id = o.user_id
GROUP BY 1, 2, 3
"""

DELINQUENCY_BY_SEGMENT_SQL = f"""
SELECT p.segment, count(*) AS users,
       count(*) FILTER (WHERE r.oc > 0) AS active_borrowers,
       count(*) FILTER (WHERE r.days_overdue >= 1) AS overdue_users_1,
       count(*) FILTER (WHERE r.days_overdue >= 7) AS overdue_users_7,
       count(*) FILTER (WHERE r.days_overdue >= 30) AS overdue_users_30,
       count(*) FILTER (WHERE r.days_overdue >= 180) AS overdue_users_180,
       CAST(sum(r.oc) AS DOUBLE) / 100 AS outstanding,
       CAST(sum(CASE WHEN r.days_overdue >= 30 THEN r.oc END) AS DOUBLE) / 100
         AS overdue_amount_30
FROM (SELECT DISTINCT {_SEGMENT_SQL} AS segment, user_id FROM user_profiles
      WHERE user_id IS NOT NULL) p
JOIN {_USER_ROLLUP_SQL} r ON p.user_id = r.user_id
GROUP BY 1
"""

DELINQUENCY_BY_MANAGER_SQL = f"""
SELECT l.manager_id, count(DISTINCT l.user_id) AS users,
       count(*) FILTER (WHERE r.oc > 0) AS active_borrowers,
       count(*) FILTER (WHERE r.days_overdue >= 30) AS overdue_users_30,
       CAST(sum(r.oc) AS DOUBLE) / 100 AS outstanding,
       CAST(sum(CASE WHEN r.days_overdue >= 30 THEN r.oc END) AS DOUBLE) / 100
         AS overdue_amount_30,
       CAST(count(*) FILTER (WHERE r.days_overdue >= 30) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE r.oc > 0), 0) AS overdue_rate_30
FROM (SELECT DISTINCT manager_id, user_id FROM user_managers WHERE manager_id IS NOT NULL) l
LEFT JOIN {_USER_ROLLUP_SQL} r ON l.user_id = r.user_id
GROUP BY 1
"""

TOP_OVERDUE_MANAGERS_SQL = f"""
WITH d AS ({DELINQUENCY_BY_MANAGER_SQL}),
t AS (SELECT *, row_number() OVER (ORDER BY overdue_amount_30 DESC NULLS LAST,
                                   manager_id) AS rnk FROM d)
SELECT CAST(rnk AS INTEGER) AS rank, t.manager_id, n.manager_name, overdue_amount_30,
       overdue_users_30
FROM t LEFT JOIN (SELECT manager_id, min(manager_name) AS manager_name FROM managers
                  GROUP BY 1) n ON t.manager_id = n.manager_id
WHERE rnk <= 20 ORDER BY rnk
"""

APPROVAL_FUNNEL_DAILY_SQL = """
SELECT CAST(created_at AS DATE) AS day, sub_business_type, auth_channel,
       count(DISTINCT application_id) AS applications,
       count(DISTINCT user_id) AS applicants,
       count(DISTINCT CASE WHEN state = 350 THEN application_id END) AS approvals,
       count(DISTINCT CASE WHEN state >= 350 THEN application_id END) AS approved_any,
       count(DISTINCT CASE WHEN state = 350 THEN application_id END)
         / count(DISTINCT application_id) AS approval_rate
FROM credit_applications GROUP BY 1, 2, 3
"""

SNAPSHOT_DAY_CHANGE_SQL = """
WITH s AS (SELECT DISTINCT * FROM order_snapshots
           WHERE snapshot_date IN (DATE '2018-12-14', DATE '2018-12-15')
             AND user_id IS NOT NULL),
u AS (SELECT user_id,
             CAST(sum(CASE WHEN snapshot_date = DATE '2018-12-14' THEN outstanding_cents END)
                  AS DOUBLE) / 100 AS outstanding_prev,
             CAST(sum(CASE WHEN snapshot_date = DATE '2018-12-15' THEN outstanding_cents END)
                  AS DOUBLE) / 100 AS outstanding_day
      FROM s GROUP BY 1)
SELECT user_id, outstanding_prev, outstanding_day,
       coalesce(outstanding_day, 0) - coalesce(outstanding_prev, 0) AS change FROM u
"""

_TRANSITIONS_SQL = f"""
(SELECT order_id, {_BUCKET_SQL.format(c='lp')} AS from_bucket,
        {_BUCKET_SQL.format(c='ld')} AS to_bucket, od, on_prev, on_day
 FROM (SELECT order_id,
              max(CASE WHEN snapshot_date = DATE '2018-12-14' THEN days_overdue END) AS lp,
              max(CASE WHEN snapshot_date = DATE '2018-12-15' THEN days_overdue END) AS ld,
              max(CASE WHEN snapshot_date = DATE '2018-12-15' THEN outstanding_cents END) AS od,
              count(*) FILTER (WHERE snapshot_date = DATE '2018-12-14') AS on_prev,
              count(*) FILTER (WHERE snapshot_date = DATE '2018-12-15') AS on_day
       FROM order_snapshots GROUP BY order_id) x)
"""

ROLL_RATE_MATRIX_SQL = f"""
WITH c AS (SELECT from_bucket, to_bucket, count(*) AS orders,
                  CAST(sum(od) AS DOUBLE) / 100 AS outstanding_to
           FROM {_TRANSITIONS_SQL} t WHERE on_prev > 0 AND on_day > 0 GROUP BY 1, 2)
SELECT from_bucket, to_bucket, orders,
       orders / sum(orders) OVER (PARTITION BY from_bucket) AS share, outstanding_to FROM c
"""

DPD_BUCKET_DISTRIBUTION_SQL = f"""
SELECT snapshot_date, {_BUCKET_SQL.format(c='days_overdue')} AS bucket,
       count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS users,
       CAST(sum(outstanding_cents) AS DOUBLE) / 100 AS outstanding
FROM (SELECT DISTINCT * FROM order_snapshots) s GROUP BY 1, 2
"""

VINTAGE_DELINQUENCY_SQL = """
WITH r AS (SELECT order_id,
                  max(CASE WHEN days_overdue >= 30 OR repaid_days_overdue >= 30 THEN 1 END) AS e,
                  sum(outstanding_cents) AS oc FROM repayments GROUP BY 1)
SELECT strftime(o.created_at, '%Y-%m') AS vintage, count(*) AS orders,
       CAST(sum(o.total_amount) AS DOUBLE) / 100 AS principal,
       count(r.e) AS ever_30_orders, count(r.e) / count(*) AS ever_30_rate,
       CAST(sum(r.oc) AS DOUBLE) / 100 AS outstanding
FROM loan_orders o LEFT JOIN r ON o.order_id = r.order_id
WHERE o.state >= 350 AND o.total_amount > 0
GROUP BY 1
"""

MULTI_LENDER_VS_OVERDUE_SQL = f"""
WITH t AS (SELECT user_id, regexp_extract(payload,
             '"id_num_fraud_apply_count_12mon","value":(-[0-9]+|[A-Za-z0-9|]+)', 1) AS tok
           FROM decision_logs WHERE scene = 231050 AND user_id IS NOT NULL),
m AS (SELECT user_id, max(CASE WHEN regexp_full_match(tok, '-?[0-9]+')
                               THEN TRY_CAST(tok AS BIGINT) END) AS ml
      FROM t GROUP BY 1 HAVING ml IS NOT NULL)
SELECT CASE WHEN ml <= 0 THEN 'none' WHEN ml <= 3 THEN '1-3' WHEN ml <= 6 THEN '4-6'
            WHEN ml <= 9 THEN '7-9' ELSE '10+' END AS band,
       count(*) AS users, count(*) FILTER (WHERE r.days_overdue >= 30) AS overdue_users_30,
       count(*) FILTER (WHERE r.days_overdue >= 30) / count(*) AS overdue_rate_30
FROM m JOIN {_USER_ROLLUP_SQL} r ON m.user_id = r.user_id
GROUP BY 1
"""

CREDIT_UTILISATION_BY_ORG_SQL = """
SELECT business, district, center, count(DISTINCT user_id) AS users,
       CAST(sum(used_credit_cents) AS DOUBLE) / 100 AS used_credit,
       CAST(sum(credit_limit_cents) AS DOUBLE) / 100 AS credit_limit,
       CAST(sum(used_credit_cents) AS DOUBLE) / nullif(sum(credit_limit_cents), 0)
         AS utilisation,
       count(DISTINCT CASE WHEN used_credit_cents > credit_limit_cents THEN user_id END)
         AS over_limit_users
FROM (SELECT DISTINCT * FROM user_profiles) p GROUP BY 1, 2, 3
"""

FIRST_LOAN_LAG_SQL = """
WITH b AS (SELECT user_id, min(base_auth_at) AS base_auth_at FROM credit_limits
           GROUP BY 1 HAVING min(base_auth_at) IS NOT NULL),
o AS (SELECT user_id, min(created_at) AS first_order_at FROM loan_orders
      WHERE state >= 350 GROUP BY 1)
SELECT b.user_id, base_auth_at, first_order_at,
       CAST(date_diff('day', CAST(base_auth_at AS DATE), CAST(first_order_at AS DATE))
            AS INTEGER) AS lag_days
FROM b JOIN o ON b.user_id = o.user_id
"""

APPLICATION_VELOCITY_SQL = """
WITH a AS (SELECT DISTINCT application_id, user_id, created_at FROM credit_applications
           WHERE user_id IS NOT NULL)
SELECT x.application_id, x.user_id, x.created_at, count(DISTINCT y.application_id) AS apps_30d
FROM a x JOIN a y ON x.user_id = y.user_id
 AND y.created_at <= x.created_at AND y.created_at > x.created_at - INTERVAL 30 DAY
GROUP BY 1, 2, 3
"""

DECISION_SCENE_DAILY_SQL = """
SELECT log_date, scene, count(*) AS rows, count(DISTINCT record_id) AS records,
       count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE payload IS NULL) AS null_payloads,
       count(*) FILTER (WHERE logged_at IS NOT NULL AND CAST(logged_at AS DATE) < log_date)
         AS late_rows
FROM decision_logs GROUP BY 1, 2
"""

LATE_LOG_ARRIVALS_SQL = """
SELECT log_date,
       count(*) FILTER (WHERE logged_at IS NOT NULL AND CAST(logged_at AS DATE) < log_date)
         AS late_rows,
       CAST(max(CASE WHEN logged_at IS NOT NULL AND CAST(logged_at AS DATE) < log_date
                     THEN date_diff('day', CAST(logged_at AS DATE), log_date) END) AS INTEGER)
         AS max_lag_days,
       count(*) FILTER (WHERE logged_at IS NOT NULL AND CAST(logged_at AS DATE) < log_date)
         / count(*) AS share
FROM (SELECT DISTINCT * FROM decision_logs) d GROUP BY 1
HAVING count(*) FILTER (WHERE logged_at IS NOT NULL AND CAST(logged_at AS DATE) < log_date) > 0
"""

TOP_DECISION_USERS_SQL = """
WITH u AS (SELECT user_id, count(*) AS rows FROM decision_logs
           WHERE user_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY rows DESC, user_id) AS rnk FROM u)
SELECT CAST(rnk AS INTEGER) AS rank, user_id, rows,
       rows / (SELECT count(*) FROM decision_logs) AS share
FROM r WHERE rnk <= 10 ORDER BY rnk
"""

RECEIVABLES_AGING_SQL = """
WITH r AS (SELECT r.*, o.product_id,
                  date_diff('day', r.due_date, DATE '2018-12-15') AS age
           FROM repayments r
           LEFT JOIN (SELECT DISTINCT order_id, product_id FROM loan_orders) o
             ON r.order_id = o.order_id
           WHERE r.outstanding_cents > 0)
SELECT product_id,
       CASE WHEN age <= 0 THEN 'not_due' WHEN age <= 30 THEN '1-30'
            WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
            WHEN age <= 180 THEN '91-180' ELSE '181+' END AS bucket,
       count(*) AS instalments, count(DISTINCT order_id) AS orders,
       CAST(sum(outstanding_cents) AS DOUBLE) / 100 AS outstanding
FROM r GROUP BY 1, 2
"""

MANAGER_TENURE_DELINQUENCY_SQL = f"""
SELECT CAST(year(m.hire_date) AS INTEGER) AS hire_year, m.employed,
       count(DISTINCT l.manager_id) AS managers,
       count(DISTINCT CASE WHEN r.oc > 0 THEN l.user_id END) AS borrowers,
       count(DISTINCT CASE WHEN r.days_overdue >= 30 THEN l.user_id END) AS overdue_users_30,
       CAST(count(DISTINCT CASE WHEN r.days_overdue >= 30 THEN l.user_id END) AS DOUBLE)
         / nullif(count(DISTINCT CASE WHEN r.oc > 0 THEN l.user_id END), 0) AS overdue_rate_30
FROM (SELECT DISTINCT manager_id, user_id FROM user_managers) l
JOIN managers m ON l.manager_id = m.manager_id
JOIN {_USER_ROLLUP_SQL} r ON l.user_id = r.user_id
GROUP BY 1, 2
"""

PAYLOAD_TOKEN_QUALITY_SQL = """
WITH t AS (SELECT scene, strftime(log_date, '%Y-%m') AS month, payload IS NULL AS np,
                  regexp_extract(payload,
                    '"id_num_fraud_apply_count_12mon","value":(-[0-9]+|[A-Za-z0-9|]+)', 1) AS tok
           FROM decision_logs)
SELECT scene, month, count(*) AS rows, count(*) FILTER (WHERE np) AS null_payload,
       count(*) FILTER (WHERE tok = '') AS empty,
       count(*) FILTER (WHERE regexp_full_match(tok, '-?[0-9]+')) AS numeric,
       count(*) FILTER (WHERE regexp_full_match(tok, '-?[0-9]+') AND tok LIKE '-%') AS negative,
       count(*) FILTER (WHERE tok <> '' AND NOT regexp_full_match(tok, '-?[0-9]+'))
         AS text_token
FROM t GROUP BY 1, 2
"""
