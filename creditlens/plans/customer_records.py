"""Records per customer and per application that reports can join without counting anyone twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens import policy
from creditlens.functions.columns import payload_token, segment_label, token_number, units
from creditlens.operators.measures import entity_measures
from creditlens.operators.scans import running_sums, sorted_ranges


TIMELINE_TABLE = "customer_timeline"


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """``(user_id, p)``: the profile row that counts of each user, as a struct.

    Of several rows it is the one with the latest authorisation date, then the largest by its columns
    in turn (NULL is lowest).
    """
    return profiles.groupBy("user_id").agg(F.max(F.struct(F.col("auth_date").alias("latest"), *profiles.columns)).alias("p"))


def customer_master(profiles: DataFrame, applications: DataFrame, orders: DataFrame,
                    repayments: DataFrame) -> DataFrame:
    """One row per customer found in any of the tables: profile, applications, orders and debt.

    Repeated applications, orders and instalments count once.

    Every table is rolled up to the customer first; the four roll-ups are then stacked and merged,
    so a customer with very many rows is one row before the last shuffle.
    """
    approved = F.col("state") >= policy.APPROVED_STATE
    profile = latest_profiles(profiles)
    applied = entity_measures(applications, ["user_id"], "application_id",
                              counts={"applications": None, "approved_applications": approved})
    booked = orders.distinct().groupBy("user_id").agg(
        F.count(F.when(approved & (F.col("total_amount") > 0), 1)).alias("orders"),
        F.min(F.when(approved & (F.col("total_amount") > 0), F.col("created_at"))).alias("first_order_at"))
    debt = repayments.distinct().groupBy("user_id").agg(
        F.sum("outstanding_cents").alias("outstanding_cents"), F.max("days_overdue").alias("days_overdue"))

    stacked = profile
    for part in (applied, booked, debt):
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    merged = stacked.where("user_id is not null").groupBy("user_id").agg(
        *[F.max(c).alias(c) for c in stacked.columns if c != "user_id"])
    return merged.select(
        "user_id",
        F.col("user_id").between(policy.TEST_USER_LO, policy.TEST_USER_HI).alias("test_account"),
        "p.manager_id", segment_label(F.col("p.user_type")).alias("segment"),
        "p.business", "p.district", "p.center",
        units(F.col("p.used_credit_cents")).alias("used_credit"),
        units(F.col("p.credit_limit_cents")).alias("credit_limit"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("applications", "approved_applications", "orders")],
        "first_order_at", units("outstanding_cents").alias("outstanding"), "days_overdue")


def application_context(applications: DataFrame, logs: DataFrame, orders: DataFrame,
                        repayments: DataFrame) -> DataFrame:
    """What was known of each applicant at the moment of the application: the latest twelve-month
    multi-lender count, and the numbers of earlier booked orders and of instalments that had
    already been thirty days late.

    All events of a user are put on one timeline. Running values are taken within each user and
    day, and those of earlier days come from one summary row per user and day, so a user with very
    many events is spread over as many tasks as there are days.
    """
    applications = applications.dropDuplicates(["application_id"]).select(
        "application_id", "user_id", "created_at", "state")
    number = token_number(payload_token("payload", policy.FEATURE_12MON))
    counts = logs.where((F.col("scene") == policy.MULTI_LENDER_SCENE) & F.col("logged_at").isNotNull()).select(
        "user_id", F.col("logged_at").alias("at"), F.lit(0).alias("place"), number.alias("number")).where(
        "number is not null").withColumn("known", F.struct("at", "number")).drop("number")
    # An instalment that is listed with several due dates was late once, from the earliest on.
    late = repayments.where("days_overdue >= 30 or repaid_days_overdue >= 30").groupBy(
        "user_id", "order_id", "installment_no").agg(F.min("due_date").alias("due_date")).select(
        "user_id", F.date_add("due_date", 30).cast("timestamp_ntz").alias("at"), F.lit(0).alias("place"),
        F.lit(1).alias("late"))
    # At the same time, log records and lateness come before an application, and orders after it.
    applied = applications.select("*", F.col("created_at").alias("at"), F.lit(1).alias("place"))
    booked = orders.where(F.col("state") >= policy.APPROVED_STATE).select(
        "user_id", F.col("created_at").alias("at"), F.lit(2).alias("place"), F.lit(1).alias("booked"))

    events = applied
    for part in (counts, late, booked):
        events = events.unionByName(part, allowMissingColumns=True)
    events = events.where("user_id is not null").withColumn("day", F.to_date("at"))
    so_far = Window.partitionBy("user_id", "day").orderBy("at", "place").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("user_id", "day").agg(
        F.max("known").alias("known"), F.sum("late").alias("late"), F.sum("booked").alias("booked")).select(
        "user_id", "day", F.max("known").over(before).alias("known_before"),
        F.sum("late").over(before).alias("late_before"), F.sum("booked").over(before).alias("booked_before"))
    found = events.select(
        "application_id", "user_id", "day", F.max("known").over(so_far).alias("known"),
        F.sum("late").over(so_far).alias("late"), F.sum("booked").over(so_far).alias("booked"),
    ).where("application_id is not null").join(days, ["user_id", "day"]).select(
        "application_id", F.coalesce("known", "known_before").alias("known"),
        *[(F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}_before", F.lit(0))).alias(c) for c in ("late", "booked")])
    return applications.join(found, "application_id", "left").select(
        "application_id", "user_id", "created_at", "state",
        F.col("known.at").alias("multi_lender_at"), F.col("known.number").alias("multi_lender_12mon"),
        F.coalesce("booked", F.lit(0)).cast("bigint").alias("prior_orders"),
        F.coalesce("late", F.lit(0)).cast("bigint").alias("prior_late_30"))


def customer_timeline(applications: DataFrame, limits: DataFrame, grants: DataFrame, logs: DataFrame,
                      orders: DataFrame, repayments: DataFrame) -> DataFrame:
    """Everything that happened to each customer, in one numbered sequence: applications, decisions,
    limits, grants, orders and missed due dates.

    Identical repeated rows of a table count once. Events are numbered over sorted ranges, so a
    customer with very many events is spread over several tasks.
    """
    def events(rows: DataFrame, event: str, at: Column, ref: str | None = None, code: str | None = None,
               cents: str | None = None) -> DataFrame:
        return rows.where("user_id is not null").distinct().select(
            "user_id", at.cast("timestamp_ntz").alias("event_at"), F.lit(event).alias("event"),
            (F.col(ref) if ref else F.lit(None)).cast("bigint").alias("ref_id"),
            (F.col(code) if code else F.lit(None)).cast("int").alias("code"),
            (units(cents) if cents else F.lit(None)).cast("double").alias("amount")).where("event_at is not null")

    missed = repayments.where("days_overdue >= 1 or repaid_days_overdue >= 1")
    timeline = events(applications, "application", F.col("created_at"), "application_id", "state")
    for part in (
        events(limits, "base_limit", F.col("base_auth_at"), cents="credit_limit_cents"),
        events(grants, "grant", F.col("auth_at"), cents="credit_limit_cents"),
        events(logs.withColumn("payload", F.sha2("payload", 256)), "decision", F.col("logged_at"), "record_id", "scene"),
        events(orders, "order", F.col("created_at"), "order_id", "state", "total_amount"),
        events(missed, "missed_due", F.date_add("due_date", 1), "order_id", "installment_no", "principal_cents"),
    ):
        timeline = timeline.unionByName(part)
    in_order = ["event_at", "event", "ref_id", "code", "amount"]
    numbered = running_sums(sorted_ranges(timeline, "user_id", *in_order), ["user_id"], in_order, event_no=F.lit(1))
    return numbered.select("user_id", "event_no", *in_order)


CUSTOMER_TIMELINE_SQL = """
WITH events AS (
  SELECT user_id, created_at AS event_at, 'application' AS event, application_id AS ref_id, state AS code, NULL AS cents
  FROM (SELECT DISTINCT * FROM credit_applications)
  UNION ALL SELECT user_id, base_auth_at, 'base_limit', NULL, NULL, credit_limit_cents FROM (SELECT DISTINCT * FROM credit_limits)
  UNION ALL SELECT user_id, auth_at, 'grant', NULL, NULL, credit_limit_cents FROM (SELECT DISTINCT * FROM credit_grants)
  UNION ALL SELECT user_id, logged_at, 'decision', record_id, scene, NULL FROM (SELECT DISTINCT * FROM decision_logs)
  UNION ALL SELECT user_id, created_at, 'order', order_id, state, total_amount FROM (SELECT DISTINCT * FROM loan_orders)
  UNION ALL SELECT user_id, due_date + INTERVAL 1 DAY, 'missed_due', order_id, installment_no, principal_cents
  FROM (SELECT DISTINCT * FROM repayments) WHERE days_overdue >= 1 OR repaid_days_overdue >= 1)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY event_at, event, ref_id NULLS FIRST, code NULLS FIRST,
                                   cents NULLS FIRST) AS event_no,
       event_at, event, ref_id, code, CAST(cents AS DOUBLE) / 100 AS amount
FROM events WHERE user_id IS NOT NULL AND event_at IS NOT NULL
"""
