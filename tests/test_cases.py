"""Hand-worked cases for boundaries, NULLs and the reports' documented quirks.

All inputs are small rows built here; ids, amounts and payloads are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditlens.functions.columns import (
    payload_token,
    percent_label,
    reclassify_product,
    segment_label,
)
from creditlens.operators.cohorts import approved_applicants, exclude_test_users
from creditlens.operators.enrich import attach_manager, product_order_detail
from creditlens.operators.measures import entity_measures
from creditlens.operators.rollups import repayment_rollup, snapshot_rollup
from creditlens.plans import  multilender, products, quality
from creditlens.sources.schemas import SCHEMAS

D = dt.date
TS = dt.datetime
NOW = TS(2018, 12, 15, 9, 0, 0)


def frame(spark, table, rows):
    """Rows given as dicts of the columns that matter; the rest are NULL."""
    schema = SCHEMAS[table]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def test_exclude_test_users(spark):
    df = spark.createDataFrame([(2999999,), (3000000,), (5000000,), (5000001,), (None,)],
                               "user_id bigint")
    got = sorted(r[0] for r in exclude_test_users(df).collect())
    assert got == [2999999, 5000001]


def test_approved_applicants_mixes_rows(spark):
    apps = frame(spark, "credit_applications", [
        dict(application_id=1, user_id=7, created_at=TS(2018, 1, 1), sub_business_type=4040,
             state=350, credit_type=10),
        dict(application_id=2, user_id=7, created_at=TS(2018, 3, 1), sub_business_type=4046,
             state=360, credit_type=20),
        dict(application_id=2, user_id=7, created_at=TS(2018, 3, 1), sub_business_type=4046,
             state=360, credit_type=20),
        dict(application_id=3, user_id=8, created_at=TS(2018, 1, 1), sub_business_type=None,
             state=350, credit_type=10),
        dict(application_id=4, user_id=9, created_at=TS(2018, 12, 10, 9), sub_business_type=4040,
             state=350, credit_type=10),
    ])
    got = approved_applicants(apps).collect()
    assert [(r.user_id, r.sub_business_type, r.first_created_at) for r in got] == [
        (7, 4046, TS(2018, 1, 1))]


def test_reclassify_product(spark):
    rows = [(4043, TS(2018, 1, 15), TS(2018, 1, 1)), (4043, TS(2018, 1, 16), TS(2018, 1, 1)),
            (4043, TS(2017, 12, 31), TS(2018, 1, 1)), (4043, TS(2018, 1, 1), None),
            (4046, TS(2018, 1, 2), TS(2018, 1, 1))]
    df = spark.createDataFrame(rows, "s int, a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(reclassify_product(F.col("s"), F.col("a"), F.col("b")))
           .collect()]
    assert got == [4041, 4043, 4041, 4043, 4046]


def test_segment_label(spark):
    df = spark.createDataFrame([(3,), (240,), (230,), (200,), (999,), (None,)], "t int")
    got = [r[0] for r in df.select(segment_label("t")).collect()]
    assert got == ["student", "vocational", "worker", "cash_advance", None, None]


def test_percent_label(spark):
    df = spark.createDataFrame([(1, 8), (1, 1), (201, 20000), (1, 0), (None, 5)],
                               "n bigint, d bigint")
    got = [r[0] for r in df.select(percent_label(F.col("n"), F.col("d"))).collect()]
    assert got == ["12.5%", "100.0%", "1.01%", None, None]


def test_payload_token(spark):
    # Made-up risk-engine payloads.
    def payload(v):
        return '[{"name":"id_num_fraud_apply_count_12mon","value":' + v + "}]"
    rows = [(payload("7"),), (payload("-1"),), (payload("3.5"),), (payload("null"),),
            (payload('"3"'),), (None,),
            ('[{"name":"prev_id_num_fraud_apply_count_12mon","value":5}]',),
            ('[{"name":"id_num_fraud_apply_count_12mon", "value": 5}]',),
            ('[{"name":"x","value":1},{"name":"id_num_fraud_apply_count_12mon","value":a|b9}]',)]
    df = spark.createDataFrame(rows, "p string")
    got = [r[0] for r in df.select(payload_token("p", "id_num_fraud_apply_count_12mon"))
           .collect()]
    assert got == ["7", "-1", "3", "null", "", None, "", "", "a|b9"]


def test_rollup_and_buckets(spark):
    reps = frame(spark, "repayments", [
        dict(user_id=1, order_id=10, installment_no=1, created_at=TS(2018, 1, 1),
             due_date=D(2018, 2, 1), principal_cents=10000, outstanding_cents=10000,
             days_overdue=30),
        dict(user_id=1, order_id=11, installment_no=1, created_at=TS(2018, 1, 1),
             due_date=D(2018, 2, 1), principal_cents=5000, outstanding_cents=5000,
             days_overdue=0),
    ])
    r = repayment_rollup(reps, ["user_id"])
    late = F.col("days_overdue")
    out = F.col("outstanding_cents")
    got = entity_measures(
        r, [], "user_id",
        counts={"overdue_users_30": late >= 30, "overdue_users_180": late >= 180},
        sums={"a30": F.when(late >= 30, out), "a180": F.when(late >= 180, out)},
    ).collect()[0]
    assert got.overdue_users_30 == 1 and got.overdue_users_180 == 0
    assert got.a30 == 15000 and got.a180 is None


def test_snapshot_rollup_splits(spark):
    snaps = frame(spark, "order_snapshots", [
        dict(order_id=1, user_id=1, snapshot_date=D(2018, 12, 15), account_date=D(2018, 1, 1),
             order_type=250, principal_cents=100),
        dict(order_id=2, user_id=1, snapshot_date=D(2018, 12, 15), account_date=D(2018, 1, 1),
             order_type=100, principal_cents=200),
        dict(order_id=3, user_id=1, snapshot_date=D(2018, 12, 15), account_date=D(2018, 1, 1),
             order_type=None, principal_cents=400),
    ])
    r = snapshot_rollup(snaps, D(2018, 12, 15)).collect()[0]
    assert (r.principal_cents, r.principal_special_cents, r.principal_general_cents) == (
        700, 100, 200)


def test_attach_manager_keeps_unknown(spark):
    df = spark.createDataFrame([(1, 42)], "user_id bigint, manager_id bigint")
    mgrs = frame(spark, "managers", [dict(manager_id=7, manager_name="M", department="D",
                                          district="X", center="C")])
    r = attach_manager(df, mgrs).collect()[0]
    assert r.manager_id == 42 and r.manager_name is None and r.manager_department is None


def test_orphans_of_every_check(spark):
    tables = {name: frame(spark, name, []) for name in SCHEMAS}
    rep = dict(user_id=1, created_at=TS(2018, 1, 1))
    tables |= {
        "loan_orders": frame(spark, "loan_orders", [dict(order_id=1, user_id=1), dict(order_id=2, user_id=9), dict(order_id=3)]),
        "repayments": frame(spark, "repayments", [dict(rep, order_id=o) for o in (1, 7, 7, 8, None)]),
        "order_snapshots": frame(spark, "order_snapshots", [dict(order_id=2)]),
        "user_profiles": frame(spark, "user_profiles", [dict(user_id=1, manager_id=m) for m in (0, 5, 6, 6)]),
        "user_managers": frame(spark, "user_managers", [dict(user_id=1, manager_id=m) for m in (0, 5, None)]),
        "managers": frame(spark, "managers", [dict(manager_id=5)] * 2)}
    got = {r.check_name: tuple(r)[1:] for r in quality.orphan_check(tables).collect()}
    assert got == {"repayment_order": (4, 3, 2), "snapshot_order": (1, 0, 0), "profile_manager": (3, 2, 1),
                   "link_manager": (2, 1, 1), "order_user": (2, 1, 1), "log_user": (0, 0, 0)}


def _risk_inputs(spark):
    profiles = frame(spark, "user_profiles", [
        dict(user_id=u, manager_id=1, user_type=220, base_auth_at=TS(2018, 1, 1),
             base_auth_date=D(2018, 1, 1), used_credit_cents=100, credit_limit_cents=1000,
             business="b", district="d", center="c") for u in (1, 2, 3)])
    apps = frame(spark, "credit_applications", [
        dict(application_id=i, user_id=u, created_at=TS(2018, 2, 1), business_type=40,
             state=350, credit_type=10) for i, u in ((1, 1), (2, 1), (3, 2), (4, 3))])
    reps = frame(spark, "repayments", [
        dict(user_id=1, order_id=1, installment_no=1, created_at=TS(2018, 2, 2),
             due_date=D(2018, 3, 2), principal_cents=10000, outstanding_cents=10000,
             days_overdue=0),
        dict(user_id=2, order_id=2, installment_no=1, created_at=TS(2018, 2, 2),
             due_date=D(2018, 3, 2), principal_cents=10000, outstanding_cents=0,
             days_overdue=0)])
    managers = frame(spark, "managers", [dict(manager_id=1, manager_name="M", department="D",
                                              district="X", center="C")])
    return profiles, apps, reps, managers


def _orders(spark, rows):
    orders = frame(spark, "loan_orders", [
        dict(order_id=o, user_id=u, created_at=ts, total_amount=100, state=350,
             product_id=202013) for o, u, ts in rows])
    reps = frame(spark, "repayments", [
        dict(user_id=u, order_id=o, installment_no=1, created_at=ts, due_date=ts.date(),
             principal_cents=100, outstanding_cents=100, days_overdue=0) for o, u, ts in rows])
    return orders, reps


def test_orders_until_midnight(spark):
    orders, reps = _orders(spark, [(1, 1, TS(2018, 7, 31, 0)), (2, 1, TS(2018, 7, 31, 9))])
    regions = spark.createDataFrame([(1, "b", "d", "c")],
                                    "region_user_id bigint, business string, district string, "
                                    "center string")
    got = [r.order_id for r in products.product_orders_by_region(orders, reps, regions)
           .collect()]
    assert got == [1]
    whole = sorted(r.order_id for r in products.product_orders_by_region(
        orders, reps, regions, whole_end_day=True).collect())
    assert whole == [1, 2]


def test_monthly_volume_text_order(spark):
    orders, reps = _orders(spark, [(1, 1, TS(2018, 4, 3)), (2, 1, TS(2018, 10, 3))])
    regions = spark.createDataFrame([(1, "b", "d", "c")],
                                    "region_user_id bigint, business string, district string, "
                                    "center string")
    detail = product_order_detail(orders, reps, regions)
    assert [r.month for r in products.product_monthly_volume(detail).collect()] == [
        "2018-10", "2018-4"]


def test_product_delinquency_counts_region_repeats_and_empty(spark):
    orders, reps = _orders(spark, [(1, 1, TS(2018, 4, 3))])
    regions = spark.createDataFrame([(1, "b", "d", "c1"), (1, "b", "d", "c2")],
                                    "region_user_id bigint, business string, district string, "
                                    "center string")
    r = products.product_delinquency(product_order_detail(orders, reps, regions)).collect()[0]
    assert r.orders == 2
    empty = products.product_delinquency(
        product_order_detail(orders.limit(0), reps, regions)).collect()
    assert len(empty) == 1 and all(v is None for v in empty[0])


def _logs(spark, tokens):
    # Made-up decision-log rows.
    return frame(spark, "decision_logs", [
        dict(record_id=i, user_id=u, log_date=day, scene=231050,
             payload='[{"name":"id_num_fraud_apply_count_3mon","value":' + t
             + '},{"name":"id_num_fraud_apply_count_12mon","value":' + t + "}]")
        for i, (u, day, t) in enumerate(tokens)])


def test_multi_lender_text_max(spark):
    logs = _logs(spark, [(1, D(2017, 11, 5), "9"), (1, D(2017, 11, 6), "10")])
    assert multilender.multi_lender_by_user(logs).collect()[0].value == "9"
    assert multilender.multi_lender_by_user(logs, numeric_max=True).collect()[0].value == "10"


def test_multi_lender_monthly_bands(spark):
    logs = _logs(spark, [(1, D(2018, 5, 1), "0"), (2, D(2018, 5, 1), "4"),
                         (3, D(2018, 5, 1), "-1"), (4, D(2018, 5, 1), "null")])
    r = multilender.multi_lender_monthly(logs, NOW).collect()[0]
    assert (r.month, r.users, r.total, r.average, r.band_0, r.band_4_6) == (
        "2018-5", 2, 3, 1.5, 1, 1)


def test_overdue_thresholds_nest(spark, sf001):
    from creditlens import runs
    for r in runs.manager_risk_build(spark, sf001).collect():
        assert r.overdue_users_180 <= r.overdue_users_30 <= r.overdue_users_7 \
            <= r.overdue_users_1 <= r.approved_users


def test_ordered_reports(spark, sf001):
    from creditlens import runs
    days = [r.day for r in runs.weekly_funnel(spark, sf001).collect()]
    assert days == sorted(days)
    months = [r.month for r in runs.multi_lender_monthly(spark, sf001).collect()]
    assert months == sorted(months)
    days = [r.day for r in runs.product_orders_by_region(spark, sf001).collect()]
    assert days == sorted(days)
    months = [r.month for r in runs.product_monthly_volume(spark, sf001).collect()]
    assert months == sorted(months)


def test_bands_sum_to_users(spark, sf001):
    from creditlens import runs
    for r in runs.multi_lender_monthly(spark, sf001).collect():
        assert r.band_0 + r.band_1_3 + r.band_4_6 + r.band_7_9 + r.band_10_plus == r.users


def test_export_has_table_rows(spark, sf001):
    from creditlens import runs
    built = runs.manager_risk_build(spark, sf001).count()
    assert runs.manager_risk_export(spark, sf001).count() == built


def test_volume_sums_to_delinquency_principal(spark, sf001):
    from creditlens import runs
    total = sum(r.principal for r in runs.product_monthly_volume(spark, sf001).collect())
    assert round(total) == pytest.approx(runs.product_delinquency(spark, sf001).collect()[0]
                                         .principal, abs=1)


def test_stored_list_users_within_export(spark, sf001):
    from creditlens import runs
    stored = {r.user_id for r in runs.overdue_customers_build(spark, sf001).collect()}
    export = {r.user_id for r in runs.overdue_customers_export(spark, sf001).collect()}
    assert stored <= export


def test_dedup_keeps_distinct_counts(spark, sf001):
    from creditlens import runs
    key = ["business", "district", "center", "company_group", "company", "area", "segment",
           "manager_id", "manager_name", "employed", "manager_department", "manager_district",
           "manager_center", "base_auth_date"]
    counts = ["approved_users", "active_borrowers", "overdue_users_1", "overdue_users_30"]
    full = {tuple(r[k] for k in key): tuple(r[c] for c in counts)
            for r in runs.manager_risk_build(spark, sf001).collect()}
    dedup = {tuple(r[k] for k in key): tuple(r[c] for c in counts)
             for r in runs.manager_risk_dedup(spark, sf001).collect()}
    assert full == dedup
