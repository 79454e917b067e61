"""Customer records, histories and reconciliation on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helpers import frame, plain

from creditlens.operators.enrich import product_order_detail
from creditlens.plans import customer_records, history, products
from creditlens.sources.store import replace_table

D, TS = dt.date, dt.datetime


def test_customer_master_takes_one_profile_and_counts_once(spark):
    profiles = frame(spark, "user_profiles", [
        dict(user_id=1, manager_id=9, auth_date=D(2018, 1, 1), user_type=220),
        dict(user_id=1, manager_id=5, auth_date=D(2018, 2, 1), user_type=999, used_credit_cents=150),
        dict(user_id=1, manager_id=None, auth_date=D(2018, 2, 1), user_type=220)])
    apps = frame(spark, "credit_applications", [
        dict(application_id=1, user_id=1, state=350), dict(application_id=1, user_id=1, state=350),
        dict(application_id=2, user_id=1, state=None), dict(application_id=3, user_id=3_000_000, state=300),
        dict(application_id=4, user_id=None, state=350)])
    orders = frame(spark, "loan_orders", [
        dict(order_id=1, user_id=2, state=350, total_amount=0, created_at=TS(2018, 1, 1)),
        *[dict(order_id=2, user_id=2, state=360, total_amount=5, created_at=TS(2018, 3, 1))] * 2])  # a repeated row
    rep = dict(user_id=2, order_id=2, installment_no=1, outstanding_cents=250, days_overdue=3)
    reps = frame(spark, "repayments", [rep, rep, dict(rep, installment_no=2, days_overdue=None)])
    got = {r.user_id: r for r in customer_records.customer_master(profiles, apps, orders, reps).collect()}
    assert set(got) == {1, 2, 3_000_000}
    assert (got[1].manager_id, got[1].segment, got[1].used_credit, got[1].applications,
            got[1].approved_applications, got[1].orders, got[1].outstanding) == (5, None, 1.5, 2, 1, 0, None)
    assert tuple(got[2])[9:] == (0, 0, 1, TS(2018, 3, 1), 5.0, 3)
    assert got[3_000_000].test_account and not got[1].test_account


def test_application_context_sees_only_what_came_before(spark):
    at = TS(2018, 5, 10, 12)

    def log(when, value, user=1):
        return dict(record_id=1, user_id=user, scene=231050, logged_at=when,
                    payload='[{"name":"id_num_fraud_apply_count_12mon","value":' + value + "}]")
    apps = frame(spark, "credit_applications", [
        dict(application_id=1, user_id=1, created_at=at, state=350), dict(application_id=1, user_id=1, created_at=at, state=350),
        dict(application_id=2, user_id=1, created_at=TS(2018, 5, 12), state=300),
        dict(application_id=3, user_id=None, created_at=at), dict(application_id=4, user_id=2, created_at=at)])
    logs = frame(spark, "decision_logs", [
        log(TS(2018, 5, 1), "9"), log(at, "-1"), log(at, "-3"), log(at, "null"), log(TS(2018, 5, 10, 13), "7"),
        log(None, "8"), log(at, "99999999999999999999"), log(at, "4", None)])
    orders = frame(spark, "loan_orders", [dict(order_id=i, user_id=1, state=s, created_at=t) for i, s, t in (
        (1, 350, TS(2018, 4, 1)), (2, 350, at), (3, 300, TS(2018, 4, 1)))])
    late = dict(user_id=1, order_id=1, installment_no=1, due_date=D(2018, 4, 10), repaid_days_overdue=30)
    reps = frame(spark, "repayments", [late, late, dict(late, due_date=D(2018, 4, 9)), dict(late, installment_no=2, due_date=D(2018, 4, 11)),
                                       dict(late, installment_no=3, repaid_days_overdue=29)])
    got = {r.application_id: tuple(r)[4:] for r in
           customer_records.application_context(apps, logs, orders, reps).collect()}
    assert got == {1: (at, -1, 1, 1), 2: (TS(2018, 5, 10, 13), 7, 2, 2), 3: (None, None, 0, 0), 4: (None, None, 0, 0)}


def _snapshots(spark):
    def row(order, day, **other):
        return dict(dict(order_id=order, user_id=1, snapshot_date=D(2018, 12, day), account_date=D(2018, 1, 1),
                         principal_cents=100, outstanding_cents=50, days_overdue=day), **other)
    return frame(spark, "order_snapshots", [
        row(1, 7), row(1, 7), row(1, 9), row(1, 10), row(1, 11, outstanding_cents=None),  # no snapshot on the 8th
        row(2, 7), row(2, 10), row(2, 11), row(3, 9), row(3, 10, outstanding_cents=40), row(3, 11)])


def test_order_history_periods(spark):
    got = [(o, a.day, b.day, now) for o, a, b, now, *_ in plain(history.order_history(_snapshots(spark)))]
    assert sorted(got) == [(1, 7, 10, False), (1, 11, 11, True), (2, 7, 7, False), (2, 10, 11, True),
                           (3, 9, 9, False), (3, 10, 10, False), (3, 11, 11, True)]


def test_days_added_to_stored_order_history_equal_a_rebuild(spark):
    snapshots = _snapshots(spark)
    replace_table(history.order_history(snapshots.where(F.col("snapshot_date") <= D(2018, 12, 9))), "order_history_days")
    for day in (10, 10, 11, 9, 12):  # twice, earlier, and one without rows
        history.add_snapshot_day(spark, snapshots, D(2018, 12, day), "order_history_days")
    assert plain(spark.table("order_history_days")) == plain(history.order_history(snapshots))


def test_delinquency_history_follows_instalments(spark):
    owed = dict(order_id=1, created_at=TS(2018, 10, 31, 9), due_date=D(2018, 11, 30), principal_cents=1000)
    reps = frame(spark, "repayments", [
        dict(owed, installment_no=1, outstanding_cents=0, repaid_days_overdue=1),  # repaid on 1 December
        dict(owed, installment_no=1, outstanding_cents=0, repaid_days_overdue=1),
        dict(owed, installment_no=2, outstanding_cents=1, due_date=D(2018, 12, 8)),
        dict(owed, order_id=7, installment_no=1, due_date=D(2019, 1, 30)),  # repaid early, on an unknown day
        dict(owed, order_id=8, installment_no=1, outstanding_cents=5, created_at=TS(2018, 12, 16))])
    orders = frame(spark, "loan_orders", [dict(order_id=1, product_id=3)] * 2)  # a repeated row
    got = {(r.report_day, r.product_id): tuple(r)[2:] for r in
           history.delinquency_history(reps, orders, D(2018, 12, 15)).collect()}
    assert got == {
        (D(2018, 10, 31), 3): (1, 0, 0, 0, 20.0, None, None, None), (D(2018, 11, 30), 3): (1, 0, 0, 0, 20.0, None, None, None),
        (D(2018, 12, 15), 3): (1, 1, 1, 0, 10.0, 10.0, 10.0, None),
        (D(2018, 10, 31), None): (1, 0, 0, 0, 10.0, None, None, None), (D(2018, 11, 30), None): (1, 0, 0, 0, 10.0, None, None, None)}


def test_reconciliation_names_every_difference(spark):
    day = D(2018, 12, 15)
    snaps = frame(spark, "order_snapshots", [dict(order_id=o, snapshot_date=day, outstanding_cents=c, days_overdue=n)
                                             for o, c, n in ((1, 100, 0), (1, 100, 0), (2, 100, 5), (3, 100, 0), (4, None, 2))])
    reps = frame(spark, "repayments", [dict(order_id=o, installment_no=i, outstanding_cents=c, days_overdue=n) for o, i, c, n in (
        (1, 1, 60, 0), (1, 2, 40, 0), (1, 2, 40, 0), (2, 1, 90, 4), (4, 1, 7, None), (5, 1, 1, 0), (5, 2, None, 0), (6, 1, 0, 0))])
    assert plain(history.balance_reconciliation(snaps, reps, day)) == [
        (2, "balance", 1.0, 0.9, 5, 4), (2, "lateness", 1.0, 0.9, 5, 4), (3, "missing_instalments", 1.0, None, 0, None),
        (5, "missing_snapshot", None, None, None, 0)]


def test_delinquency_by_region_counts_an_order_in_each_region(spark):
    when = TS(2018, 4, 3)
    orders = frame(spark, "loan_orders", [dict(order_id=1, user_id=1, created_at=when, total_amount=1, state=350, product_id=202013)])
    reps = frame(spark, "repayments", [dict(user_id=1, order_id=1, created_at=when, principal_cents=100, outstanding_cents=50, days_overdue=7)])
    regions = frame(spark, "user_regions", [dict(region_user_id=1, business="b", district="d", center=c) for c in ("c", "c ")])
    got = plain(products.product_delinquency_by_region(product_order_detail(orders, reps, regions)))
    assert got == [(when.date(), "b", "d", c, 1, 1, 1, 1, 0, 1.0, 0.5, 0.5, 0.5, None) for c in ("c ", "c")]
