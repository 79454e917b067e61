"""Handover of customers, timelines, loss allowance and feature power on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import uuid
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import frame, plain

from creditlens import runs
from creditlens.operators.scans import running_max, sorted_ranges
from creditlens.plans import customer_records, features, handover, history
from creditlens.sources.tables import SourceTables

D, TS = dt.date, dt.datetime


def loads_after(links, staff):
    """Distinct customers per employed manager."""
    return Counter(m for _, m in {(u, m) for u, m in links if m in staff and u is not None and not 3_000_000 <= u <= 5_000_000})


def check_handover(moves, before, after, staff):
    """Each law of a handover, for `staff` as manager to center and links as (user, manager) pairs."""
    served = {u for u, m in before if m in staff}
    waiting = {u for u, _ in before if u is not None and not 3_000_000 <= u <= 5_000_000} - served
    assert sorted(u for u, _, _ in moves) == sorted(waiting)
    given = {u: m for u, _, m in moves if m is not None}
    assert all(staff[m] == c if m else c not in staff.values() for _, c, m in moves)
    assert Counter(after) == Counter([x for x in before if x[0] not in given]) + Counter(given.items())
    loads, centers = loads_after(after, staff), defaultdict(list)
    for m, c in staff.items():
        centers[c].append(m)
    for m in set(given.values()):
        assert loads[m] <= 1 + min(loads[x] for x in centers[staff[m]])


@pytest.mark.parametrize("block", [3, handover.BLOCK])
def test_customers_are_spread_evenly(spark, monkeypatch, block):
    monkeypatch.setattr(handover, "BLOCK", block)
    rng = random.Random(block)
    staff = {m: "big" if m < 8 else f"c{m % 3}" for m in range(1, 15)}
    managers = [dict(manager_id=m, employed=1, center=f" {c} ") for m, c in staff.items()]
    managers += [dict(manager_id=1, employed=1, center="large"), dict(manager_id=2, employed=0, center="a"),
                 dict(manager_id=50, employed=0, center="big"), dict(manager_id=51, center="big")]
    links = [(u, rng.choice([1, 1, 1, 2, 3, 9, 50, 51, 99, None, 50, 50])) for u in range(400) for _ in range(rng.choice([1, 1, 2]))]
    links += [(3_000_001, 50), (3_000_002, 3), (None, 50), (7, 50), (7, 50)]
    homes = {u: rng.choice(["big"] * 6 + ["c0", "c1", "nobody", None]) for u in range(380)}
    profiles = [dict(user_id=u, center=c and f"{c} ", auth_date=D(2018, 2, 1)) for u, c in homes.items()]
    profiles += [dict(user_id=u, center="c2", auth_date=D(2018, 1, 1)) for u in range(0, 380, 7)]
    name = f"links_{uuid.uuid4().hex}"
    args = frame(spark, "managers", managers), frame(spark, "user_profiles", profiles)
    moves = [tuple(r) for r in handover.reassign_customers(
        frame(spark, "user_managers", [dict(user_id=u, manager_id=m) for u, m in links]), *args, name).collect()]
    after = [tuple(r) for r in spark.table(name).collect()]
    check_handover(moves, links, after, staff)
    again = [tuple(r) for r in handover.reassign_customers(spark.table(name), *args, name).collect()]
    assert sorted(again, key=str) == sorted([m for m in moves if m[2] is None], key=str)
    assert Counter(tuple(r) for r in spark.table(name).collect()) == Counter(after)


def test_handover_of_all_links(spark, sf001):
    t = SourceTables(spark, sf001)
    moves = [tuple(r) for r in runs.reassign_customers(spark, sf001).collect()]
    staff = {r[0]: r[1] for r in t.managers.where("employed = 1").groupBy("manager_id").agg(F.min(F.trim("center"))).collect()}
    check_handover(moves, [(r.user_id, r.manager_id) for r in t.user_managers.collect()],
                   [tuple(r) for r in spark.table(handover.LINKS_TABLE).collect()], staff)
    assert [tuple(r) for r in runs.reassign_customers(spark, sf001).orderBy("user_id").collect()] == sorted(moves)


def test_handover_without_links(spark):
    empty = [frame(spark, t, []) for t in ("user_managers", "managers", "user_profiles")]
    assert handover.handed_over(*empty).count() == 0


def test_running_max_carries_the_latest_value(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows are one range
    rows = [(1, t, t if t % 97 == 5 else None) for t in range(600)] + [(2, 3, None), (2, 9, 1)]
    ranges = sorted_ranges(spark.createDataFrame(rows, "g int, at int, v int").repartition(5), "g", "at")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert ranges.select("part").distinct().count() > 1
    got = {(r.g, r["at"]): r.latest for r in running_max(ranges, ["g"], ["at"], latest=F.col("v")).collect()}
    assert got == {(1, t): None if t < 5 else t - (t - 5) % 97 for t in range(600)} | {(2, 3): None, (2, 9): 1}


def test_timeline_numbers_events_of_all_tables(spark):
    at = TS(2018, 5, 2)
    got = customer_records.customer_timeline(
        frame(spark, "credit_applications", [dict(application_id=5, user_id=1, created_at=at, state=350)] * 2),
        frame(spark, "credit_limits", [dict(user_id=1, base_auth_at=at, credit_limit_cents=250), dict(user_id=1)]),
        frame(spark, "credit_grants", [dict(user_id=1, auth_at=at, credit_limit_cents=None), dict(user_id=None, auth_at=at)]),
        frame(spark, "decision_logs", [dict(record_id=8, user_id=1, logged_at=at, scene=3, payload=p) for p in ("a", "a", "b")]),
        frame(spark, "loan_orders", [dict(order_id=2, user_id=3_500_000, created_at=at, state=100, total_amount=0)]),
        frame(spark, "repayments", [dict(order_id=2, user_id=1, installment_no=n, due_date=D(2018, 5, 1), principal_cents=100,
                                         days_overdue=a, repaid_days_overdue=b) for n, a, b in ((2, None, 1), (1, 4, 0), (3, 0, 0))]))
    assert plain(got) == sorted([
        (1, 1, at, "application", 5, 350, None), (1, 2, at, "base_limit", None, None, 2.5), (1, 3, at, "decision", 8, 3, None),
        (1, 4, at, "decision", 8, 3, None), (1, 5, at, "grant", None, None, None), (1, 6, at, "missed_due", 2, 1, 1.0),
        (1, 7, at, "missed_due", 2, 2, 1.0), (3_500_000, 1, at, "order", 2, 100, 0.0)], key=str)


def test_loss_allowance_multiplies_flow_rates(spark):
    # Order 1 owes 100 and is never paid: due on 1 October, it is 30 days late at the end of October and 60 at that of November.
    # Order 2 owes 300 and was paid on 5 November, 4 days late.
    reps = frame(spark, "repayments", [
        dict(order_id=1, created_at=TS(2018, 9, 1), due_date=D(2018, 10, 1), principal_cents=100, outstanding_cents=100),
        dict(order_id=2, created_at=TS(2018, 9, 1), due_date=D(2018, 11, 1), principal_cents=300, outstanding_cents=0, repaid_days_overdue=4),
        dict(order_id=3, created_at=TS(2018, 12, 1), due_date=D(2019, 1, 1), principal_cents=700, outstanding_cents=700)])
    orders = frame(spark, "loan_orders", [dict(order_id=o, product_id=9) for o in (1, 2, 3)])
    # Not late: 400 in September and 300 in October, of which 100 were late a month on. All later stages lose everything.
    assert plain(history.loss_allowance(reps, orders, D(2018, 12, 15))) == [
        (9, 0, 7.0, 100 / 700, 7.0 * (100 / 700)), (9, 3, 1.0, 1.0, 1.0)]


def test_feature_power_reads_any_list_of_named_values(spark):
    booked, as_of = TS(2018, 3, 1, 12), D(2018, 12, 15)
    payloads = {1: '[{"name":"a","value":7},{"name":"a","value":2.5},{"name":"t","value":"9"}]', 2: ' [ { "name" : "a" , "value" : true } ] ',
                3: '[{"name":"a","value":7}, {"name":"n","value":null}]', 4: '[{"name":"a","value":99}', 5: '{"name":"a","value":99}', 6: None}
    logs = [dict(record_id=u, user_id=u, logged_at=booked - dt.timedelta(days=2), payload=p) for u, p in payloads.items()]
    logs += [dict(record_id=10, user_id=2, logged_at=booked, payload='[{"name":"a","value":50}]'),  # not before the loan
             dict(record_id=11, user_id=2, logged_at=booked - dt.timedelta(days=3), payload='[{"name":"a","value":60},{"name":"b","value":false}]'),
             dict(record_id=12, user_id=3, logged_at=booked - dt.timedelta(days=1), payload='[{"name":"a","value":"text"}]')]
    orders = frame(spark, "loan_orders", [dict(order_id=u, user_id=u, created_at=booked, state=350, total_amount=1) for u in payloads])
    reps = frame(spark, "repayments", [dict(order_id=u, days_overdue=30 if u == 1 else None) for u in payloads])
    # Of feature a, the late loan has 7 and the others 1 and 7.
    assert plain(features.feature_power(frame(spark, "decision_logs", logs), orders, reps, as_of)) == [("a", 3, 1, 0.75), ("b", 1, 0, None)]


def test_more_logged_values_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(features, "VALUES_PER_TASK", 20)
    # So few rows would be joined by broadcast, in one task.
    conf = {"spark.sql.shuffle.partitions": "2", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        logs = [dict(record_id=100 * u + n, user_id=u, logged_at=TS(2018, 2, 1 + n), payload=f'[{{"name":"a","value":{n}}},{{"name":"a","value":-1}}]')
                for u in range(1, 41) for n in range(5)]
        loans = spark.createDataFrame([(u, TS(2018, 2, d), d == 3) for u in range(1, 41) for d in (3, 9)], "user_id long, created_at timestamp_ntz, late boolean")
        got = features.values_before_loans(loans, frame(spark, "decision_logs", logs)).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert Counter((r.feature, r.late, r.value) for r in got) == {("a", True, 1.0): 40, ("a", False, 4.0): 40}
    assert len({r.task for r in got}) > 10
