"""Survival, links, ranks, sessions, shifts, summaries, drift, audit draws and alerts on small rows made
up for the tests, and against brute-force versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import uuid
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import frame, plain

from creditlens import runs
from creditlens.operators.components import connected_components
from creditlens.operators.scans import running_sums, sorted_ranges
from creditlens.plans import analytics, borrowers, decisions, sampling
from creditlens.sources.store import shared_dir
from creditlens.streaming import missed_payments

D, TS = dt.date, dt.datetime


def test_running_sums_over_hot_and_small_groups(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows are one range
    rng = random.Random(2)
    rows = [(1, 5, 1)] * 300 + [(rng.choice([1, 1, 2, 3]), rng.randint(0, 50), rng.randint(1, 9)) for _ in range(500)]
    ranges = sorted_ranges(spark.createDataFrame(rows, "g int, at int, v int").repartition(7), "g", "at", "v")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert ranges.select("part").distinct().count() > 1
    got = running_sums(ranges, ["g"], ["at", "v"], total=F.col("v"), place=F.lit(1)).collect()
    for g in (1, 2, 3):
        values = sorted((at, v) for h, at, v in rows if h == g)
        sums = list(itertools.accumulate(v for _, v in values))
        assert [tuple(r)[1:3] + (r.total, r.place) for r in sorted(got, key=lambda r: r.place) if r.g == g] == [
            (*x, s, n) for n, (x, s) in enumerate(zip(values, sums, strict=True), 1)]


def test_components_of_chains_and_stars(spark):
    chain = [(i + 1, i) for i in range(100, 140)]
    star = [(500, i) for i in range(501, 560)]
    got = connected_components(spark.createDataFrame([*chain, *star, (7, 7), (3, 2), (2, 3)], "a long, b long")).collect()
    assert {(r.id, r.root) for r in got} == {(i, 100) for i in range(100, 141)} | {(i, 500) for i in range(500, 560)} | {(2, 2), (3, 2)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_loans_under_observation_count_until_as_of(spark):
    as_of = D(2018, 12, 15)
    booked = {1: 100, 2: 100, 3: 65, 4: 40, 5: 10}  # days before as_of
    orders = frame(spark, "loan_orders", [dict(order_id=o, user_id=1, product_id=9, state=350, total_amount=5,
                                               created_at=TS(2018, 12, 15, 8) - dt.timedelta(days=n)) for o, n in booked.items()])
    # Order 1 turns late 60 days after booking, order 3 only after as_of; order 5 was never late.
    reps = frame(spark, "repayments", [
        dict(order_id=1, due_date=as_of - dt.timedelta(days=70), repaid_days_overdue=30),
        dict(order_id=1, due_date=as_of - dt.timedelta(days=60), days_overdue=45),
        dict(order_id=3, due_date=as_of - dt.timedelta(days=20), days_overdue=30),
        *[dict(order_id=o, due_date=as_of, days_overdue=None) for o in (2, 4, 5)]])
    assert plain(borrowers.time_to_first_30_late(orders, reps, as_of)) == [
        (9, 1, 4, 0, 1.0), (9, 2, 3, 1, 1 - 1 / 3), (9, 3, 1, 1, 1 - 1 / 3)]


def test_customers_are_linked_through_chains_of_orders(spark):
    orders = frame(spark, "loan_orders", [dict(order_id=o, user_id=u) for o, u in ((1, 10), (2, 11), (3, 12), (4, 3_500_000), (6, 30))])
    reps = frame(spark, "repayments", [dict(order_id=o, user_id=u) for o, u in (
        (1, 11), (1, 11), (2, 12), (2, None), (4, 10), (4, 20), (5, 20), (5, 21), (3, 12))])
    assert plain(borrowers.linked_customers(orders, reps)) == [
        (10, 10, 5, 4), (11, 10, 5, 4), (12, 10, 5, 4), (20, 10, 5, 4), (21, 10, 5, 4)]


def test_equal_debts_share_a_rank(spark):
    owed = {1: 500, 2: 300, 3: 300, 4: 100, 5: 0, 3_500_000: 900}
    reps = frame(spark, "repayments", [dict(user_id=u, order_id=u, outstanding_cents=c) for u, c in owed.items() for _ in range(2)]
                 + [dict(user_id=4, order_id=9, outstanding_cents=None), dict(user_id=None, outstanding_cents=7)])
    assert plain(borrowers.balance_percentiles(reps)) == [
        (1, 5.0, 1, 100.0, 500 / 1200), (2, 3.0, 2, 75.0, 1100 / 1200), (3, 3.0, 2, 75.0, 1100 / 1200), (4, 1.0, 4, 25.0, 1.0)]


def test_sessions_split_after_thirty_minutes(spark):
    day = TS(2018, 5, 1)
    times = {1: (23, 20, 0), 2: (23, 49, 59), 3: (24, 10, 0), 4: (24, 40, 0), 5: (24, 40, 0), 6: (25, 9, 59)}
    logs = frame(spark, "decision_logs", [
        dict(record_id=r, user_id=1, scene=r % 2, logged_at=day + dt.timedelta(hours=h, minutes=m, seconds=s))
        for r, (h, m, s) in times.items() for _ in range(2)] + [dict(record_id=9, user_id=1), dict(record_id=10, logged_at=day)])
    at = {r: day + dt.timedelta(hours=h, minutes=m, seconds=s) for r, (h, m, s) in times.items()}
    assert plain(decisions.decision_sessions(logs)) == [(1, at[1], at[3], 3, 2), (1, at[4], at[6], 3, 2)]


def test_volume_shifts_up_and_down(spark):
    volumes = [10] * 30 + [13] * 30 + [2] * 40
    assert [(day, up) for day, up, *_ in decisions.level_shifts(volumes)] == [(32, True), (60, False)]
    rows = [dict(record_id=1000 * d + i, scene=5, log_date=D(2018, 1, 1) + dt.timedelta(days=d)) for d, n in enumerate(volumes) for i in range(n)]
    got = plain(decisions.decision_volume_shifts(frame(spark, "decision_logs", rows + rows[:50])))
    assert got == [(5, D(2018, 2, 2), "up", 10.0, 13.0), (5, D(2018, 3, 2), "down", 13.0, 2.0)]
    assert list(decisions.level_shifts([0] * 28 + [3] * 27 + [9])) == [(30, True, 0.0, (3 * 25 + 9) / 26)]


def test_user_summaries_answer_any_range_and_take_new_days(spark):
    name = f"summaries_{uuid.uuid4().hex}"
    rows = [(u, D(2018, m, d)) for m, d, users in ((1, 5, range(4000)), (1, 9, range(3000, 6000)), (2, 1, range(100)), (3, 1, range(9000, 9500))) for u in users]
    logs = frame(spark, "decision_logs", [dict(record_id=i, user_id=u, scene=1, log_date=d) for i, (u, d) in enumerate(rows)]
                 + [dict(record_id=-1, scene=1, log_date=D(2018, 1, 5))])
    stored = decisions.store_user_summaries(logs.where("log_date < '2018-03-01'"), name)
    before = {r.log_date: bytes(r.users) for r in stored.collect()}
    stored = decisions.add_summary_days(logs.where("log_date >= '2018-02-01'"), name)
    after = {r.log_date: bytes(r.users) for r in stored.collect()}
    assert len(after) == 4 and all(after[d] == before[d] for d in (D(2018, 1, 5), D(2018, 1, 9)))
    exact = {("2018-01", "2018-01"): 6000, ("2018-01", "2018-02"): 6000, ("2018-01", "2018-03"): 6500, ("2018-02", "2018-02"): 100,
             ("2018-02", "2018-03"): 600, ("2018-03", "2018-03"): 500}
    got = {(r.first_month, r.last_month): r.users for r in decisions.distinct_users_any_range(stored).collect()}
    assert got.keys() == exact.keys() and all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


def test_audit_draws_are_repeatable_and_apart(spark):
    orders = frame(spark, "loan_orders", [dict(order_id=i, user_id=i % 7, product_id=i % 2, state=350, total_amount=1) for i in range(400)])
    regions = frame(spark, "user_regions", [dict(region_user_id=u, district=d) for u in range(6) for d in (" b ", "c")])

    def draw(rows, seed=0):
        groups = defaultdict(set)
        for r in sampling.audit_sample(rows, regions, n=5, seed=seed).collect():
            groups[r.product_id, r.district].add((r.order_id, r.stratum_orders, r.weight))
        return groups

    first = draw(orders)
    assert {k: len(v) for k, v in first.items()} == {(p, d): 5 for p in (0, 1) for d in ("b", None)}
    assert first == draw(orders.repartition(9, "user_id")) != draw(orders, seed=1)
    fewer = draw(orders.where("product_id = 1 or order_id % 3 = 0"))
    assert all(fewer[1, d] == first[1, d] for d in ("b", None))
    assert all(round(w * 5) == n for v in first.values() for _, n, w in v)
    hits = Counter(i for seed in range(40) for v in draw(orders.where("order_id < 28"), seed).values() for i, *_ in v)
    assert len(hits) == 28  # every order has its chance


def test_lateness_paths_match_brute_force(spark):
    rng, rows, histories = random.Random(6), [], {}
    for order in range(300):
        days = [rng.choice([None, 0, 2, 8, 8, 40]) for _ in range(rng.randint(1, 7))]
        histories[order] = ["on_time" if (d or 0) < 1 else "1-6" if d < 7 else "7-29" if d < 30 else "30+" for d in days]
        rows += [dict(order_id=order, installment_no=i, due_date=D(2018, 1, 1) + dt.timedelta(days=30 * i), days_overdue=d if i % 2 else None,
                      repaid_days_overdue=None if i % 2 else d) for i, d in enumerate(days)] * 2
    rows.append(dict(order_id=1, installment_no=99, due_date=D(2018, 12, 15), days_overdue=90))  # not due before the report day
    late, other, n_late = Counter(), Counter(), 0
    for h in histories.values():
        before = h[: h.index("30+")] if "30+" in h else h
        n_late += "30+" in h and bool(before)
        (late if "30+" in h else other).update({">".join(p) for k in range(1, len(before) + 1) for p in itertools.combinations(before, k)})
    got = sampling.lateness_paths(frame(spark, "repayments", rows), D(2018, 12, 15), share=0.05).collect()
    assert {tuple(r) for r in got} == {(p, p.count(">") + 1, n, other[p]) for p, n in late.items() if n >= 0.05 * n_late}
    assert sampling.lateness_paths(frame(spark, "repayments", []), D(2018, 12, 15)).count() == 0


def test_drift_compares_with_the_month_before(spark):
    apps = frame(spark, "credit_applications", [
        dict(application_id=i, user_id=1, created_at=TS(2018, m, 3), sub_business_type=4010 + (i % 2 if m == 2 else 0), auth_channel=None)
        for m, ids in ((1, range(10)), (2, range(10, 20)), (4, range(20, 30))) for i in ids for _ in range(2)])
    context = spark.createDataFrame([(i, None if i < 10 else 5, i % 10 if i < 10 else 9) for i in range(30)],
                                    "application_id long, multi_lender_12mon long, prior_orders long")
    got = {(r.month, r.feature): (r.applications, r.drift) for r in sampling.applicant_drift(apps, context).collect()}

    def drift(*shares):
        return sum((max(p, 1e-4) - max(q, 1e-4)) * math.log(max(p, 1e-4) / max(q, 1e-4)) for p, q in shares)

    # The nine cuts are 0 to 8, so each of the ten values of January is a bin; April has no month before it.
    want = {"auth_channel": 0.0, "sub_business_type": drift((0.5, 1), (0.5, 0)), "multi_lender_12mon": drift((1, 0), (0, 1)),
            "prior_orders": drift((1, 0.1), *[(0, 0.1)] * 9)}
    assert got == {("2018-02", f): (10, pytest.approx(x)) for f, x in want.items()}


def test_missed_payments_do_not_depend_on_batches(spark):
    as_of = D(2018, 12, 15)
    paid = dict(order_id=1, user_id=5, principal_cents=100, outstanding_cents=0)
    reps = frame(spark, "repayments", [
        dict(paid, installment_no=1, due_date=D(2018, 12, 1)), dict(paid, installment_no=2, due_date=D(2018, 12, 2), repaid_days_overdue=3),
        dict(paid, installment_no=3, due_date=D(2018, 12, 14), outstanding_cents=5), dict(paid, installment_no=4, due_date=as_of, outstanding_cents=5),
        dict(paid, installment_no=5, due_date=D(2018, 12, 14)), dict(paid, installment_no=3, due_date=D(2018, 12, 14), outstanding_cents=5)])
    want = [(1, 2, 5, D(2018, 12, 2), 1.0), (1, 3, 5, D(2018, 12, 14), 1.0)]
    events = missed_payments.payment_events(reps, as_of)
    days = sorted({r.event_at.date() for r in events.collect()})
    for batches in ([days], [[d] for d in days]):
        run = f"{shared_dir(spark)}/missed-{uuid.uuid4().hex}"
        for some in batches:  # every batch restarts the job from its checkpoint
            events.where(F.to_date("event_at").isin(some)).coalesce(1).write.mode("append").parquet(f"{run}/events")
            stream = spark.readStream.schema(events.schema).parquet(f"{run}/events")
            missed_payments.start_missed_payments(stream, f"{run}/sink", f"{run}/checkpoint").awaitTermination()
            if len(batches) > 1 and some[0] == D(2018, 12, 5):  # a later day has come, and no event of the second instalment
                assert plain(missed_payments.read_missed_payments(spark, f"{run}/sink")) == want[:1]
        assert plain(missed_payments.read_missed_payments(spark, f"{run}/sink")) == want


def test_distinct_rows_differ_in_any_column(spark):
    day = D(2018, 12, 15)
    snaps = frame(spark, "order_snapshots", [dict(order_id=1, user_id=1, snapshot_date=day, outstanding_cents=100, days_overdue=0, order_type=t)
                                             for t in (100, 100, 110)])
    assert [(r.orders, r.outstanding) for r in analytics.dpd_bucket_distribution(snaps).collect()] == [(1, 2.0)]
    assert [r.outstanding_day for r in analytics.snapshot_day_change(snaps).collect()] == [2.0]
    logs = frame(spark, "decision_logs", [dict(record_id=1, log_date=day, logged_at=TS(2018, 12, 14), payload=p) for p in ("a", "a", "b")])
    assert [r.late_rows for r in analytics.late_log_arrivals(logs).collect()] == [2]


def test_applicant_drift_runs_on_the_application_context(spark, sf0001):
    got = runs.applicant_drift(spark, sf0001).collect()
    assert got and all(r.drift >= 0 for r in got)
