"""Stores, loads, streams, approximate reports, the risk score and plan shape."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_root, duck_for
from helpers import rows_of

from creditlens import runs
from creditlens.plans import analytics, approx, loads
from creditlens.sources.schemas import SCHEMAS
from creditlens.sources.tables import SchemaMismatch, SourceTables, read_table
from creditlens.streaming import jobs as streams


def scratch() -> str:
    return tempfile.mkdtemp(prefix="creditlens-run-")


def test_source_profile_rejects_changed_type(spark, sf0001):
    folder = scratch()
    df = spark.read.parquet(f"{sf0001}/managers.parquet").withColumn(
        "employed", F.col("employed").cast("string"))
    df.write.parquet(f"{folder}/managers.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "managers", verify=True)


def test_snapshot_day_load_replaces_only_that_day(spark, sf001):
    store = f"{scratch()}/snapshots"
    snaps = SourceTables(spark, sf001).order_snapshots
    loads.snapshot_day_load(snaps, dt.date(2018, 12, 13), store)
    first = loads.snapshot_day_load(snaps, dt.date(2018, 12, 14), store).count()
    again = loads.snapshot_day_load(snaps, dt.date(2018, 12, 14), store).count()
    source = snaps.where(F.col("snapshot_date") == dt.date(2018, 12, 14)).count()
    assert first == again == source
    kept = spark.read.parquet(store).where(F.col("snapshot_date") == dt.date(2018, 12, 13))
    assert kept.count() == snaps.where(F.col("snapshot_date") == dt.date(2018, 12, 13)).count()


def test_decision_log_append_rerun_stores_once(spark, sf001):
    store = f"{scratch()}/logs"
    logs = SourceTables(spark, sf001).decision_logs
    lo, hi = dt.date(2018, 4, 1), dt.date(2018, 12, 15)
    loads.decision_log_append(logs, lo, hi, store)
    out = loads.decision_log_append(logs, lo, hi, store)
    assert out.count() == out.distinct().count() == logs.where(
        F.col("log_date").between(lo, hi)).distinct().count()


def test_loads_clear_days_that_the_source_has_lost(spark, sf001):
    root, day, other = scratch(), dt.date(2018, 12, 14), dt.date(2018, 12, 13)
    snaps, logs = SourceTables(spark, sf001).order_snapshots, SourceTables(spark, sf001).decision_logs
    loads.snapshot_day_load(snaps, other, f"{root}/s")
    loads.snapshot_day_load(snaps, day, f"{root}/s")
    assert loads.snapshot_day_load(snaps.where(F.col("snapshot_date") != day), day, f"{root}/s").count() == 0
    assert spark.read.parquet(f"{root}/s").where(F.col("snapshot_date") == other).count() > 0
    loads.decision_log_append(logs, other, day, f"{root}/l")
    left = loads.decision_log_append(logs.where(F.col("log_date") != day), other, day, f"{root}/l")
    assert left.count() == logs.where(F.col("log_date") == other).distinct().count() > 0


def test_weekly_refresh_counts(spark, sf001):
    got = {r.table_name: r.rows for r in runs.weekly_refresh(spark, sf001).collect()}
    assert got["manager_risk"] == runs.manager_risk_build(spark, sf001).count()
    assert got["overdue_customers"] == runs.overdue_customers_build(spark, sf001).count()


def test_stream_dedupe_survives_restart(spark, sf0001):
    run = scratch()
    landing = f"{run}/landing"
    os.makedirs(landing)
    shutil.copy(f"{sf0001}/decision_logs.parquet", f"{landing}/part-0.parquet")
    schema = SCHEMAS["decision_logs"]
    q = streams.start_decision_log_dedupe(
        streams.stream_table(spark, landing, schema, "*.parquet"), f"{run}/sink",
        f"{run}/ckpt")
    q.awaitTermination()
    # The same records arrive again (a replay of the whole file) after a restart.
    shutil.copy(f"{sf0001}/decision_logs.parquet", f"{landing}/part-1.parquet")
    q = streams.start_decision_log_dedupe(
        streams.stream_table(spark, landing, schema, "*.parquet"), f"{run}/sink",
        f"{run}/ckpt")
    q.awaitTermination()
    got = streams.read_decision_log_dedupe(spark, f"{run}/sink", schema)
    want = duck_for(sf0001).execute("SELECT count(*) FROM (SELECT DISTINCT * FROM decision_logs)"
                                    ).fetchone()[0]
    assert got.count() == want


def test_stream_alerts_once_across_restart(spark, sf0001):
    run = scratch()
    landing = f"{run}/landing"
    os.makedirs(landing)
    shutil.copy(f"{sf0001}/order_snapshots.parquet", f"{landing}/a.parquet")
    schema = SCHEMAS["order_snapshots"]
    for name in ("a", "b"):
        if name == "b":
            shutil.copy(f"{sf0001}/order_snapshots.parquet", f"{landing}/b.parquet")
        streams.start_new_delinquent_orders(
            streams.stream_table(spark, landing, schema, "*.parquet"), f"{run}/sink",
            f"{run}/ckpt").awaitTermination()
    got = streams.read_new_delinquent_orders(spark, f"{run}/sink")
    assert got.count() == got.select("order_id").distinct().count()
    assert got.count() == runs.stream_new_delinquent_orders(spark, sf0001).count()


def test_stream_daily_counts_restart(spark, sf0001):
    run = scratch()
    landing = f"{run}/landing"
    os.makedirs(landing)
    shutil.copy(f"{sf0001}/credit_applications.parquet", f"{landing}/a.parquet")
    schema = SCHEMAS["credit_applications"]
    for name in ("a", "b"):
        if name == "b":
            shutil.copy(f"{sf0001}/credit_applications.parquet", f"{landing}/b.parquet")
        streams.start_daily_applications(
            streams.stream_table(spark, landing, schema, "*.parquet"), f"{run}/sink",
            f"{run}/ckpt").awaitTermination()
    got = sorted(rows_of(streams.read_daily_applications(spark, f"{run}/sink")))
    want = sorted(rows_of(runs.stream_daily_applications(spark, sf0001)))
    assert got == want


def test_application_velocity_matches_brute_force(spark):
    rows = [(1, 1, dt.datetime(2018, 1, 1)), (2, 1, dt.datetime(2018, 1, 1)),
            (3, 1, dt.datetime(2018, 1, 31)), (4, 1, dt.datetime(2018, 1, 31, 0, 0, 1)),
            (4, 1, dt.datetime(2018, 1, 31, 0, 0, 1)), (5, 2, dt.datetime(2018, 3, 1)),
            (6, None, dt.datetime(2018, 3, 1)), (7, 1, dt.datetime(2018, 3, 15))]
    apps = spark.createDataFrame(
        [(a, u, t, None, None, None, None, None) for a, u, t in rows],
        SCHEMAS["credit_applications"])
    got = {r.application_id: r.apps_30d for r in analytics.application_velocity(apps).collect()}
    uniq = {(a, u, t) for a, u, t in rows if u is not None}
    want = {a: len({b for b, v, s in uniq if v == u and t - dt.timedelta(days=30) < s <= t})
            for a, u, t in uniq}
    assert got == want


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_roll_forecast_keeps_total(spark, dataset):
    source = f"{data_root()}/{dataset}"
    rows = runs.delinquency_roll_forecast(spark, source).collect()
    by_step = {}
    for r in rows:
        by_step.setdefault(r.step, 0.0)
        by_step[r.step] += r.orders
    on_day = duck_for(source).execute(
        "SELECT count(DISTINCT order_id) FROM order_snapshots "
        "WHERE snapshot_date = DATE '2018-12-15'").fetchone()[0]
    assert len(by_step) == 30
    assert all(abs(total - on_day) < 1e-6 for total in by_step.values())


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approximate_distinct_within_bounds(spark, dataset):
    source = f"{data_root()}/{dataset}"
    con = duck_for(source)
    exact = dict(((d, p), n) for d, p, n in con.execute(
        "SELECT CAST(created_at AS DATE), product_id, count(DISTINCT user_id) FROM loan_orders "
        "WHERE state >= 350 GROUP BY 1, 2").fetchall())
    got = {(r.day, r.product_id): r.borrowers for r in
           runs.approx_daily_borrowers(spark, source).collect()}
    assert set(got) == set(exact)
    errs = []
    for k, n in exact.items():
        bound = 2 if n < 20 else 0.1 * n
        assert abs(got[k] - n) <= bound
        if n:
            errs.append(abs(got[k] - n) / n)
    assert sum(errs) / len(errs) <= 0.03


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, dataset):
    source = f"{data_root()}/{dataset}"
    con = duck_for(source)
    sql = """
    WITH p AS (SELECT DISTINCT CASE WHEN user_type IN (0,1,3) THEN 'student'
                 WHEN user_type = 240 THEN 'vocational' WHEN user_type IN (220,230) THEN 'worker'
                 WHEN user_type = 200 THEN 'cash_advance' ELSE 'other' END AS segment, user_id
               FROM user_profiles WHERE user_id IS NOT NULL),
    r AS (SELECT user_id, CAST(sum(outstanding_cents) AS DOUBLE) / 100 AS o FROM repayments
          GROUP BY 1)
    SELECT segment, o FROM p JOIN r USING (user_id) WHERE o > 0"""
    values = {}
    for seg, o in con.execute(sql).fetchall():
        values.setdefault(seg, []).append(o)
    for r in runs.outstanding_quantiles_by_segment(spark, source).collect():
        vals = sorted(values[r.segment])
        n = len(vals)
        assert r.borrowers == n
        tol = max(1, int(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            import math
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(x - rank) for x in ranks) <= tol


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_heavy_users(spark, dataset):
    source = f"{data_root()}/{dataset}"
    con = duck_for(source)
    n = con.execute("SELECT count(*) FROM decision_logs").fetchone()[0]
    exact = dict(con.execute("SELECT user_id, count(*) FROM decision_logs "
                             "WHERE user_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.user_id: r.rows_estimate for r in runs.heavy_decision_users(spark, source).collect()}
    for u, c in exact.items():
        if c >= 0.01 * n:
            assert u in got
    for u, est in got.items():
        assert exact[u] >= 0.005 * n
        assert abs(est - exact[u]) <= 0.001 * n


def test_risk_score_auc(spark, sf001):
    scores = runs.overdue_risk_score(spark, sf001)
    con = duck_for(sf001)
    labels = dict(con.execute(
        "SELECT user_id, max(days_overdue) >= 30 FROM repayments WHERE user_id IS NOT NULL "
        "GROUP BY 1 HAVING max(days_overdue) IS NOT NULL").fetchall())
    pairs = [(r.score, labels[r.user_id]) for r in scores.collect()]
    assert len(pairs) == len(labels)
    assert all(0.0 <= s <= 1.0 for s, _ in pairs)
    assert _auc(pairs) >= 0.58


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["auto_loan_portfolio", "manager_risk_dedup",
                                  "multi_lender_monthly", "product_delinquency",
                                  "application_velocity", "weekly_funnel"])
def test_plans_have_no_python_or_cartesian(spark, sf001, name):
    plan = _plan(getattr(runs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_partition_filters_reach_the_scan(spark, sf001):
    plan = _plan(runs.multi_lender_monthly(spark, sf001))
    assert "PushedFilters: [IsNotNull(scene), IsNotNull(log_date), EqualTo(scene,231050)" in plan
    plan = _plan(runs.user_snapshot_rollup(spark, sf001))
    assert "EqualTo(snapshot_date,2018-12-15)" in plan


def test_portfolio_scans_snapshot_once(spark, sf001):
    plan = _plan(runs.auto_loan_portfolio(spark, sf001))
    assert plan.count("order_snapshots.parquet") == 1


def test_approx_module_uses_sketches(spark, sf001):
    plan = _plan(approx.approx_daily_borrowers(SourceTables(spark, sf001).loan_orders))
    assert "approx_count_distinct" in plan or "HyperLogLogPlusPlus" in plan


def _landing_with_copies(src_dir: str, table: str, copies: int) -> str:
    """A landing folder holding ``copies`` files of the table: repeated arrivals of its rows."""
    landing = f"{scratch()}/landing"
    os.makedirs(landing)
    for i in range(copies):
        shutil.copy(f"{src_dir}/{table}.parquet", f"{landing}/part-{i}.parquet")
    return landing


def test_stream_monthly_state_across_batches(spark, sf0001):
    landing = _landing_with_copies(sf0001, "decision_logs", 3)
    run = scratch()
    src = streams.stream_table(spark, landing, SCHEMAS["decision_logs"], "*.parquet",
                               max_files_per_trigger=1)
    streams.start_multi_lender_monthly(src, f"{run}/sink", f"{run}/ckpt",
                                       dt.datetime(2018, 12, 15, 9)).awaitTermination()
    assert len(os.listdir(f"{run}/sink")) >= 3
    got = sorted(rows_of(streams.read_multi_lender_monthly(spark, f"{run}/sink")))
    want = sorted(rows_of(runs.multi_lender_monthly(spark, sf0001)))
    assert got == want


def test_stream_velocity_counts_each_record_once(spark, sf0001):
    landing = _landing_with_copies(sf0001, "decision_logs", 2)
    run = scratch()
    src = streams.stream_table(spark, landing, SCHEMAS["decision_logs"], "*.parquet",
                               max_files_per_trigger=1)
    streams.start_decision_velocity(src, f"{run}/sink", f"{run}/ckpt").awaitTermination()
    got = {(r.user_id, r.log_date): r.records for r in
           streams.read_decision_velocity_alerts(spark, f"{run}/sink", threshold=1).collect()}
    want = dict(((u, d), n) for u, d, n in duck_for(sf0001).execute(
        "SELECT user_id, log_date, count(DISTINCT record_id) FROM decision_logs "
        "WHERE user_id IS NOT NULL GROUP BY 1, 2").fetchall())
    assert got == want


def test_table_rebuild_after_interrupted_write(spark, sf0001):
    from creditlens.sources.store import replace_table, store_dir
    t = SourceTables(spark, sf0001)
    name = "interrupted_links"
    first = replace_table(t.user_managers, name).count()
    # A half-written version folder, as a stopped run leaves it.
    partial = f"{store_dir(spark, name).replace('file:', '')}/version=stopped"
    os.makedirs(partial)
    with open(f"{partial}/part-00000.parquet", "wb") as fh:
        fh.write(b"not parquet")
    again = replace_table(t.user_managers, name)
    assert again.count() == first == t.user_managers.count()


def test_date_partitions_are_pruned(spark, sf0001):
    folder = scratch()
    spark.read.parquet(f"{sf0001}/decision_logs.parquet").write.partitionBy("log_date").parquet(
        f"{folder}/decision_logs.parquet")
    logs = SourceTables(spark, folder).decision_logs
    from creditlens.plans import multilender
    df = multilender.multi_lender_monthly(logs, dt.datetime(2018, 12, 15, 9))
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(log_date" in plan
    assert "log_date#" in plan and ">= 2018-04-01" in plan
    want = sorted(rows_of(runs.multi_lender_monthly(spark, sf0001)))
    assert sorted(rows_of(df)) == want


def test_streams_read_folder_layout(spark, sf0001):
    folder = scratch()
    for table in ("decision_logs", "credit_applications", "order_snapshots"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(
            f"{folder}/{table}.parquet")
    names = ["stream_decision_log_dedupe", "stream_multi_lender_monthly",
             "stream_daily_applications", "stream_new_delinquent_orders",
             "stream_decision_velocity_alerts"]
    for name in names:
        from_folder = sorted(rows_of(getattr(runs, name)(spark, folder)))
        from_file = sorted(rows_of(getattr(runs, name)(spark, sf0001)))
        assert from_folder == from_file, name


def _auc(pairs) -> float:
    import bisect
    pos = sorted(s for s, y in pairs if y)
    neg = sorted(s for s, y in pairs if not y)
    wins = sum(bisect.bisect_left(neg, s) + 0.5 * (bisect.bisect_right(neg, s)
                                                  - bisect.bisect_left(neg, s)) for s in pos)
    return wins / (len(pos) * len(neg))


def test_risk_model_on_held_out_users(spark, sf001):
    from creditlens.plans import scoring
    t = SourceTables(spark, sf001)
    rows = scoring.training_rows(t.user_profiles, t.credit_applications, t.credit_limits,
                                 t.credit_grants, t.user_managers, t.user_regions,
                                 t.decision_logs, t.repayments)
    held = F.abs(F.xxhash64("user_id")) % 5 == 0
    model = scoring.fit_risk_model(rows.where(~held))
    scored = scoring.score_rows(model, rows.where(held)).join(rows.select("user_id", "label"),
                                                             "user_id")
    pairs = [(r.score, r.label == 1.0) for r in scored.collect()]
    assert len(pairs) > 50
    assert _auc(pairs) >= 0.55


def test_roll_forecast_matches_direct_iteration(spark, sf001):
    import numpy as np
    labels = ["current", "1-6", "7-29", "30-179", "180+", "unknown"]
    bucket = """CASE WHEN {c} IS NULL THEN 'unknown' WHEN {c} >= 180 THEN '180+'
                WHEN {c} >= 30 THEN '30-179' WHEN {c} >= 7 THEN '7-29'
                WHEN {c} >= 1 THEN '1-6' ELSE 'current' END"""
    con = duck_for(sf001)
    per_order = f"""
      SELECT order_id,
        {bucket.format(c="max(CASE WHEN snapshot_date = DATE '2018-12-14' THEN days_overdue END)")}
          AS a,
        {bucket.format(c="max(CASE WHEN snapshot_date = DATE '2018-12-15' THEN days_overdue END)")}
          AS b,
        count(*) FILTER (WHERE snapshot_date = DATE '2018-12-14') AS on_prev,
        count(*) FILTER (WHERE snapshot_date = DATE '2018-12-15') AS on_day
      FROM order_snapshots GROUP BY order_id"""
    moves = np.zeros((6, 6))
    for a, b, n in con.execute(f"SELECT a, b, count(*) FROM ({per_order}) WHERE on_prev > 0 "
                               "AND on_day > 0 GROUP BY 1, 2").fetchall():
        moves[labels.index(a), labels.index(b)] = n
    p = np.eye(6)
    for i in range(6):
        if moves[i].sum() > 0:
            p[i] = moves[i] / moves[i].sum()
    x = np.zeros(6)
    for b, n in con.execute(f"SELECT b, count(*) FROM ({per_order}) WHERE on_day > 0 "
                            "GROUP BY 1").fetchall():
        x[labels.index(b)] = n
    want = {}
    for k in range(1, 31):
        x = x @ p
        for j, label in enumerate(labels):
            want[(k, label)] = x[j]
    got = {(r.step, r.bucket): r.orders for r in runs.delinquency_roll_forecast(spark, sf001)
           .collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_command_line_writes_result(sf0001):
    import subprocess
    import sys
    out = f"{scratch()}/result"
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run(
        [sys.executable, "-m", "creditlens", "manager_borrowers", sf0001, "--output", out],
        cwd=scratch(), env={**os.environ, "PYTHONPATH": root}, capture_output=True, text=True,
        timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "manager_borrowers: wrote" in done.stdout


def test_reports_read_catalog_tables(spark, sf0001):
    spark.sql("CREATE DATABASE IF NOT EXISTS lending_source")
    for name in SCHEMAS:
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.mode("overwrite").saveAsTable(
            f"lending_source.{name}")
    from_catalog = sorted(rows_of(runs.manager_overdue_users(spark, "catalog:lending_source")))
    from_folder = sorted(rows_of(runs.manager_overdue_users(spark, sf0001)))
    assert from_catalog == from_folder
    profile = runs.source_profile(spark, "catalog:lending_source")
    assert profile.count() == sum(len(s.fields) for s in SCHEMAS.values())
    streamed = sorted(rows_of(runs.stream_new_delinquent_orders(spark, "catalog:lending_source")))
    assert streamed == sorted(rows_of(runs.stream_new_delinquent_orders(spark, sf0001)))


def test_bucketed_sources_avoid_shuffles(spark, sf0001):
    t = SourceTables(spark, sf0001)
    loads.bucket_sources(t, "lending_bucketed", 4)
    loads.bucket_sources(t, "lending_bucketed", 4)
    for name in ("user_repayment_rollup", "manager_risk_dedup", "delinquency_by_segment"):
        plain = getattr(runs, name)(spark, sf0001)
        bucketed = getattr(runs, name)(spark, "catalog:lending_bucketed")
        assert Counter(rows_of(bucketed)) == Counter(rows_of(plain)), name
        shuffles = _plan(bucketed).count("Exchange hashpartitioning")
        assert shuffles < _plan(plain).count("Exchange hashpartitioning"), name


@pytest.mark.parametrize(("name", "table", "now"), [
    ("multi_lender_monthly", "decision_logs", [dt.datetime(2018, 12, 15, 9)]),
    ("daily_applications", "credit_applications", []),
    ("new_delinquent_orders", "order_snapshots", []),
    ("decision_velocity", "decision_logs", []),
])
def test_streams_do_not_depend_on_arrival_order(spark, sf0001, name, table, now):
    """Rows dealt over several batches in any order, with a restart, give the one-batch result."""
    landing, run, schema = f"{scratch()}/landing", scratch(), SCHEMAS[table]
    rows = spark.read.parquet(f"{sf0001}/{table}.parquet")
    for lo in (0, 2):
        for part in (lo, lo + 1):
            rows.where(F.pmod(F.hash(*rows.columns, F.lit(part // 4)), F.lit(4)) == part).coalesce(
                1).write.mode("append").parquet(landing)
        source = streams.stream_table(spark, landing, schema, "*.parquet", max_files_per_trigger=1)
        getattr(streams, f"start_{name}")(source, f"{run}/sink", f"{run}/ckpt", *now).awaitTermination()
    read = f"read_{name}" + ("_alerts" if name == "decision_velocity" else "")
    got = getattr(streams, read)(spark, f"{run}/sink")
    job = f"stream_{name}" + ("_alerts" if name == "decision_velocity" else "")
    assert Counter(rows_of(got)) == Counter(rows_of(getattr(runs, job)(spark, sf0001)))


def test_late_rows_correct_an_alert(spark):
    """A later batch brings an earlier late day, and another row of that day."""
    landing, run, day = f"{scratch()}/landing", scratch(), dt.date(2018, 12, 10)
    schema = SCHEMAS["order_snapshots"]
    batches = [[(1, day, 7, 40, 500), (2, day, 8, 29, 100)],
               [(1, day - dt.timedelta(1), 7, 31, 900), (2, day, 6, 30, 50)],
               [(1, day - dt.timedelta(1), 9, 3, 1200), (3, day, 5, None, None)]]
    names = ["order_id", "snapshot_date", "user_id", "days_overdue", "outstanding_cents"]
    for batch in batches:
        rows = [tuple(dict(zip(names, r, strict=True)).get(f) for f in schema.fieldNames()) for r in batch]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        streams.start_new_delinquent_orders(
            streams.stream_table(spark, landing, schema, "*.parquet"), f"{run}/sink",
            f"{run}/ckpt").awaitTermination()
    assert sorted(rows_of(streams.read_new_delinquent_orders(spark, f"{run}/sink"))) == [
        (1, day - dt.timedelta(1), 7, 31, 12.0), (2, day, 6, 30, 1.0)]


def test_streams_raise_on_unreadable_sinks(spark):
    """Only a missing sink means that nothing is stored yet."""
    folder = scratch()
    assert streams.read_daily_applications(spark, f"{folder}/none").count() == 0
    with open(f"{folder}/part-0.parquet", "wb") as fh:
        fh.write(b"not parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        streams.read_daily_applications(spark, folder).count()
