"""Scheduled runs: each report as a function of ``(spark, source_dir)``.

A run reads the source tables under ``source_dir`` (one Parquet dataset per table, named after
the table) and applies the report with the pinned parameters of
:data:`creditlens.policy.DEFAULT_RUN`. The report functions themselves take DataFrames and
parameters and can be called directly with other values.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from creditlens import policy
from creditlens.operators import cohorts, enrich, rollups
from creditlens.plans import (
    analytics,
    approx,
    borrowers,
    customer_records,
    customers,
    decisions,
    features,
    funnel,
    handover,
    history,
    jobs,
    loads,
    manager_risk,
    multilender,
    portfolio,
    products,
    quality,
    sampling,
    scoring,
)
from creditlens.policy import DEFAULT_RUN as RUN
from creditlens.sources.schemas import SCHEMAS, TABLE_NAMES
from creditlens.sources.store import replace_table, shared_dir, store_dir
from creditlens.sources.tables import SourceTables
from creditlens.streaming import jobs as streams
from creditlens.streaming import missed_payments


def manager_overdue_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overdue customers of chosen managers, one user-level roll-up per customer."""
    t = SourceTables(spark, source_dir)
    return customers.manager_overdue_users(
        t.credit_grants, t.user_managers, t.repayments, t.managers, RUN.overdue_user_managers)


def manager_overdue_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overdue orders of the customers of chosen managers."""
    t = SourceTables(spark, source_dir)
    return customers.manager_overdue_orders(
        t.credit_grants, t.user_managers, t.repayments, t.managers, RUN.overdue_order_managers)


def manager_borrowers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every borrower of one manager with lateness, repaid lateness and balances."""
    t = SourceTables(spark, source_dir)
    return customers.manager_borrowers(
        t.user_profiles, t.repayments, t.managers, RUN.borrower_manager)


def manager_new_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of one manager authorised in the last eight days, today included."""
    t = SourceTables(spark, source_dir)
    return customers.manager_new_customers(
        t.user_managers, t.user_profiles, RUN.new_customer_manager, RUN.today)


def customer_manager(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every manager link of one customer, unchanged."""
    t = SourceTables(spark, source_dir)
    return customers.customer_manager(t.user_managers, RUN.lookup_user)


def overdue_customers_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export of overdue offline worker customers: wider layout, two more auto sub-types."""
    t = SourceTables(spark, source_dir)
    return customers.overdue_customers_export(
        t.credit_applications, t.user_profiles, t.repayments, t.managers, RUN.now)


def overdue_customers_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the stored overdue-customer list and return the stored rows."""
    t = SourceTables(spark, source_dir)
    return replace_table(
        customers.overdue_customers(
            t.credit_applications, t.user_profiles, t.repayments, t.managers),
        jobs.OVERDUE_CUSTOMERS_TABLE)


def manager_risk_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the stored manager delinquency table and return the stored rows."""
    t = SourceTables(spark, source_dir)
    return manager_risk.build_manager_risk(
        t.user_profiles, t.credit_applications, t.repayments, t.managers)


def manager_risk_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the stored manager delinquency table from the sources, then export it from
    storage behind an export envelope."""
    manager_risk_build(spark, source_dir)
    return manager_risk.manager_risk_export(spark.table(manager_risk.TABLE_NAME), RUN.now)


def manager_risk_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The manager delinquency table (unrounded), one row per distinct 14-column key."""
    t = SourceTables(spark, source_dir)
    return manager_risk.manager_risk(
        t.user_profiles, t.credit_applications, t.repayments, t.managers,
        dedupe_applications=True)


def manager_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Borrowers with money outstanding per organisation, segment and manager."""
    t = SourceTables(spark, source_dir)
    return manager_risk.manager_roster(
        t.user_profiles, t.credit_applications, t.repayments, t.managers)


def weekly_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day of the last week: applications, approvals (state exactly 350), and the summed
    principal and outstanding of the applicants, rounded to whole units, sorted by day."""
    t = SourceTables(spark, source_dir)
    return funnel.weekly_funnel(t.credit_applications, t.order_snapshots, RUN.now)


def weekly_funnel_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shorter funnel: applications, the number of distinct approval outcomes (approved or not,
    so 1 or 2) and unrounded principal per day, unsorted."""
    t = SourceTables(spark, source_dir)
    return funnel.weekly_funnel_summary(t.credit_applications, t.order_snapshots, RUN.now)


def auto_loan_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approved auto-loan users per product with exposure, matured balances and delinquency."""
    t = SourceTables(spark, source_dir)
    return portfolio.auto_loan_portfolio(
        t.credit_applications, t.credit_limits, t.order_snapshots, RUN.now, RUN.as_of)


def product_order_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approved positive-amount orders of real users for one product, each joined on order id
    to its order-level repayment roll-up and on user to every sales-region row of the user."""
    t = SourceTables(spark, source_dir)
    return enrich.order_detail_units(
        enrich.product_order_detail(t.loan_orders, t.repayments, t.user_regions))


def product_delinquency(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row of overdue rates, by order count and by amount, for the tracked product since
    its launch."""
    t = SourceTables(spark, source_dir)
    return products.product_delinquency(
        enrich.product_order_detail(t.loan_orders, t.repayments, t.user_regions))


def product_orders_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """July 2018's approved orders of the tracked product with region, lateness and balances,
    up to 31 July midnight, sorted by day."""
    t = SourceTables(spark, source_dir)
    return products.product_orders_by_region(t.loan_orders, t.repayments, t.user_regions)


def product_orders_by_region_whole_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same July 2018 order list, counting the whole of 31 July."""
    t = SourceTables(spark, source_dir)
    return products.product_orders_by_region(
        t.loan_orders, t.repayments, t.user_regions, whole_end_day=True)


def product_monthly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Principal lent per unpadded month label for the tracked product, sorted by the label as
    text."""
    t = SourceTables(spark, source_dir)
    return products.product_monthly_volume(
        enrich.product_order_detail(t.loan_orders, t.repayments, t.user_regions))


def product_monthly_volume_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, borrowers and amount lent per product and zero-padded month, for booked orders
    of real users (no region or repayment join)."""
    t = SourceTables(spark, source_dir)
    return products.product_monthly_volume_all(t.loan_orders)


def payload_feature_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every log row with its three- and twelve-month multi-lender tokens."""
    t = SourceTables(spark, source_dir)
    return multilender.payload_features(t.decision_logs)


def multi_lender_by_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user, the largest three-month multi-lender token logged in November 2017, in text
    order."""
    t = SourceTables(spark, source_dir)
    return multilender.multi_lender_by_user(t.decision_logs)


def multi_lender_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly distribution of users' twelve-month multi-lender counts since April 2018, by
    unpadded month label."""
    t = SourceTables(spark, source_dir)
    return multilender.multi_lender_monthly(t.decision_logs, RUN.now)


def multi_lender_monthly_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twelve-month distribution with numeric per-user maxima and zero-padded months."""
    t = SourceTables(spark, source_dir)
    return multilender.multi_lender_monthly(
        t.decision_logs, RUN.now, numeric_max=True, pad_month=True)


def multi_lender_3mon_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly distribution for the three-month multi-lender count."""
    t = SourceTables(spark, source_dir)
    return multilender.multi_lender_monthly(
        t.decision_logs, RUN.now, feature=policy.FEATURE_3MON)


def approved_applicants(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per approved real applicant: the largest sub-type and the earliest time."""
    t = SourceTables(spark, source_dir)
    return cohorts.approved_applicants(t.credit_applications)


def user_repayment_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: worst current and repaid lateness, principal, outstanding, earliest due date
    and booking time."""
    t = SourceTables(spark, source_dir)
    return rollups.repayment_rollup_units(
        rollups.repayment_rollup(t.repayments, ["user_id"]), ["user_id"])


def order_repayment_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user and order: worst current and repaid lateness, principal, outstanding, earliest
    due date and booking time."""
    t = SourceTables(spark, source_dir)
    keys = ["user_id", "order_id"]
    return rollups.repayment_rollup_units(rollups.repayment_rollup(t.repayments, keys), keys)


def user_snapshot_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user on today's snapshot: worst lateness, outstanding, principal in total, general
    and special-purpose, earliest next due date."""
    t = SourceTables(spark, source_dir)
    return rollups.snapshot_rollup_units(rollups.snapshot_rollup(t.order_snapshots, RUN.today))


def _all(t: SourceTables) -> dict[str, DataFrame]:
    return {name: t[name] for name in TABLE_NAMES}


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every source table, read with its declared schema checked first."""
    return quality.source_profile(_all(SourceTables(spark, source_dir, verify=True)))


def repeated_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated rows and repeated first-column keys of every source table."""
    return quality.repeated_rows_report(_all(SourceTables(spark, source_dir)))


def orphan_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose key is missing from the table that should hold it, per check."""
    return quality.orphan_check(_all(SourceTables(spark, source_dir)))


def applications_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store clean and quarantined applications; return the stored clean rows."""
    t = SourceTables(spark, source_dir)
    replace_table(quality.applications_quarantine(t.credit_applications),
                  "applications_quarantine")
    return replace_table(quality.applications_clean(t.credit_applications),
                         "applications_clean")


def repayments_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the quarantined repayment rows; return the stored rows."""
    t = SourceTables(spark, source_dir)
    return replace_table(quality.repayments_quarantine(t.repayments, t.loan_orders),
                         "repayments_quarantine")


def profile_manager_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users whose managers differ between profiles (ids above 0) and manager links."""
    t = SourceTables(spark, source_dir)
    return quality.profile_manager_conflicts(t.user_profiles, t.user_managers)


def region_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booked orders per product whose user has no region row, or several."""
    t = SourceTables(spark, source_dir)
    return quality.region_coverage_gaps(t.loan_orders, t.user_regions)


def snapshot_day_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load 14 December 2018 of the order snapshot into a store partitioned by day, replacing
    only that day; returns the stored rows of the day."""
    t = SourceTables(spark, source_dir)
    return loads.snapshot_day_load(t.order_snapshots, RUN.snapshot_load_day,
                                   store_dir(spark, "order_snapshots"))


def decision_log_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load decision records of April to 15 December 2018 into a store partitioned by log day,
    replacing those days and storing replays once; returns the stored rows."""
    t = SourceTables(spark, source_dir)
    lo, hi = RUN.log_load_range
    return loads.decision_log_append(t.decision_logs, lo, hi, store_dir(spark, "decision_logs"))


def weekly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and store the manager delinquency table and the overdue customer list; return
    their row counts."""
    return jobs.weekly_refresh(SourceTables(spark, source_dir))


def run_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the eighteen reports, store each under its own name and return each stored row
    count."""
    return jobs.run_reports(SourceTables(spark, source_dir), RUN)


def delinquency_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-level delinquency of booked loans of real users per sales region."""
    t = SourceTables(spark, source_dir)
    return analytics.delinquency_by_region(t.loan_orders, t.repayments, t.user_regions)


def delinquency_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Borrower delinquency per customer segment ('other' for unknown user types)."""
    t = SourceTables(spark, source_dir)
    return analytics.delinquency_by_segment(t.user_profiles, t.repayments)


def delinquency_by_manager(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delinquency of each manager's linked customers: users, active borrowers, 30-day overdue
    users and amounts, overdue rate."""
    t = SourceTables(spark, source_dir)
    return analytics.delinquency_by_manager(t.user_managers, t.repayments)


def top_overdue_managers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty managers whose customers owe the most 30-day overdue principal."""
    t = SourceTables(spark, source_dir)
    return analytics.top_overdue_managers(t.user_managers, t.repayments, t.managers)


def approval_funnel_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily funnel per sub-type and channel: distinct applications, applicants, approvals."""
    t = SourceTables(spark, source_dir)
    return analytics.approval_funnel_daily(t.credit_applications)


def snapshot_day_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user, outstanding on two snapshot days (distinct rows) and the change."""
    t = SourceTables(spark, source_dir)
    return analytics.snapshot_day_change(t.order_snapshots)


def roll_rate_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order roll rates between lateness buckets from 14 to 15 December 2018."""
    t = SourceTables(spark, source_dir)
    return analytics.roll_rate_matrix(t.order_snapshots)


def delinquency_roll_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per lateness bucket projected 30 days ahead with the observed day-to-day roll
    rates."""
    t = SourceTables(spark, source_dir)
    return analytics.delinquency_roll_forecast(t.order_snapshots)


def dpd_bucket_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, borrowers and balances per lateness bucket on each snapshot day."""
    t = SourceTables(spark, source_dir)
    return analytics.dpd_bucket_distribution(t.order_snapshots)


def vintage_delinquency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per origination month: booked loans, principal, and the share ever 30+ days late."""
    t = SourceTables(spark, source_dir)
    return analytics.vintage_delinquency(t.loan_orders, t.repayments)


def multi_lender_vs_overdue(spark: SparkSession, source_dir: str) -> DataFrame:
    """30-day overdue rate of borrowers by their largest logged twelve-month count band."""
    t = SourceTables(spark, source_dir)
    return analytics.multi_lender_vs_overdue(t.decision_logs, t.repayments)


def credit_utilisation_by_org(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit used against limits per sales business, district and center."""
    t = SourceTables(spark, source_dir)
    return analytics.credit_utilisation_by_org(t.user_profiles)


def first_loan_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from each user's earliest base authorisation to the first booked loan."""
    t = SourceTables(spark, source_dir)
    return analytics.first_loan_lag(t.credit_limits, t.loan_orders)


def application_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each application, the user's distinct applications in the trailing 30 days."""
    t = SourceTables(spark, source_dir)
    return analytics.application_velocity(t.credit_applications)


def decision_scene_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily risk-engine volume per scene with replays, missing payloads and late arrivals."""
    t = SourceTables(spark, source_dir)
    return analytics.decision_scene_daily(t.decision_logs)


def late_log_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log days that received records made on earlier days, with the delay."""
    t = SourceTables(spark, source_dir)
    return analytics.late_log_arrivals(t.decision_logs)


def top_decision_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten users with the most decision records and their share of all rows."""
    t = SourceTables(spark, source_dir)
    return analytics.top_decision_users(t.decision_logs)


def receivables_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outstanding instalment principal by days past due, per product."""
    t = SourceTables(spark, source_dir)
    return analytics.receivables_aging(t.repayments, t.loan_orders, RUN.today)


def manager_tenure_delinquency(spark: SparkSession, source_dir: str) -> DataFrame:
    """30-day overdue rate of customers by manager hire year and employment status."""
    t = SourceTables(spark, source_dir)
    return analytics.manager_tenure_delinquency(t.managers, t.user_managers, t.repayments)


def payload_token_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per scene and month, how often the twelve-month token is present, numeric, negative,
    textual or missing."""
    t = SourceTables(spark, source_dir)
    return analytics.payload_token_quality(t.decision_logs)


def approx_daily_borrowers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct borrowers per order day and product of approved orders."""
    t = SourceTables(spark, source_dir)
    return approx.approx_daily_borrowers(t.loan_orders)


def approx_monthly_log_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact rows and estimated distinct users per log month and scene."""
    t = SourceTables(spark, source_dir)
    return approx.approx_monthly_log_users(t.decision_logs)


def outstanding_quantiles_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of borrower outstanding per segment."""
    t = SourceTables(spark, source_dir)
    return approx.outstanding_quantiles_by_segment(t.user_profiles, t.repayments)


def heavy_decision_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users issuing at least 1% of all decision records, found without counting every user."""
    t = SourceTables(spark, source_dir)
    return approx.heavy_decision_users(t.decision_logs)


def overdue_risk_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each labelled borrower's chance of being 30 or more days overdue."""
    t = SourceTables(spark, source_dir)
    return scoring.overdue_risk_score(
        t.user_profiles, t.credit_applications, t.credit_limits, t.credit_grants,
        t.user_managers, t.user_regions, t.decision_logs, t.repayments)


def product_delinquency_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overdue orders and amounts of the tracked product per order day and sales region."""
    t = SourceTables(spark, source_dir)
    return products.product_delinquency_by_region(
        enrich.product_order_detail(t.loan_orders, t.repayments, t.user_regions))


def manager_roster_overdue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The manager roster's borrowers who are at least one day late."""
    t = SourceTables(spark, source_dir)
    return manager_risk.manager_roster(
        t.user_profiles, t.credit_applications, t.repayments, t.managers, overdue_only=True)


def weekly_funnel_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weekly funnel with each applicant counted once a day."""
    t = SourceTables(spark, source_dir)
    return funnel.weekly_funnel(t.credit_applications, t.order_snapshots, RUN.now, once_a_day=True)


def customer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the stored customer table, one row per customer, and return the stored rows."""
    t = SourceTables(spark, source_dir)
    return replace_table(customer_records.customer_master(
        t.user_profiles, t.credit_applications, t.loan_orders, t.repayments), "customer_master")


def application_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was known of the applicant at the moment of each credit application."""
    t = SourceTables(spark, source_dir)
    return customer_records.application_context(
        t.credit_applications, t.decision_logs, t.loan_orders, t.repayments)


def order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the stored history of loan orders, one row per unchanged period, and return it."""
    t = SourceTables(spark, source_dir)
    return replace_table(history.order_history(t.order_snapshots), history.ORDER_HISTORY_TABLE)


def delinquency_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-end debt and delinquency per product, rebuilt from instalments."""
    t = SourceTables(spark, source_dir)
    return history.delinquency_history(t.repayments, t.loan_orders, RUN.today)


def loss_allowance(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of today's debt is expected to become more than 180 days late, per product and stage."""
    t = SourceTables(spark, source_dir)
    return history.loss_allowance(t.repayments, t.loan_orders, RUN.today)


def customer_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the stored timeline of every customer and return it."""
    t = SourceTables(spark, source_dir)
    return replace_table(customer_records.customer_timeline(
        t.credit_applications, t.credit_limits, t.credit_grants, t.decision_logs, t.loan_orders, t.repayments),
        customer_records.TIMELINE_TABLE)


def reassign_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the manager links after a handover, and return the customers handed over."""
    t = SourceTables(spark, source_dir)
    return handover.reassign_customers(t.user_managers, t.managers, t.user_profiles)


def feature_power(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well each logged feature tells later late loans from the others."""
    t = SourceTables(spark, source_dir)
    return features.feature_power(t.decision_logs, t.loan_orders, t.repayments, RUN.today)


def balance_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders on which today's snapshot and the instalments disagree, per failed check."""
    t = SourceTables(spark, source_dir)
    return history.balance_reconciliation(t.order_snapshots, t.repayments, RUN.today)


def time_to_first_30_late(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of loans not yet thirty days late, per product and month since booking."""
    t = SourceTables(spark, source_dir)
    return borrowers.time_to_first_30_late(t.loan_orders, t.repayments, RUN.today)


def linked_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of customers tied together by orders that name more than one of them."""
    t = SourceTables(spark, source_dir)
    return borrowers.linked_customers(t.loan_orders, t.repayments)


def balance_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact rank of every borrower by money owed."""
    return borrowers.balance_percentiles(SourceTables(spark, source_dir).repayments)


def decision_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bursts of risk-engine decisions per user."""
    return decisions.decision_sessions(SourceTables(spark, source_dir).decision_logs)


def decision_volume_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a scene's daily volume moves to a new level."""
    return decisions.decision_volume_shifts(SourceTables(spark, source_dir).decision_logs)


def distinct_users_any_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores a small summary of each day's users and estimates those of all ranges of months from it."""
    summaries = decisions.store_user_summaries(SourceTables(spark, source_dir).decision_logs)
    return decisions.distinct_users_any_range(summaries)


def applicant_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each month's applicants differ from those of the month before."""
    t = SourceTables(spark, source_dir)
    context = customer_records.application_context(t.credit_applications, t.decision_logs, t.loan_orders, t.repayments)
    return sampling.applicant_drift(t.credit_applications, context)


def audit_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twenty booked orders of every product and sales district, the same on every run."""
    t = SourceTables(spark, source_dir)
    return sampling.audit_sample(t.loan_orders, t.user_regions)


def lateness_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequent sequences of lateness before an order is first thirty days late."""
    return sampling.lateness_paths(SourceTables(spark, source_dir).repayments, RUN.today)


def stream_missed_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams due dates and payments through the alerts job and reads the instalments missed."""
    run = _stream_run_dir(spark, "missed_payments")
    events = missed_payments.payment_events(SourceTables(spark, source_dir).repayments, RUN.today)
    events.write.parquet(f"{run}/events")
    stream = streams.stream_table(spark, f"{run}/events", events.schema)
    _await(missed_payments.start_missed_payments(stream, f"{run}/sink", f"{run}/checkpoint"))
    return missed_payments.read_missed_payments(spark, f"{run}/sink")


def _stream_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a stream job under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/streams/{name}/{uuid.uuid4().hex}"


def _await(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def stream_decision_log_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the decision log through the dedupe job and read the records stored once each."""
    run = _stream_run_dir(spark, "decision_log_dedupe")
    src = streams.table_stream(spark, source_dir, "decision_logs", SCHEMAS["decision_logs"])
    _await(streams.start_decision_log_dedupe(src, f"{run}/sink", f"{run}/checkpoint"))
    return streams.read_decision_log_dedupe(spark, f"{run}/sink", SCHEMAS["decision_logs"])


def stream_multi_lender_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the decision log through the monthly multi-lender job and read the distribution."""
    run = _stream_run_dir(spark, "multi_lender_monthly")
    src = streams.table_stream(spark, source_dir, "decision_logs", SCHEMAS["decision_logs"])
    _await(streams.start_multi_lender_monthly(src, f"{run}/sink", f"{run}/checkpoint",
                                              RUN.now))
    return streams.read_multi_lender_monthly(spark, f"{run}/sink")


def stream_daily_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the applications through the daily counts job and read the counts."""
    run = _stream_run_dir(spark, "daily_applications")
    src = streams.table_stream(spark, source_dir, "credit_applications",
                               SCHEMAS["credit_applications"])
    _await(streams.start_daily_applications(src, f"{run}/sink", f"{run}/checkpoint"))
    return streams.read_daily_applications(spark, f"{run}/sink")


def stream_new_delinquent_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the order snapshots through the 30+ delinquency alerts job and read the alerts."""
    run = _stream_run_dir(spark, "new_delinquent_orders")
    src = streams.table_stream(spark, source_dir, "order_snapshots", SCHEMAS["order_snapshots"])
    _await(streams.start_new_delinquent_orders(src, f"{run}/sink", f"{run}/checkpoint"))
    return streams.read_new_delinquent_orders(spark, f"{run}/sink")


def stream_decision_velocity_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the decision log through the velocity job and read the users reaching 50 records
    a day."""
    run = _stream_run_dir(spark, "decision_velocity")
    src = streams.table_stream(spark, source_dir, "decision_logs", SCHEMAS["decision_logs"])
    _await(streams.start_decision_velocity(src, f"{run}/sink", f"{run}/checkpoint"))
    return streams.read_decision_velocity_alerts(spark, f"{run}/sink")
