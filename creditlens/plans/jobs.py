"""Entry points of the scheduled jobs: the weekly table refresh and the full report run."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.enrich import product_order_detail
from creditlens.plans import customers, funnel, manager_risk, multilender, portfolio, products
from creditlens.policy import DEFAULT_RUN, RunParameters
from creditlens.sources.store import replace_table
from creditlens.sources.tables import SourceTables

OVERDUE_CUSTOMERS_TABLE = "overdue_customers"


def _row_counts(spark, names: list[tuple[str, str]], label: str) -> DataFrame:
    """Stored row count per (label value, table name), computed on the executors."""
    frames = [spark.table(table).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(value).alias(label), "rows") for value, table in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def weekly_refresh(t: SourceTables) -> DataFrame:
    """Rebuild and store the manager delinquency table and the overdue customer list.

    Each table is written to a fresh version and then registered, so a re-run after a stop
    part-way leaves the same two tables. Returns the stored row count of each.
    """
    manager_risk.build_manager_risk(
        t.user_profiles, t.credit_applications, t.repayments, t.managers)
    replace_table(
        customers.overdue_customers(
            t.credit_applications, t.user_profiles, t.repayments, t.managers),
        OVERDUE_CUSTOMERS_TABLE)
    return _row_counts(t.spark, [(manager_risk.TABLE_NAME, manager_risk.TABLE_NAME),
                                 (OVERDUE_CUSTOMERS_TABLE, OVERDUE_CUSTOMERS_TABLE)],
                       "table_name")


def report_builders(t: SourceTables, run: RunParameters
                    ) -> list[tuple[str, Callable[[], DataFrame]]]:
    """The eighteen reports of a run, in dependency order (the manager table is written
    before its export reads it)."""
    def detail():
        return product_order_detail(t.loan_orders, t.repayments, t.user_regions)

    def risk_build():
        return manager_risk.build_manager_risk(
            t.user_profiles, t.credit_applications, t.repayments, t.managers)

    def risk_export():
        return manager_risk.manager_risk_export(t.spark.table(manager_risk.TABLE_NAME), run.now)

    def overdue_build():
        return replace_table(customers.overdue_customers(
            t.credit_applications, t.user_profiles, t.repayments, t.managers),
            OVERDUE_CUSTOMERS_TABLE)

    return [
        ("auto_loan_portfolio", lambda: portfolio.auto_loan_portfolio(
            t.credit_applications, t.credit_limits, t.order_snapshots, run.now, run.as_of)),
        ("weekly_funnel", lambda: funnel.weekly_funnel(
            t.credit_applications, t.order_snapshots, run.now)),
        ("manager_risk_build", risk_build),
        ("manager_risk_export", risk_export),
        ("overdue_customers_build", overdue_build),
        ("overdue_customers_export", lambda: customers.overdue_customers_export(
            t.credit_applications, t.user_profiles, t.repayments, t.managers, run.now)),
        ("manager_overdue_orders", lambda: customers.manager_overdue_orders(
            t.credit_grants, t.user_managers, t.repayments, t.managers,
            run.overdue_order_managers)),
        ("manager_overdue_users", lambda: customers.manager_overdue_users(
            t.credit_grants, t.user_managers, t.repayments, t.managers,
            run.overdue_user_managers)),
        ("manager_borrowers", lambda: customers.manager_borrowers(
            t.user_profiles, t.repayments, t.managers, run.borrower_manager)),
        ("product_delinquency", lambda: products.product_delinquency(detail())),
        ("weekly_funnel_summary", lambda: funnel.weekly_funnel_summary(
            t.credit_applications, t.order_snapshots, run.now)),
        ("manager_new_customers", lambda: customers.manager_new_customers(
            t.user_managers, t.user_profiles, run.new_customer_manager, run.today)),
        ("customer_manager", lambda: customers.customer_manager(
            t.user_managers, run.lookup_user)),
        ("multi_lender_by_user", lambda: multilender.multi_lender_by_user(t.decision_logs)),
        ("multi_lender_monthly", lambda: multilender.multi_lender_monthly(
            t.decision_logs, run.now)),
        ("manager_roster", lambda: manager_risk.manager_roster(
            t.user_profiles, t.credit_applications, t.repayments, t.managers)),
        ("product_orders_by_region", lambda: products.product_orders_by_region(
            t.loan_orders, t.repayments, t.user_regions)),
        ("product_monthly_volume", lambda: products.product_monthly_volume(detail())),
    ]


# Reports that read a table another report writes, and the report that writes it.
DEPENDS_ON = {"manager_risk_export": "manager_risk_build"}


def run_reports(t: SourceTables, run: RunParameters = DEFAULT_RUN,
                prefix: str = "", parallelism: int = 4) -> DataFrame:
    """Run every report and store each result as table ``prefix + report name``, replacing
    earlier output. Returns each report's stored row count.

    Independent reports are submitted as concurrent Spark jobs from a few driver threads, so
    the small final stages of one report overlap with the work of others; a report that reads
    another's table starts only after that table is written.
    """
    builders = report_builders(t, run)

    def store(item):
        name, build = item
        replace_table(build(), prefix + name)
        return name

    first = [b for b in builders if b[0] not in DEPENDS_ON]
    later = [b for b in builders if b[0] in DEPENDS_ON]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(store, first))
        list(pool.map(store, later))
    return _row_counts(t.spark, [(n, prefix + n) for n, _ in builders], "report")
