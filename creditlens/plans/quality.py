"""Data-quality checks of the raw lending sources: profiles, repeats, orphans, quarantines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from creditlens.operators.measures import entity_measures
from creditlens.sources.schemas import SCHEMAS


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _short(df: DataFrame, column: str) -> Column:
    """The column, or for text its SHA-256, so that long payloads are compared without being
    shuffled."""
    value = F.col(column)
    return F.sha2(value, 256) if df.schema[column].dataType == StringType() else value


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every column of one table.

    One aggregation per table computes all of them on the typed values:
    Spark expands each row once per distinct count and counts distinct values per column with
    partial aggregation before the shuffle. The figures are then stacked into one row per
    column. An empty table gives zeros.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count(c).alias(f"_n{i}"), F.count_distinct(_short(df, c)).alias(f"_d{i}")]
    stacked = ", ".join(f"'{c.lower()}', _rows - _n{i}, _d{i}" for i, c in enumerate(cols))
    return df.agg(*aggs).selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(cols)}, {stacked}) AS (column_name, nulls, distinct_values)",
        "_rows AS rows",
    ).select("table_name", "column_name", F.col("rows").cast("bigint"),
             F.col("nulls").cast("bigint"), F.col("distinct_values").cast("bigint"))


def source_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every column of every table given; text is
    compared exactly, so case, blanks and Unicode form matter."""
    return _union_all([column_profile(df, name) for name, df in tables.items()])


def repeated_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct whole rows (NULLs equal), repeated rows, and first-column values that
    occur in more than one row."""
    first = df.columns[0]
    whole = df.groupBy(*[_short(df, c).alias(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    keys = (
        df.where(F.col(first).isNotNull())
        .groupBy(first).agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count(F.when(F.col("n") > 1, F.lit(1))).alias("repeated_keys"))
    )
    return whole.select(
        F.lit(table_name).alias("table_name"),
        "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        keys.scalar().alias("repeated_keys"),
    )


def repeated_rows_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Repeated rows and repeated first-column keys of every table given."""
    return _union_all([repeated_rows(df, name) for name, df in tables.items()])


# Referential checks: name, child table and column, parent table and column, and whether only
# positive values are checked.
ORPHAN_CHECKS = (
    ("repayment_order", "repayments", "order_id", "loan_orders", "order_id", False),
    ("snapshot_order", "order_snapshots", "order_id", "loan_orders", "order_id", False),
    ("profile_manager", "user_profiles", "manager_id", "managers", "manager_id", True),
    ("link_manager", "user_managers", "manager_id", "managers", "manager_id", False),
    ("order_user", "loan_orders", "user_id", "user_profiles", "user_id", False),
    ("log_user", "decision_logs", "user_id", "user_profiles", "user_id", False),
)


def orphan_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows whose key is missing from the table that should hold it, per check.

    Rows are counted per key before the join, so a key with very many rows is one row there.
    """
    frames = []
    for name, child, ccol, parent, pcol, positive in ORPHAN_CHECKS:
        values = tables[child].select(F.col(ccol).alias("k")).where(F.col("k").isNotNull())
        if positive:
            values = values.where(F.col("k") > 0)
        known = tables[parent].select(F.col(pcol).alias("k")).where(
            F.col("k").isNotNull()).distinct().withColumn("_known", F.lit(1))
        keys = values.groupBy("k").agg(F.count("*").alias("n")).join(known, "k", "left")
        orphan = F.col("_known").isNull()
        frames.append(keys.agg(
            F.lit(name).alias("check_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_checked"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count(F.when(orphan, F.lit(1))).alias("orphan_keys"),
        ))
    return _union_all(frames)


REQUIRED_APPLICATION_FIELDS = ("user_id", "created_at", "state", "sub_business_type")


def _first_null_reason(fields) -> F.Column:
    expr = None
    for c in fields:
        cond = F.col(c).isNull()
        reason = F.lit(f"null_{c}")
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr


def applications_quarantine(applications: DataFrame) -> DataFrame:
    """Applications missing a required field, with the first missing field as the reason."""
    reason = _first_null_reason(REQUIRED_APPLICATION_FIELDS)
    return applications.withColumn("reason", reason).where(F.col("reason").isNotNull())


def applications_clean(applications: DataFrame) -> DataFrame:
    """Applications with every required field, each distinct row once."""
    cond = F.lit(True)
    for c in REQUIRED_APPLICATION_FIELDS:
        cond = cond & F.col(c).isNotNull()
    return applications.where(cond).distinct()


def repayments_quarantine(repayments: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per repayment row and broken rule, with the rule's name as ``reason``.

    Known orders and known (order, user) pairs are joined as distinct keys, so the joins never
    multiply repayment rows.
    """
    known_orders = orders.select(F.col("order_id").alias("_o")).where(
        F.col("_o").isNotNull()).distinct().withColumn("_known", F.lit(True))
    known_pairs = orders.select(F.col("order_id").alias("_po"), F.col("user_id").alias("_pu")
                                ).where(F.col("_po").isNotNull() & F.col("_pu").isNotNull()
                                        ).distinct().withColumn("_match", F.lit(True))
    cols = repayments.columns
    flagged = (
        repayments.join(known_orders, repayments["order_id"] == known_orders["_o"], "left")
        .join(known_pairs, (F.col("order_id") == F.col("_po"))
              & (F.col("user_id") == F.col("_pu")), "left")
    )
    rules = {
        "null_user": F.col("user_id").isNull(),
        "null_balance": F.col("outstanding_cents").isNull(),
        "null_lateness": F.col("days_overdue").isNull(),
        "over_principal": F.col("outstanding_cents") > F.col("principal_cents"),
        "unknown_order": F.col("_known").isNull(),
        "user_mismatch": F.col("user_id").isNotNull() & F.col("_known").isNotNull()
        & F.col("_match").isNull(),
    }
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]),
        lambda r: r.isNotNull(),
    )
    return flagged.select(*cols, F.explode(reasons).alias("reason"))


def profile_manager_conflicts(profiles: DataFrame, links: DataFrame) -> DataFrame:
    """Users whose managers differ between profiles (ids above 0) and manager links.

    Pairs are made distinct before they are gathered, so each user's arrays hold at most the
    distinct managers of that user.
    """
    prof = (
        profiles.select("user_id", F.when(F.col("manager_id") > 0, F.col("manager_id"))
                        .alias("m")).distinct()
        .groupBy("user_id").agg(F.array_sort(F.collect_list("m")).alias("profile_managers"))
    )
    link = (
        links.select("user_id", F.col("manager_id").alias("m")).distinct()
        .groupBy("user_id").agg(F.array_sort(F.collect_list("m")).alias("link_managers"))
    )
    return prof.join(link, "user_id", "inner").where(
        F.col("user_id").isNotNull() & ~(F.col("profile_managers") == F.col("link_managers"))
    ).select("user_id", "profile_managers", "link_managers")


def region_coverage_gaps(orders: DataFrame, regions: DataFrame) -> DataFrame:
    """Booked orders per product whose user has no region row, or several."""
    booked = orders.where((F.col("state") >= 350) & (F.col("total_amount") > 0))
    per_user = regions.groupBy(F.col("region_user_id").alias("_ru")).agg(
        F.count(F.lit(1)).alias("_regions"))
    joined = booked.join(per_user, booked["user_id"] == per_user["_ru"], "left")
    none = F.col("_regions").isNull()
    return entity_measures(
        joined, ["product_id"], "order_id",
        counts={"orders": None, "orders_no_region": none,
                "orders_multi_region": F.col("_regions") >= 2},
        sums={"no_region_cents": F.when(none, F.col("total_amount"))},
    ).select("product_id", "orders", "orders_no_region", "orders_multi_region",
             (F.col("no_region_cents") / F.lit(100)).alias("principal_no_region"))


SOURCE_PROFILE_SQL_TEMPLATE = """
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows,
       count(*) - count("{column}") AS nulls, count(DISTINCT "{column}") AS distinct_values
FROM {table}
"""


def source_profile_sql() -> str:
    """SQL of the column profile of the eleven source tables."""
    parts = [SOURCE_PROFILE_SQL_TEMPLATE.format(table=t, column=f.name)
             for t, schema in SCHEMAS.items() for f in schema.fields]
    return " UNION ALL ".join(parts)


SOURCE_PROFILE_SQL = source_profile_sql()

REPEATED_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))
         AS repeated_rows,
       (SELECT count(*) FROM (SELECT "{s.fields[0].name}" FROM {t}
                              WHERE "{s.fields[0].name}" IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys"""
    for t, s in SCHEMAS.items()
)

ORPHAN_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE p.k IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN p.k IS NULL THEN c.{ccol} END) AS orphan_keys
FROM (SELECT {ccol} FROM {child} WHERE {ccol} IS NOT NULL {'AND ' + ccol + ' > 0' if pos else ''}) c
LEFT JOIN (SELECT DISTINCT {pcol} AS k FROM {parent}) p ON c.{ccol} = p.k"""
    for name, child, ccol, parent, pcol, pos in ORPHAN_CHECKS
)

APPLICATIONS_CLEAN_SQL = """
SELECT DISTINCT * FROM credit_applications
WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND state IS NOT NULL
  AND sub_business_type IS NOT NULL
"""

REPAYMENTS_QUARANTINE_SQL = """
WITH f AS (
  SELECT r.*, o.order_id IS NOT NULL AS known,
         p.order_id IS NOT NULL AS matched
  FROM repayments r
  LEFT JOIN (SELECT DISTINCT order_id FROM loan_orders) o ON r.order_id = o.order_id
  LEFT JOIN (SELECT DISTINCT order_id, user_id FROM loan_orders) p
    ON r.order_id = p.order_id AND r.user_id = p.user_id)
SELECT user_id, order_id, installment_no, created_at, due_date, principal_cents,
       outstanding_cents, days_overdue, repaid_days_overdue, reason
FROM f, (VALUES ('null_user'), ('null_balance'), ('null_lateness'), ('over_principal'),
                ('unknown_order'), ('user_mismatch')) v(reason)
WHERE (reason = 'null_user' AND user_id IS NULL)
   OR (reason = 'null_balance' AND outstanding_cents IS NULL)
   OR (reason = 'null_lateness' AND days_overdue IS NULL)
   OR (reason = 'over_principal' AND outstanding_cents > principal_cents)
   OR (reason = 'unknown_order' AND NOT known)
   OR (reason = 'user_mismatch' AND user_id IS NOT NULL AND known AND NOT matched)
"""

PROFILE_MANAGER_CONFLICTS_SQL = """
WITH p AS (SELECT user_id,
                  list_sort(list_distinct(list(CASE WHEN manager_id > 0 THEN manager_id END)
                    FILTER (WHERE manager_id > 0))) AS pm
           FROM user_profiles GROUP BY user_id),
     l AS (SELECT user_id,
                  list_sort(list_distinct(list(manager_id) FILTER (WHERE manager_id IS NOT NULL)))
                    AS lm
           FROM user_managers GROUP BY user_id)
SELECT p.user_id, coalesce(pm, []) AS profile_managers, coalesce(lm, []) AS link_managers
FROM p JOIN l ON p.user_id = l.user_id
WHERE coalesce(pm, []) <> coalesce(lm, [])
"""

REGION_COVERAGE_GAPS_SQL = """
WITH r AS (SELECT region_user_id, count(*) AS n FROM user_regions GROUP BY 1)
SELECT o.product_id, count(DISTINCT o.order_id) AS orders,
       count(DISTINCT CASE WHEN r.n IS NULL THEN o.order_id END) AS orders_no_region,
       count(DISTINCT CASE WHEN r.n >= 2 THEN o.order_id END) AS orders_multi_region,
       CAST(sum(CASE WHEN r.n IS NULL THEN o.total_amount END) AS DOUBLE) / 100
         AS principal_no_region
FROM loan_orders o LEFT JOIN r ON o.user_id = r.region_user_id
WHERE o.state >= 350 AND o.total_amount > 0
GROUP BY 1
"""
