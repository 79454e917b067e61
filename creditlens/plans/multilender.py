"""Multi-lender application counts from the risk-engine decision log.

The risk engine logs, per decision, a payload of named features. In the multi-lender scene it
carries how many applications the applicant's id made to other lenders over three and twelve
months. The reports extract that token per log row (before any shuffle), reduce it per user,
and describe its distribution per month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens import policy
from creditlens.functions.columns import month_label, payload_token, token_number
from creditlens.policy import resolve_now


def payload_features(logs: DataFrame) -> DataFrame:
    """Every log row with its three- and twelve-month multi-lender tokens."""
    return logs.select(
        "record_id", "user_id", "log_date", "scene",
        payload_token("payload", policy.FEATURE_3MON).alias("token_3mon"),
        payload_token("payload", policy.FEATURE_12MON).alias("token_12mon"),
    )


def _scene_rows(logs: DataFrame, scene: int, start: dt.date, end: dt.date) -> DataFrame:
    return logs.where(
        (F.col("scene") == scene) & F.col("log_date").between(F.lit(start), F.lit(end))
    )


def multi_lender_by_user(logs: DataFrame, start: dt.date = dt.date(2017, 11, 1),
                         end: dt.date = dt.date(2017, 11, 30),
                         scene: int = policy.MULTI_LENDER_SCENE,
                         feature: str = policy.FEATURE_3MON,
                         numeric_max: bool = False) -> DataFrame:
    """Per user, the largest token of ``feature`` logged in the date range.

    The largest is taken in text order by default ('9' beats '10'); ``numeric_max`` takes the
    numerically largest whole-number token instead, returned as text.
    """
    token = payload_token("payload", feature)
    rows = _scene_rows(logs, scene, start, end).select("user_id", token.alias("t"))
    if numeric_max:
        value = F.max(token_number(F.col("t"))).cast("string")
    else:
        value = F.max("t")
    return rows.groupBy("user_id").agg(value.alias("value"))


def count_distribution(per_user: DataFrame) -> DataFrame:
    """Per month, from one row per (user, month) with value ``v``: users with a value of at
    least 0, the total of all values (NULL user and negatives included), their mean over those
    users, and users per count band."""
    has_user = F.col("user_id").isNotNull()
    v = F.col("v")
    bands = []
    for label, lo, hi in policy.COUNT_BANDS:
        cond = has_user & (v >= lo) if hi is None else has_user & v.between(lo, hi)
        bands.append(F.count(F.when(cond, F.lit(1))).alias(label))
    return (
        per_user.groupBy("month")
        .agg(
            F.count(F.when(has_user & (v >= 0), F.lit(1))).alias("users"),
            F.sum(v).alias("total"),
            *bands,
        )
        .select(
            "month", "users", "total",
            F.round(F.try_divide(F.col("total"), F.col("users")), 3).alias("average"),
            *[label for label, _, _ in policy.COUNT_BANDS],
        )
        .orderBy("month")
    )


def multi_lender_monthly(logs: DataFrame, now: dt.datetime | None = None,
                         start: dt.date = dt.date(2018, 4, 1),
                         scene: int = policy.MULTI_LENDER_SCENE,
                         feature: str = policy.FEATURE_12MON,
                         numeric_max: bool = False, pad_month: bool = False) -> DataFrame:
    """Monthly distribution of users' multi-lender counts from ``start`` through today.

    Per user and month of the log date, the largest token is taken in text order and then read
    as a whole number (non-numeric text gives NULL). ``numeric_max`` instead takes the largest
    whole-number token; ``pad_month`` writes months as ``2018-04`` so text order is time order.
    """
    now = resolve_now(now)
    rows = _scene_rows(logs, scene, start, now.date()).select(
        "user_id",
        month_label(F.col("log_date"), pad_month).alias("month"),
        payload_token("payload", feature).alias("t"),
    )
    if numeric_max:
        v = F.max(token_number(F.col("t")))
    else:
        v = token_number(F.max("t"))
    per_user = rows.groupBy("user_id", "month").agg(v.alias("v"))
    return count_distribution(per_user)


PAYLOAD_FEATURE_EXTRACT_SQL = """
SELECT record_id, user_id, log_date, scene,
  regexp_extract(payload,
    '"id_num_fraud_apply_count_3mon","value":(-[0-9]+|[A-Za-z0-9|]+)', 1) AS token_3mon,
  regexp_extract(payload,
    '"id_num_fraud_apply_count_12mon","value":(-[0-9]+|[A-Za-z0-9|]+)', 1) AS token_12mon
FROM decision_logs
"""

MULTI_LENDER_BY_USER_SQL = """
SELECT user_id, max(regexp_extract(payload,
    '"id_num_fraud_apply_count_3mon","value":(-[0-9]+|[A-Za-z0-9|]+)', 1)) AS value
FROM decision_logs
WHERE scene = 231050 AND log_date BETWEEN DATE '2017-11-01' AND DATE '2017-11-30'
GROUP BY user_id
"""


def ratio_half_up_sql(num: str, den: str, places: int) -> str:
    """SQL for ``num / den`` of integers rounded half away from zero to ``places`` decimals in
    exact integer arithmetic; NULL on a zero or NULL denominator."""
    scale = 10 ** places
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    return (f"CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE "
            f"sign({n}) * ((abs({n}) * {2 * scale} + {d}) // (2 * {d})) / {scale}.0 END")


def _monthly_sql(feature: str, month: str, per_user_value: str) -> str:
    return f"""
WITH t AS (
  SELECT user_id, {month} AS month,
         regexp_extract(payload, '"{feature}","value":(-[0-9]+|[A-Za-z0-9|]+)', 1) AS tok
  FROM decision_logs
  WHERE scene = 231050 AND log_date BETWEEN DATE '2018-04-01' AND DATE '2018-12-15'),
g AS (SELECT user_id, month, {per_user_value} AS v FROM t GROUP BY user_id, month)
SELECT month,
       count(CASE WHEN user_id IS NOT NULL AND v >= 0 THEN 1 END) AS users,
       CAST(sum(v) AS BIGINT) AS total,
       {ratio_half_up_sql("sum(v)", "count(CASE WHEN user_id IS NOT NULL AND v >= 0 THEN 1 END)", 3)}
         AS average,
       count(CASE WHEN user_id IS NOT NULL AND v = 0 THEN 1 END) AS band_0,
       count(CASE WHEN user_id IS NOT NULL AND v BETWEEN 1 AND 3 THEN 1 END) AS band_1_3,
       count(CASE WHEN user_id IS NOT NULL AND v BETWEEN 4 AND 6 THEN 1 END) AS band_4_6,
       count(CASE WHEN user_id IS NOT NULL AND v BETWEEN 7 AND 9 THEN 1 END) AS band_7_9,
       count(CASE WHEN user_id IS NOT NULL AND v >= 10 THEN 1 END) AS band_10_plus
FROM g GROUP BY month ORDER BY month
"""


_UNPADDED = "CAST(year(log_date) AS VARCHAR) || '-' || CAST(month(log_date) AS VARCHAR)"
_TEXT_MAX = ("CASE WHEN regexp_full_match(max(tok), '-?[0-9]+') "
             "THEN TRY_CAST(max(tok) AS BIGINT) END")
_NUM_MAX = "max(CASE WHEN regexp_full_match(tok, '-?[0-9]+') THEN TRY_CAST(tok AS BIGINT) END)"

MULTI_LENDER_MONTHLY_SQL = _monthly_sql(policy.FEATURE_12MON, _UNPADDED, _TEXT_MAX)
MULTI_LENDER_3MON_MONTHLY_SQL = _monthly_sql(policy.FEATURE_3MON, _UNPADDED, _TEXT_MAX)
MULTI_LENDER_MONTHLY_CORRECTED_SQL = _monthly_sql(
    policy.FEATURE_12MON, "strftime(log_date, '%Y-%m')", _NUM_MAX)
