"""Overdue-risk score: the chance that a borrower becomes 30 or more days overdue.

Features are per-user aggregates of the application, profile, limit, grant, manager-link,
region and decision-log tables, built by one aggregation on the user over the union of their
rows. Instalments give only the label. The model is Spark ML's logistic regression, trained on
the executors with tree aggregation; it is deterministic for the same input.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens import policy
from creditlens.functions.columns import payload_token, token_number
from creditlens.operators.rollups import repayment_rollup
from creditlens.sources.store import shared_dir


def risk_labels(repayments: DataFrame) -> DataFrame:
    """1 for users at least 30 days overdue, 0 for users with a smaller known lateness."""
    return repayment_rollup(repayments, ["user_id"]).where(
        F.col("user_id").isNotNull() & F.col("days_overdue").isNotNull()
    ).select("user_id", (F.col("days_overdue") >= 30).cast("double").alias("label"))


def _log_cents(c: str) -> F.Column:
    return F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0)) / 100)


def risk_features(profiles: DataFrame, applications: DataFrame, limits: DataFrame,
                  grants: DataFrame, links: DataFrame, regions: DataFrame,
                  logs: DataFrame) -> DataFrame:
    """One row per user with numeric features.

    Every source row is projected to the feature columns it feeds (the others NULL), the
    projections are unioned, and a single aggregation on the user builds all features: one
    shuffle, with partial aggregation, instead of one aggregation and one join per source.
    """
    seg = F.col("user_type")
    flag = F.lit(1)
    parts = [
        profiles.select(
            "user_id",
            F.when(seg.isin(0, 1, 3), flag).alias("p_student"),
            F.when(seg == 240, flag).alias("p_vocational"),
            F.when(seg.isin(220, 230), flag).alias("p_worker"),
            F.when(seg == 200, flag).alias("p_cash_advance"),
            _log_cents("used_credit_cents").alias("p_used_log"),
            F.try_divide(F.col("used_credit_cents"), F.col("credit_limit_cents"))
            .alias("p_utilisation"),
            F.when(F.col("manager_id") > 0, flag).alias("p_has_manager"),
            flag.alias("p_row")),
        applications.select(
            "user_id", flag.alias("a_row"),
            F.when(F.col("state") >= policy.APPROVED_STATE, flag).alias("a_approved"),
            F.when(F.col("state") == 300, flag).alias("a_rejected"),
            F.when(F.col("sub_business_type").isin(*policy.AUTO_SUB_TYPES), flag)
            .alias("a_auto"),
            F.when(F.col("auth_channel") == policy.OFFLINE_CHANNEL, flag).alias("a_offline")),
        limits.select("user_id", _log_cents("credit_limit_cents").alias("l_limit_log"),
                      flag.alias("l_row")),
        grants.select("user_id", _log_cents("credit_limit_cents").alias("g_limit_log"),
                      flag.alias("g_row")),
        links.select("user_id", F.when(F.col("manager_id").isNotNull(), flag).alias("k_link")),
        regions.select(F.col("region_user_id").alias("user_id"), flag.alias("r_row")),
        logs.where(F.col("scene") == policy.MULTI_LENDER_SCENE).select(
            "user_id",
            token_number(payload_token("payload", policy.FEATURE_12MON)).alias("m_12"),
            token_number(payload_token("payload", policy.FEATURE_3MON)).alias("m_3"),
            flag.alias("m_row")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    rows = rows.where(F.col("user_id").isNotNull())
    maxed = ("p_student", "p_vocational", "p_worker", "p_cash_advance", "p_used_log",
             "p_utilisation", "p_has_manager", "l_limit_log", "g_limit_log", "m_12", "m_3")
    counted = ("p_row", "a_row", "a_approved", "a_rejected", "a_auto", "a_offline", "l_row",
               "g_row", "k_link", "r_row", "m_row")
    return rows.groupBy("user_id").agg(
        *[F.max(c).alias(f"f_{c}") for c in maxed],
        *[F.count(c).alias(f"f_{c}") for c in counted])


def training_rows(profiles: DataFrame, applications: DataFrame, limits: DataFrame,
                  grants: DataFrame, links: DataFrame, regions: DataFrame, logs: DataFrame,
                  repayments: DataFrame) -> DataFrame:
    """Labelled users with their features (missing features 0), one row per user."""
    feats = risk_features(profiles, applications, limits, grants, links, regions, logs)
    cols = feature_columns(feats)
    return risk_labels(repayments).join(feats, "user_id", "left").select(
        "user_id", "label",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols])


def feature_columns(df: DataFrame) -> list[str]:
    """The feature columns of a feature or training frame."""
    return [c for c in df.columns if c.startswith("f_")]


def fit_risk_model(rows: DataFrame) -> PipelineModel:
    """Standardise the features and fit a logistic regression of the label on them."""
    cols = feature_columns(rows)
    return Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                           regParam=0.01, elasticNetParam=0.0, standardization=False),
    ]).fit(rows)


def score_rows(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Probability of the bad label for each row's user."""
    return model.transform(rows).select(
        "user_id", vector_to_array("probability")[1].alias("score"))


def overdue_risk_score(profiles: DataFrame, applications: DataFrame, limits: DataFrame,
                       grants: DataFrame, links: DataFrame, regions: DataFrame,
                       logs: DataFrame, repayments: DataFrame) -> DataFrame:
    """Train on every labelled user and score all of them; higher means more likely bad."""
    rows = training_rows(profiles, applications, limits, grants, links, regions, logs,
                         repayments)
    # Fitting reads the training rows many times; a reliable checkpoint in the cluster's shared
    # checkpoint folder computes them once and survives the loss of an executor.
    shared_dir(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    return score_rows(fit_risk_model(rows), rows)
