"""Helpers for expressions in built-in functions, and tables kept in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` applied to `value`, which is computed once even where `body` uses it in lambdas."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def shared_folder(df: DataFrame) -> str:
    """The folder in spark.checkpoint.dir, which the driver and all executors share."""
    spark = df.sparkSession
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return folder


def settled(df: DataFrame, label: str) -> DataFrame:
    """`df` written as Parquet to the shared folder and read again.

    This cuts its lineage, so lost executors cost no recomputation, and lets Spark plan with the
    table's real size. The files stay, as checkpoints do, until the folder is cleared.
    """
    path = f"{shared_folder(df)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(df: DataFrame) -> DataFrame:
    """Every row of `df` under a `key` of its own, unique and never null; its columns are in `row`.

    The keys are written down with the rows, so they stay the same however often the table is read.
    """
    return settled(df.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "rows")
