"""Where reports and loads write: catalog tables, date-partitioned stores, shared scratch.

Report tables are written as a new version folder and then the catalog table is pointed at it,
so readers never see half-written files (for a moment during the swap they find no table), and a
re-run after an interrupted one simply writes another version. Earlier version folders are left in place for the operator's retention policy;
this module deletes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse folder, where catalog tables live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, a folder under the warehouse is set as the checkpoint
    directory, so lineage cuts and stream checkpoints never land on one machine's local disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    current = context.getCheckpointDir() if context is not None else None
    if current:
        return current.rstrip("/")
    if not configured:
        configured = f"{warehouse_dir(spark)}/_checkpoints"
        if context is None:
            spark.conf.set("spark.checkpoint.dir", configured)
    if context is not None:
        context.setCheckpointDir(configured)
        return (context.getCheckpointDir() or configured).rstrip("/")
    return configured.rstrip("/")


def stored_once(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read again.

    Its lineage ends there, so the loss of an executor costs no recomputation, and Spark plans with
    the table's real size. The files stay, as checkpoints do, until the folder is cleared.
    """
    path = f"{shared_dir(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_dir(spark: SparkSession, name: str) -> str:
    """Default folder of a named store under the warehouse."""
    return f"{warehouse_dir(spark)}/creditlens_store/{name}"


def replace_table(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Store ``df`` as catalog table ``name``, replacing any earlier contents.

    Works when the table does not exist yet. The rows go to a fresh version folder first; only
    a complete write is then registered under the name. An earlier managed table, whose files a
    drop would delete, is renamed instead. Returns the stored table.
    """
    spark = df.sparkSession
    base = (root or store_dir(spark, name)).rstrip("/")
    version = uuid.uuid4().hex
    location = f"{base}/version={version}"
    df.write.mode("errorifexists").parquet(location)
    if spark.catalog.tableExists(name):
        table = spark.catalog.getTable(name)
        if (table.tableType or "").upper() == "EXTERNAL":
            spark.sql(f"DROP TABLE {name}")
        else:
            spark.sql(f"ALTER TABLE {name} RENAME TO {name}_before_{version}")
    spark.catalog.createTable(name, path=location, source="parquet")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Remove table ``name`` from the catalog if it exists. Stored tables are registered over
    their version folders, so the data files stay where they are."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def replace_partitions(df: DataFrame, location: str, partition_col: str) -> None:
    """Write ``df`` into a store partitioned by ``partition_col``, replacing exactly the
    partitions present in ``df`` and leaving every other partition as it was.

    Rows are rebalanced on the partition column first: adaptive execution coalesces small days
    into few files and splits a day that holds a large share of the rows across several tasks,
    so neither tiny files nor one oversized task result.
    """
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(location)
    )


def replace_day(df: DataFrame, location: str, partition_col: str, day: dt.date) -> None:
    """Write ``df`` as the only contents of one day's partition, which ends up empty if ``df`` is."""
    df.drop(partition_col).write.mode("overwrite").parquet(f"{location}/{partition_col}={day:%Y-%m-%d}")


def read_store(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned store with its declared schema (partition column included)."""
    return spark.read.schema(schema).parquet(location)
