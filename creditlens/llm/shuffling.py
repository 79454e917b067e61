"""Shuffles a table into shards with equally many rows, in two passes.

The first pass scatters the rows over buckets by a seeded hash; there are as many buckets as it takes
for each to fit in a task's memory. The second pass shuffles each bucket there (Fisher-Yates) and
writes it. The buckets one after the other are then a shuffled order of the whole table, which is cut
into shards. Texts are shuffled once and written once; beyond that, only rows are counted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def shuffle_bucket(seed: int, bucket: int, rows: pa.Table) -> pa.Table:
    """The rows of a bucket in shuffled order, whatever the order in which they arrive."""
    order = np.argsort(rows.column("hash").to_numpy(), kind="stable")
    order = order[np.random.default_rng((seed, bucket)).permutation(len(order))]
    return pa.table({"bucket": rows.column("bucket"), "place": np.arange(len(order)), "row": rows.column("row").take(order)})


def write_shuffled(rows: DataFrame, folder: str, seed: int = 0, key: str = "doc_id", text: str = "text",
                   bucket_bytes: int = 64 << 20) -> None:
    """Writes all rows to a new folder, in shuffled buckets of about `bucket_bytes` bytes of text.

    The hash takes in a row's key and text and the partition it is read from. So rows that have no key
    or repeat very often are spread like any others, and a task that runs again scatters its rows as
    before. The same seed and the same files, read in the same partitions, give the same order.
    """
    size = rows.agg(F.sum(F.octet_length(text))).first()[0] or 0
    hashed = F.xxhash64(F.lit(seed), key, text, F.spark_partition_id())
    scattered = rows.select(F.pmod(hashed, F.lit(1 + size // bucket_bytes)).alias("bucket"), hashed.alias("hash"),
                            F.struct("*").alias("row"))
    schema = StructType([scattered.schema["bucket"], StructField("place", LongType()), scattered.schema["row"]])
    scattered.groupBy("bucket").applyInArrow(
        lambda bucket, rows: shuffle_bucket(seed, bucket[0].as_py(), rows), schema).write.parquet(folder)


def read_shards(spark: SparkSession, folder: str, shards: int) -> DataFrame:
    """All rows of a shuffled folder with their `shard` (from 0) and `slot` in it (from 0, without gaps).

    Shards differ by one row at most; if there are fewer rows than shards, some stay empty. Columns of
    the table that have these names are replaced. A folder can be cut into any number of shards without
    writing it again.
    """
    rows = spark.read.parquet(folder)
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
                          F.sum("n").over(Window.partitionBy()).alias("total"))
    # One row for each bucket of some 64 MB: 40 MB for a table of 100 TB.
    placed = rows.join(F.broadcast(starts), "bucket").withColumn("at", F.col("start") + F.col("place"))
    placed = placed.withColumn("shard", F.expr(f"at * {shards} div total"))
    slot = F.expr(f"at - (shard * total + {shards - 1}) div {shards}")
    return placed.select("row", F.col("shard").cast("int"), slot.alias("slot")).select(
        *[F.col("row")[c].alias(c) for c in rows.schema["row"].dataType.names if c not in ("shard", "slot")], "shard", "slot")
