"""Running totals in sorted order, for groups of any size up to the whole table.

A window over a group brings all its rows to one task. Here the table is cut into ranges of its sort
order instead: totals run within each range, and each range starts from the sum of those before it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.sources.store import stored_once


def sorted_ranges(rows: DataFrame, *order: str, number: int | None = None) -> DataFrame:
    """`rows` with column `part`, the number of the range of the sort order that a row lies in.

    They are written to the cluster's shared folder, as another run would draw other bounds. Rows that
    are equal in `order` may end up in several ranges, so that very common values are spread as well.
    Without a `number` of ranges, Spark's number of shuffle partitions holds.
    """
    ranged = rows.withColumn("part", F.spark_partition_id()).repartitionByRange(*[number] * bool(number), *order, "part")
    return stored_once(ranged.withColumn("part", F.spark_partition_id()), "ranges")


def _running(ranges: DataFrame, by: Sequence[str], order: Sequence[str], values: dict[str, Column],
             total: Callable[[Column | str], Column], joined: Callable[[Column, Column], Column]) -> DataFrame:
    """Totals within each range, each `joined` with the total of the ranges before it."""
    inside = Window.partitionBy(*by, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy(*by, "part").agg(*[total(v).alias(n) for n, v in values.items()]).select(
        *by, "part", *[total(n).over(earlier).alias(f"{n}_before") for n in values])
    return ranges.withColumns({n: total(v).over(inside) for n, v in values.items()}).join(starts, [*by, "part"]).select(
        *ranges.columns, *[joined(F.col(n), F.col(f"{n}_before")).alias(n) for n in values])


def running_sums(ranges: DataFrame, by: Sequence[str], order: Sequence[str], **values: Column) -> DataFrame:
    """Adds, for each named value, its sum over the rows of the same group up to this one.

    `ranges` comes from `sorted_ranges`, sorted by the group (`by`, without NULLs; it may be empty) and
    then as `order` says. Rows that are equal in `order` are taken one after the other.
    """
    return _running(ranges, by, order, values, F.sum, lambda here, before: here + F.coalesce(before, F.lit(0)))


def running_max(ranges: DataFrame, by: Sequence[str], order: Sequence[str], **values: Column) -> DataFrame:
    """Like `running_sums`, with the largest value so far; NULL until there is one.

    The largest `struct(time, value)` is the latest value known at each row's time.
    """
    return _running(ranges, by, order, values, F.max, F.greatest)
