"""Per-group measures over an entity (user or order): conditional distinct counts and sums.

A report such as "distinct users at least 30 days late, and their outstanding balance, per
manager" needs several ``count(distinct case when ... then user end)`` at once. Spark plans many
distinct aggregates with an ``Expand`` that copies every row once per distinct input and
shuffles all copies. Here the work runs in two aggregations instead:

1. group by the report keys and the entity, with partial (map-side) aggregation, keeping for
   each condition whether any row of the entity met it, and partial sums;
2. group by the report keys, counting entities whose flag is set and adding the partial sums.

Both shuffles carry at most one row per (key, entity) per map task, so a single hot entity that
holds a large share of the rows is collapsed before it is shuffled. Sums of ``BIGINT`` cents are
exact, so the two-step sum equals the one-step sum.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def entity_measures(
    df: DataFrame,
    keys: Sequence[str],
    entity: str,
    counts: Mapping[str, Column | None] | None = None,
    sums: Mapping[str, Column] | None = None,
    maxes: Mapping[str, Column] | None = None,
    mins: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Distinct-entity counts and sums per ``keys``.

    ``counts`` maps an output name to a row condition; the measure is the number of distinct
    non-NULL entities with at least one row where the condition is true (``None`` counts every
    non-NULL entity). ``sums``, ``maxes`` and ``mins`` aggregate a column over all rows of the
    group, NULL when no row contributes. With no keys the result is one row, also for empty
    input.
    """
    counts = dict(counts or {})
    sums = dict(sums or {})
    maxes = dict(maxes or {})
    mins = dict(mins or {})

    first = []
    for i, (_, cond) in enumerate(counts.items()):
        flag = F.lit(1) if cond is None else F.when(cond, F.lit(1))
        first.append(F.max(flag).alias(f"_c{i}"))
    for i, (_, col) in enumerate(sums.items()):
        first.append(F.sum(col).alias(f"_s{i}"))
    for i, (_, col) in enumerate(maxes.items()):
        first.append(F.max(col).alias(f"_x{i}"))
    for i, (_, col) in enumerate(mins.items()):
        first.append(F.min(col).alias(f"_n{i}"))
    if not first:
        first.append(F.lit(1).alias("_one"))

    per_entity = df.groupBy(*keys, entity).agg(*first)

    has_entity = F.col(entity).isNotNull()
    second = []
    for i, name in enumerate(counts):
        second.append(F.count(F.when(has_entity & (F.col(f"_c{i}") == 1), F.lit(1))).alias(name))
    for i, name in enumerate(sums):
        second.append(F.sum(f"_s{i}").alias(name))
    for i, name in enumerate(maxes):
        second.append(F.max(f"_x{i}").alias(name))
    for i, name in enumerate(mins):
        second.append(F.min(f"_n{i}").alias(name))
    if not second:
        second.append(F.count(F.lit(1)).alias("_groups"))
    if keys:
        return per_entity.groupBy(*keys).agg(*second)
    return per_entity.agg(*second)
