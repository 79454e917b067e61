"""Customers of managers who have left, handed over to employed managers of the same center."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.columns import real_user
from creditlens.operators.scans import running_sums, sorted_ranges
from creditlens.plans.customer_records import latest_profiles
from creditlens.sources.store import replace_table, stored_once

LINKS_TABLE = "customer_managers"
BLOCK = 10_000  # places that are listed in one row at a time


def free_places(staff: DataFrame, demand: DataFrame) -> DataFrame:
    """Who takes the first, second and so on of each center's customers: ``(center, place, manager_id)``.

    ``staff`` has a ``load`` per manager and center, ``demand`` the number of customers to place. Those
    with the lowest load are filled up first, until all who receive anybody are level.
    """
    in_order = Window.partitionBy("center").orderBy("load", "manager_id")
    before, level = in_order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("center")
    # A manager takes part once those with a lower load, filled up to that manager's, leave customers over.
    taking = (staff.join(demand, "center").withColumn("n", F.row_number().over(in_order))
              .withColumn("room", (F.col("n") - 1) * F.col("load") - F.coalesce(F.sum("load").over(before), F.lit(0)))
              .where("room < demand"))
    shares = taking.withColumn("total", F.sum("load").over(level) + F.col("demand")).withColumn("k", F.count("*").over(level)).withColumn(
        "share", F.expr("total div k + if(n <= total % k, 1, 0) - load"))
    ends = shares.withColumn("last", F.sum("share").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).where("share > 0")
    blocks = ends.select("center", "manager_id", "last", F.explode(F.expr(f"sequence(last - share + 1, last, {BLOCK}L)")).alias("start"))
    return blocks.select("center", "manager_id", F.explode(F.expr(f"sequence(start, least(start + {BLOCK - 1}, last))")).alias("place"))


def handed_over(links: DataFrame, managers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each customer without an employed manager, with center and new manager.

    The new manager is NULL where the customer's center is unknown or employs nobody. Afterwards, a
    manager who received anybody has at most one customer more than any other of the center. The same
    input gives the same result. Test accounts are left alone.
    """
    staff = managers.where("employed = 1").groupBy("manager_id").agg(F.min(F.trim("center")).alias("center"))
    held = links.where(real_user()).select("user_id", "manager_id").distinct().join(
        staff.select("manager_id", F.lit(True).alias("served")), "manager_id", "left")
    loads = held.where("served").groupBy("manager_id").agg(F.count("*").alias("load"))
    waiting = held.groupBy("user_id").agg(F.max("served").alias("served")).where("served is null").select("user_id")
    homes = latest_profiles(profiles.join(waiting, "user_id", "left_semi")).select("user_id", F.trim("p.center").alias("center"))

    # Customers are numbered over sorted ranges, as one center may have very many of them.
    ranges = sorted_ranges(waiting.join(homes, "user_id", "left"), "center", "user_id")
    numbered = running_sums(ranges.where("center is not null"), ["center"], ["user_id"], place=F.lit(1))
    places = free_places(staff.join(loads, "manager_id", "left").fillna(0, ["load"]),
                         ranges.groupBy("center").agg(F.count("*").alias("demand")))
    return numbered.join(places, ["center", "place"], "left").select(
        "user_id", "center", F.col("manager_id").alias("new_manager_id")).unionByName(
        ranges.where("center is null").select("user_id", "center", F.lit(None).cast("bigint").alias("new_manager_id")))


def reassign_customers(links: DataFrame, managers: DataFrame, profiles: DataFrame, name: str = LINKS_TABLE) -> DataFrame:
    """Stores all links after the handover as table ``name``; returns the customers handed over.

    Customers for whom no new manager was found keep their old links.
    """
    moves = stored_once(handed_over(links, managers, profiles), "handover")
    found = moves.where("new_manager_id is not null")
    replace_table(links.select("user_id", "manager_id").join(found, "user_id", "left_anti").unionByName(
        found.select("user_id", F.col("new_manager_id").alias("manager_id"))), name)
    return moves
