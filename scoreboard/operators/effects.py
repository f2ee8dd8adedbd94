"""Values as a middle plus what their player and their item usually add."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreboard.session import run_folder


def joint_effects(obs: DataFrame, group: str, player: str, item: str, value: str, bend: float | None = None,
                  max_sweeps: int = 300, tol: float = 2e-3) -> tuple[DataFrame, DataFrame]:
    """Fit ``value = middle + player_effect + item_effect + residual`` in each ``group``.

    The fit minimises the summed losses of the residuals plus half of all squared effects.  The loss of
    a residual r is r*r/2; beyond ``bend`` it grows linearly only, so that a few odd values hardly sway
    the fit.  Rows with a null take no part.

    Players and items are refitted in turn, with residuals beyond ``bend`` weighed down by their size;
    no such step raises the sum.  The observations stay where they are: effects are small tables that
    Spark sends to them while their stored size allows it, and joins by shuffle beyond that.  A refit
    shuffles one partial sum for each key and task, so a player with a third of all rows costs nothing extra.

    Returns ``(players, items)``: the former with ``player_effect``, the latter with ``item_effect`` and
    ``middle``.  No item's ``middle + item_effect`` is further than about ``tol`` from the minimum's; a
    fit that has not settled after ``max_sweeps`` raises an error.
    """
    spark, folder = obs.sparkSession, run_folder(obs.sparkSession, "joint_effects")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    cells = stored(obs.dropna(subset=[group, player, item, value]).groupBy(group, player, item, F.col(value).alias("_value"))
                   .agg(F.count("*").alias("_n")), "cells")
    players = stored(cells.select(group, player, F.lit(0.0).alias("player_effect")).distinct(), "players")
    items = stored(cells.groupBy(group, item).agg(F.lit(0.0).alias("item_effect"), F.lit(0.0).alias("middle")), "items")

    def refit(key: str, effect: str, fixed: str, weigh: bool) -> DataFrame:
        """The best middle and effects of one side while the other side's stay."""
        left = F.col("_value") - F.col(fixed)
        residual = F.abs(left - F.col("middle") - F.col(effect))
        weight = F.col("_n") * (F.when(residual > bend, bend / residual).otherwise(1.0) if weigh else F.lit(1.0))
        sums = (cells.join(players, [group, player]).join(items, [group, item]).groupBy(group, key)
                .agg(F.sum(weight).alias("_w"), F.sum(weight * left).alias("_sum"), F.first(F.col("middle") + F.col(effect)).alias("_before")))
        # One row for each group.
        middle = sums.groupBy(group).agg((F.sum(F.col("_sum") / (F.col("_w") + 1)) / F.sum(F.col("_w") / (F.col("_w") + 1))).alias("middle"))
        own = (F.col("_sum") - F.col("middle") * F.col("_w")) / (F.col("_w") + 1)
        return sums.join(F.broadcast(middle), group).select(group, key, own.alias(effect), "middle", "_before")

    moved = None
    for sweep in range(max_sweeps):
        weigh = bend is not None and sweep > 0
        players = stored(refit(player, "player_effect", "item_effect", weigh).drop("middle", "_before"), f"players_{sweep}")
        fitted = stored(refit(item, "item_effect", "player_effect", weigh), f"items_{sweep}")
        items = fitted.drop("_before")
        before, moved = moved, fitted.agg(F.max(F.abs(F.col("middle") + F.col("item_effect") - F.col("_before")))).first()[0] or 0.0
        # What is still to come, if the sweeps go on shrinking at this pace.
        pace = min(moved / before, 0.99) if before else 0.99
        if sweep > 1 and moved * pace / (1 - pace) < tol or moved == 0:
            return players, items
    raise ArithmeticError(f"effects still move by {moved} after {max_sweeps} sweeps")
