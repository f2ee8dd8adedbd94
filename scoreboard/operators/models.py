"""Statistical fits over score tables, as distributed aggregates.

* ``ols_by_group``: ordinary least squares of ``y`` on ``x`` per group from
  exact integer sufficient statistics (one partially aggregated pass).
* ``alternating_difficulty``: joint estimate of player skill and chart
  difficulty under ``ex = skill - difficulty`` by alternating least-squares
  refits, each refit a pair of group-bys; lineage is cut with a reliable
  ``checkpoint()`` every iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ols_by_group(df: DataFrame, by: list[str], x: str, y_scaled: str, scale: float = 100.0,
                 min_distinct_x: int = 2) -> DataFrame:
    """Fit ``y = intercept + slope * x`` per group.

    ``x`` and ``y_scaled`` must be integral (``y = y_scaled / scale``), so
    the sums are exact and the fit does not depend on row order.  Groups
    with fewer than ``min_distinct_x`` distinct ``x`` values are dropped;
    ``r2`` is NULL when every ``y`` is equal.
    """
    X, Y = F.col(x).cast("long"), F.col(y_scaled).cast("long")
    stats = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.sum(X).alias("sx"), F.sum(Y).alias("sy"),
        F.sum(X * X).alias("sxx"), F.sum(X * Y).alias("sxy"), F.sum(Y * Y).alias("syy"),
        F.count_distinct(X).alias("_dx"))
    n, sx, sy = F.col("n"), F.col("sx"), F.col("sy")
    sxx, sxy, syy = F.col("sxx"), F.col("sxy"), F.col("syy")
    dxx = (n * sxx - sx * sx).cast("double")
    dxy = (n * sxy - sx * sy).cast("double")
    dyy = (n * syy - sy * sy).cast("double")
    slope = dxy / dxx / scale
    intercept = (sy * sxx - sx * sxy).cast("double") / dxx / scale
    r2 = F.when(dyy > 0, dxy * dxy / (dxx * dyy))
    return stats.where(F.col("_dx") >= min_distinct_x).select(
        *by, n.alias("points"), slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2"))


def alternating_difficulty(obs: DataFrame, player: str, item: str, value: str,
                           max_iter: int = 500, tol: float = 1e-3,
                           group: list[str] | None = None):
    """Fit ``value ~ skill[player] - difficulty[item]`` by alternating refits.

    ``obs`` has one observation per (player, item).  Each iteration sets a
    player's skill to the mean of ``value + difficulty`` over its items, then
    an item's difficulty to the mean of ``skill - value`` over its players,
    re-centred so difficulties average zero within ``group`` (e.g. per
    season).  Stops when no difficulty moves more than ``tol``; a fit that
    has not settled after ``max_iter`` refits raises an error.  Returns ``(skills, difficulties, iterations)``.
    """
    const = not group
    if const:
        obs, group = obs.withColumn("_g", F.lit(0)), ["_g"]
    # The observations are re-read by every refit: store them once.
    obs = obs.select(*group, player, item, value).checkpoint()
    diff = obs.select(*group, item).distinct().withColumn("difficulty", F.lit(0.0))
    iterations = 0
    for iterations in range(1, max_iter + 1):
        skills = (obs.join(diff, [*group, item])
                  .groupBy(*group, player)
                  .agg(F.avg(F.col(value) + F.col("difficulty")).alias("skill")))
        raw = (obs.join(skills, [*group, player])
               .groupBy(*group, item)
               .agg(F.avg(F.col("skill") - F.col(value)).alias("_d")))
        # One centre per group: bounded by the number of groups (seasons).
        centre = raw.groupBy(*group).agg(F.avg("_d").alias("_c"))
        new = (raw.join(F.broadcast(centre), group)
               .select(*group, item, (F.col("_d") - F.col("_c")).alias("difficulty"))
               .checkpoint())
        moved = (new.join(diff.withColumnRenamed("difficulty", "_old"), [*group, item])
                 .agg(F.max(F.abs(F.col("difficulty") - F.col("_old"))).alias("m"))
                 .first()["m"])
        diff = new
        if moved is None or moved < tol:
            break
    else:
        raise ArithmeticError(f"difficulties still move by {moved} after {max_iter} refits")
    skills = (obs.join(diff, [*group, item]).groupBy(*group, player)
              .agg(F.avg(F.col(value) + F.col("difficulty")).alias("skill"),
                   F.count(F.lit(1)).alias("observations")))
    counts = obs.groupBy(*group, item).agg(F.count(F.lit(1)).alias("observations"))
    items = diff.join(counts, [*group, item])
    if const:
        skills, items = skills.drop("_g"), items.drop("_g")
    return skills, items, iterations


def additive_effects(obs: DataFrame, player: list[str], item: list[str], value: str,
                     weight: float = 3.0) -> tuple[DataFrame, DataFrame]:
    """Estimate ``value`` as an item's mean plus what its player usually adds.

    The player's part is the mean of ``value`` over the item means, the item's
    part is then the mean of what players leave to it.  Both are drawn towards
    zero, or the item's plain mean, as if ``weight`` further observations said
    so.  Returns ``(items, players)`` with columns ``item_effect`` and
    ``player_effect``.
    """
    plain = obs.groupBy(*item).agg(F.avg(value).alias("_plain"), F.count(value).alias("_n"))
    players = (obs.join(plain, item).groupBy(*player)
               .agg((F.sum(F.col(value) - F.col("_plain")) / (F.count(value) + weight)).alias("player_effect")))
    left = (obs.join(players, player).groupBy(*item)
            .agg(F.sum(F.col(value) - F.col("player_effect")).alias("_left")))
    items = plain.join(left, item).select(
        *item, ((F.col("_left") + weight * F.col("_plain")) / (F.col("_n") + weight)).alias("item_effect"))
    return items, players


def order_strengths(bests: DataFrame, group: list[str], player: str, item: str, value: str,
                    max_iter: int = 200, tol: float = 1e-3) -> DataFrame:
    """How strong players are by the order of their values on shared items.

    A player's chance on an item is exp(s) over the sum of exp(s) of all players whose value there is no
    higher.  The numbers ``s`` maximise, per group, the sum of the chances' logarithms minus half the
    sum of squares.  Every refit raises this sum: the others' strengths are held fixed and each
    player's own is solved for.  Sums over the players behind are taken per distinct value of an item,
    so windows grow with the range of ``value`` and not with the number of players.

    Returns ``(*group, player, items, s)``, each ``s`` within ``tol`` of the maximum's as far as the
    pace of the refits tells; one that has not settled after ``max_iter`` refits raises an error.
    """
    bests = bests.select(*group, player, item, value).checkpoint()
    strengths = bests.groupBy(*group, player).agg(F.count(F.lit(1)).alias("items")).withColumn("s", F.lit(0.0))
    cell, moved = [*group, item, value], None
    behind = Window.partitionBy(*group, item).orderBy(value)
    ahead = Window.partitionBy(*group, item).orderBy(F.desc(value))
    for _ in range(max_iter):
        sums = bests.join(strengths, [*group, player]).groupBy(*cell).agg(
            F.count(F.lit(1)).alias("_n"), F.sum(F.exp("s")).alias("_weight"))
        rates = (sums.withColumn("_all", F.sum("_weight").over(behind))
                 .select(*cell, F.sum(F.col("_n") / F.col("_all")).over(ahead).alias("_rate")))
        pull = bests.join(rates, cell).groupBy(*group, player).agg(F.sum("_rate").alias("_pull"))
        # Solves exp(s) * pull + s = items by Newton's method, from a start above the solution.
        start = F.least(F.col("items").cast("double"), F.greatest(F.lit(0.0), F.log(F.col("items") / F.col("_pull"))))
        solved = F.aggregate(F.sequence(F.lit(1), F.lit(12)), start, lambda s, _: s - (
            F.exp(s) * F.col("_pull") + s - F.col("items")) / (F.exp(s) * F.col("_pull") + 1))
        fresh = strengths.join(pull, [*group, player]).select(*group, player, "items", F.col("s").alias("_old"), solved.alias("s"))
        # The maximum's numbers add up to zero in each group.  One row per group.
        middle = fresh.groupBy(*group).agg(F.avg("s").alias("_middle"))
        fresh = (fresh.join(F.broadcast(middle), group)
                 .select(*group, player, "items", "_old", (F.col("s") - F.col("_middle")).alias("s")).checkpoint())
        before, moved = moved, fresh.agg(F.max(F.abs(F.col("s") - F.col("_old")))).first()[0] or 0.0
        strengths = fresh.drop("_old")
        pace = min(moved / before, 0.99) if before else 0.99
        if moved * pace / (1 - pace) < tol:
            return strengths
    raise ArithmeticError(f"strengths still move by {moved} after {max_iter} refits")
