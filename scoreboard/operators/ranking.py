"""Rankings: ties-aware positions, per-group top lists and record holders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def strict_position(df: DataFrame, part: list[str], value: str,
                    name: str = "position", block_width: int = 1024) -> DataFrame:
    """Add ``1 + number of rows in the partition with a strictly greater value``.

    NULL values rank after all others, tied among themselves.

    A plain ``rank()`` window would sort a whole partition (e.g. every player
    of a season) in one task.  Instead the values are first reduced to a
    histogram (partially aggregated), the histogram is cut into value blocks,
    and two small prefix sums give each distinct value its position: one over
    block totals, one over the values inside a block.  For integral values a
    block holds at most ``block_width`` distinct values, so no task's work
    grows with the number of rows.  The positions are joined back on
    (partition, value); AQE splits a hot value's partition if needed.
    """
    v = F.col(value)
    hist = df.groupBy(*part, value).agg(F.count(F.lit(1)).alias("_n"))
    vals = hist.where(v.isNotNull()).withColumn(
        "_blk", F.floor(v / F.lit(block_width)))
    blocks = vals.groupBy(*part, "_blk").agg(F.sum("_n").alias("_bn"))
    above_blocks = Window.partitionBy(*part).orderBy(F.col("_blk").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_above_blk", F.coalesce(F.sum("_bn").over(above_blocks), F.lit(0)))
    above_in = Window.partitionBy(*part, "_blk").orderBy(v.desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    vals = vals.withColumn("_above_in", F.coalesce(F.sum("_n").over(above_in), F.lit(0)))
    ranked = (vals.join(blocks, [*part, "_blk"])
              .select(*part, value, (F.lit(1) + F.col("_above_blk") + F.col("_above_in"))
                      .cast("long").alias(name)))
    totals = blocks.groupBy(*part).agg(F.sum("_bn").alias("_nonnull"))
    nulls = (hist.where(v.isNull()).join(totals, part, "left")
             .select(*part, value, (F.lit(1) + F.coalesce(F.col("_nonnull"), F.lit(0)))
                     .cast("long").alias(name)))
    positions = ranked.unionByName(nulls).withColumnRenamed(value, "_v")
    for p in part:
        positions = positions.withColumnRenamed(p, f"_p_{p}")
    cond = F.col(value).eqNullSafe(F.col("_v"))
    for p in part:
        cond = cond & F.col(p).eqNullSafe(F.col(f"_p_{p}"))
    out = df.join(positions, cond, "left")
    return out.drop("_v", *[f"_p_{p}" for p in part])


def position_in_many(df: DataFrame, part: list[str], value: str,
                     name: str = "position", block_width: int = 1 << 16) -> DataFrame:
    """``strict_position`` for many partitions of like size, such as the days of a season.

    The rows are ranked where they lie, with no join on their values.  Blocks
    of ``block_width`` values split each partition further, so that a task
    need not sort a whole one; the rows in higher blocks are counted
    beforehand.  Only rows of one partition with equal values always share a
    task.  The ``part`` columns must not be NULL.
    """
    # NULL ranks last, so its block comes after all others.
    block = F.coalesce(F.floor(F.col(value) / F.lit(block_width)), F.lit(-2**63))
    rows = df.withColumn("_blk", block)
    higher = Window.partitionBy(*part).orderBy(F.col("_blk").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = (rows.groupBy(*part, "_blk").agg(F.count(F.lit(1)).alias("_n"))
              .select(*part, "_blk", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_above")))
    in_block = Window.partitionBy(*part, "_blk").orderBy(F.col(value).desc())
    ranked = rows.withColumn("_rank", F.rank().over(in_block)).join(blocks, [*part, "_blk"])
    return ranked.select(*df.columns, (F.col("_above") + F.col("_rank")).alias(name))


def rows_at_group_max(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Every row whose non-NULL ``value`` equals its group's maximum
    (groups are matched by equality, so a NULL group key matches nothing).

    The maximum is a partially aggregated group-by; the rows are then found
    with an equi-join on (group, value), so no window has to hold a whole
    (possibly huge) group in one task.
    """
    best = df.groupBy(*by).agg(F.max(value).alias("_best"))
    return df.join(best.withColumnRenamed("_best", value), [*by, value], "left_semi")


def count_overtakes(standings: DataFrame, by: list[str], before: str, now: str) -> DataFrame:
    """Add ``overtook`` and ``overtaken_by``: rows of the group that were strictly ahead in ``before`` and
    are strictly behind in ``now``, and the other way round. Values are whole numbers from 0 on.

    Two different values first differ in one binary digit. So for every digit, rows whose higher
    digits agree are counted over ``now``: those with a one were ahead of those with a zero. The
    counts are per distinct value of ``now``, so that no window grows with the number of rows.
    """
    pairs = standings.groupBy(*by, before, now).agg(F.count("*").alias("_n"))
    digits = int(pairs.agg(F.max(before)).first()[0] or 0).bit_length() or 1
    parted = (pairs.withColumn("_digit", F.explode(F.sequence(F.lit(0), F.lit(digits - 1))))
              .withColumn("_higher", F.expr(f"shiftright({before}, _digit + 1)"))
              .withColumn("_one", F.expr(f"shiftright({before}, _digit) & 1")))
    group = [*by, "_digit", "_higher"]
    cells = parted.groupBy(*group, now).agg(F.sum(F.col("_n") * F.col("_one")).alias("_ones"), F.sum(F.col("_n") * (1 - F.col("_one"))).alias("_zeros"))
    rest = Window.partitionBy(*group).rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select(*group, now, F.sum("_ones").over(rest.orderBy(now)).alias("_behind"), F.sum("_zeros").over(rest.orderBy(F.desc(now))).alias("_ahead"))
    counts = parted.join(cells, [*group, now]).groupBy(*by, before, now).agg(
        F.sum(F.when(F.col("_one") == 0, F.coalesce("_behind", F.lit(0))).otherwise(0)).alias("overtook"),
        F.sum(F.when(F.col("_one") == 1, F.coalesce("_ahead", F.lit(0))).otherwise(0)).alias("overtaken_by"))
    return standings.join(counts, [*by, before, now])
