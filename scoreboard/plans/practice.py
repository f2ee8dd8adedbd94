"""How players practise: sittings, changes of form, and the time to full marks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreboard.functions.columns import play_instant
from scoreboard.plans.inputs import SeasonInputs
from scoreboard.plans.sql_inputs import parsed_date, parsed_instant, with_inputs

SCOPE = ["player_id", "tournament_year"]

#: All scores of all seasons, also those after a season's cutoff.
ALL_SCORES = """every AS (
  SELECT player_id, tournament_year, chart_id, date_added, fantastic_plus, ex_raw FROM x_scores
  UNION ALL SELECT player_id, tournament_year, chart_id, date_added, fantastic_plus, ex_raw FROM feed1)"""


def play_bursts(spark: SparkSession, base_dir: str, idle_seconds: int = 3600) -> DataFrame:
    """Sittings of each player-season: runs of scores at most ``idle_seconds`` apart.

    Spark's session windows merge them, so midnight and the order of arrival play no part. Scores
    without a usable play instant are left out.
    """
    scores = SeasonInputs(spark, base_dir).unified(cutoff=False)
    played = scores.withColumn("played_at", play_instant("date_added")).where("played_at is not null")
    # Instants have milliseconds; half of one more keeps scores exactly ``idle_seconds`` apart together.
    sitting = F.session_window("played_at", f"{idle_seconds * 1_000_000 + 500} microseconds")
    return played.groupBy(*SCOPE, sitting).agg(
        F.min("played_at").alias("started_at"), F.max("played_at").alias("ended_at"),
        F.count("*").alias("submissions"), F.size(F.collect_set("chart_id")).cast("long").alias("charts"),
        F.sum("fantastic_plus").alias("fa_plus_steps")).drop("session_window")


PLAY_BURSTS_SQL = with_inputs(
    ALL_SCORES,
    f"""timed AS (SELECT *, {parsed_instant('date_added')} AS t FROM every)""",
    """breaks AS (SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 3600 SECOND THEN 0 ELSE 1 END AS new
                  FROM timed WHERE t IS NOT NULL WINDOW w AS (PARTITION BY player_id, tournament_year ORDER BY t))""",
    """numbered AS (SELECT *, sum(new) OVER (PARTITION BY player_id, tournament_year ORDER BY t) AS burst FROM breaks)""") + """
SELECT player_id, tournament_year, min(t) AS started_at, max(t) AS ended_at, count(*) AS submissions,
       count(DISTINCT chart_id) AS charts, sum(fantastic_plus)::BIGINT AS fa_plus_steps
FROM numbered GROUP BY player_id, tournament_year, burst"""


def days_to_full_marks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The share of players still without 100.00 EX at a level, by days since they first played it.

    Players who never reach it are watched until their last play day of the season and count as open
    until then (the product-limit estimate of a survival curve).
    """
    i = SeasonInputs(spark, base_dir)
    levels = i.catalog.select("tournament_year", "chart_id", "level")
    scores = i.unified(cutoff=False, keep_raw_ex=True).where("score_date is not null").join(levels, ["tournament_year", "chart_id"], "left")
    watched = scores.groupBy(*SCOPE, "level").agg(
        F.min("score_date").alias("first"), F.max("score_date").alias("last"),
        F.min(F.when(F.col("ex_raw") == 10000, F.col("score_date"))).alias("reached"))
    # A window holds one player-season's levels.
    watched = watched.withColumn("last", F.max("last").over(Window.partitionBy(*SCOPE))).where("level is not null")
    days = F.datediff(F.coalesce("reached", "last"), "first").cast("long")
    ended = watched.groupBy("tournament_year", "level", days.alias("days")).agg(F.count("*").alias("ended"), F.count("reached").alias("finished"))
    # These windows hold one row for each day of a season.
    level = Window.partitionBy("tournament_year", "level")
    counted = ended.withColumn("players", F.sum("ended").over(level.orderBy(F.desc("days")))).where("finished > 0")
    left = F.product(1 - F.col("finished") / F.col("players")).over(level.orderBy("days"))
    return counted.select("tournament_year", "level", "days", "players", "finished", left.alias("share_open"))


DAYS_TO_FULL_MARKS_SQL = with_inputs(
    ALL_SCORES,
    f"""dated AS (SELECT e.*, {parsed_date('e.date_added')} AS d, c.level
        FROM every e LEFT JOIN catalog_cur c USING (tournament_year, chart_id) WHERE d IS NOT NULL)""",
    """ends AS (SELECT player_id, tournament_year, max(d) AS last_d FROM dated GROUP BY ALL)""",
    """watched AS (SELECT player_id, tournament_year, level, min(d) AS first_d,
                   min(d) FILTER (WHERE ex_raw = 10000) AS done_d FROM dated WHERE level IS NOT NULL GROUP BY ALL)""",
    """spans AS (SELECT w.tournament_year, w.level, done_d IS NOT NULL AS done, coalesce(done_d, last_d) - first_d AS days
                 FROM watched w JOIN ends USING (player_id, tournament_year))""",
    """steps AS (SELECT s.tournament_year, s.level, s.days, count(*) FILTER (WHERE done) AS finished,
                 (SELECT count(*) FROM spans o WHERE o.tournament_year = s.tournament_year AND o.level = s.level AND o.days >= s.days) AS players
                 FROM spans s GROUP BY ALL HAVING finished > 0)""") + """
SELECT tournament_year, level, days::BIGINT AS days, players, finished,
       product(1 - finished / players) OVER (PARTITION BY tournament_year, level ORDER BY days) AS share_open
FROM steps"""


def split_runs(values: np.ndarray, price: float = 3.0) -> list[int]:
    """Where runs of nearly equal values begin.

    The runs have the least sum of squared differences from their means, plus ``price`` times the
    values' noise times ln(n) for each run; of equal splits, the one with fewest runs. Starts of runs
    that can never be best again are given up on the way.
    """
    n = len(values)
    noise = np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0.0
    if noise == 0:
        return [0]
    fee = price * noise * np.log(n)
    centred = values - values.mean()
    total, square = np.concatenate([[0], np.cumsum(centred)]), np.concatenate([[0], np.cumsum(centred**2)])
    cost, runs, before = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    starts = np.zeros(1, int)
    slack = 1e-12 * max(square[-1], fee)
    for end in range(1, n + 1):
        spread = square[end] - square[starts] - (total[end] - total[starts]) ** 2 / (end - starts)
        price_of = cost[starts] + spread
        near = starts[price_of <= price_of.min() + slack]
        best = near[np.argmin(runs[near])]
        cost[end], runs[end], before[end] = price_of.min() + fee, runs[best] + 1, best
        starts = np.append(starts[price_of <= cost[end] + slack], end)
    found, at = [], n
    while at:
        at = before[at]
        found.append(int(at))
    return found[::-1]


def form_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of play days in which a player's accuracy stayed the same, whatever they played.

    A score's gain says how much less it misses than is usual on its chart; a day's mean gain is then
    split into runs for each player-season.
    """
    scores = SeasonInputs(spark, base_dir).unified(cutoff=False, keep_raw_ex=True)
    scores = scores.where("score_date is not null and ex_raw between 0 and 10000").select(*SCOPE, "chart_id", "score_date", F.log(10010 - F.col("ex_raw")).alias("missed"))
    usual = scores.groupBy("tournament_year", "chart_id").agg(F.avg("missed").alias("usual"))
    days = scores.join(usual, ["tournament_year", "chart_id"]).groupBy(*SCOPE, "score_date").agg(F.avg(F.col("usual") - F.col("missed")).alias("gain"))
    seasons = days.groupBy(*SCOPE).agg(F.sort_array(F.collect_list(F.struct("score_date", "gain"))).alias("days"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("days")
            flat, bounds = lists.flatten(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            gain, day = flat.field("gain").to_numpy(), flat.field("score_date")
            row, first, last, form = [], [], [], []
            for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                cuts = [a + c for c in split_runs(gain[a:b])] + [b]
                row += [i] * (len(cuts) - 1)
                first += cuts[:-1]
                last += [c - 1 for c in cuts[1:]]
                form += [float(np.exp(gain[c:d].mean())) for c, d in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_pydict({
                **{name: batch.column(name).take(pa.array(row, pa.int64())) for name in SCOPE},
                "first_day": day.take(pa.array(first, pa.int64())), "last_day": day.take(pa.array(last, pa.int64())),
                "play_days": pa.array(np.subtract(last, first) + 1, pa.int64()), "form": pa.array(form, pa.float64())})

    return seasons.mapInArrow(split, "player_id long, tournament_year string, first_day date, last_day date, play_days long, form double")
