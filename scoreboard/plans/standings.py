"""Standings beyond points: who beats whom, and changes from week to week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreboard.operators.models import order_strengths
from scoreboard.operators.progression import song_points_progression
from scoreboard.operators.ranking import count_overtakes, strict_position
from scoreboard.plans.inputs import SeasonInputs
from scoreboard.plans.sql_inputs import with_inputs
from scoreboard.session import checkpoint_root


def weekly_overtakes(spark: SparkSession, base_dir: str, k: int = 75) -> DataFrame:
    """Per week and player, song points on Sunday, the players overtaken since the last one, and those
    who overtook them. A player new to the standings had no points before."""
    checkpoint_root(spark)
    kept = SeasonInputs(spark, base_dir).feed().where("points is not null and score_date is not null")
    sunday = F.next_day(F.date_sub("date_played", 1), "SUN")
    weeks = (song_points_progression(kept, k=k).groupBy("player_id", "tournament_year", sunday.alias("week_end"))
             .agg(F.max_by("running_sp", "date_played").alias("song_points")))
    # The last week of a season: one row per season.
    last = weeks.groupBy("tournament_year").agg(F.max("week_end").alias("last"))
    career = Window.partitionBy("player_id", "tournament_year").orderBy("week_end")
    until = F.coalesce(F.date_sub(F.lead("week_end").over(career), 7), F.col("last"))
    each = F.explode(F.sequence("week_end", "until", F.expr("interval 7 days")))
    standings = (weeks.join(F.broadcast(last), "tournament_year").withColumn("until", until)
                 .select("tournament_year", each.alias("week_end"), "player_id", "song_points"))
    before = F.coalesce(F.lag("song_points").over(career), F.lit(0)).alias("before")
    stored = standings.select("*", before).checkpoint()
    return count_overtakes(stored, ["tournament_year", "week_end"], "before", "song_points").select(
        "tournament_year", "week_end", "player_id", "song_points", "overtook", "overtaken_by")


WEEKLY_OVERTAKES_SQL = with_inputs(
    """kept AS (SELECT * FROM feed_scores WHERE points IS NOT NULL AND score_date IS NOT NULL)""",
    """spans AS (SELECT tournament_year, max(score_date) AS last_d FROM kept GROUP BY ALL)""",
    """debuts AS (SELECT player_id, tournament_year, min(score_date) AS first_d FROM kept GROUP BY ALL)""",
    """weeks AS (SELECT d.player_id, d.tournament_year, CAST(g.w AS DATE) AS week_end
                 FROM debuts d JOIN spans s USING (tournament_year),
                 LATERAL generate_series(date_trunc('week', first_d)::TIMESTAMP + INTERVAL 6 DAY,
                                         date_trunc('week', last_d)::TIMESTAMP + INTERVAL 6 DAY, INTERVAL 7 DAY) AS g(w))""",
    """charts AS (SELECT w.player_id, w.tournament_year, w.week_end, k.chart_id, max(k.points) AS points
                  FROM weeks w JOIN kept k ON k.player_id = w.player_id AND k.tournament_year = w.tournament_year
                   AND k.score_date <= w.week_end GROUP BY ALL)""",
    """ranked AS (SELECT *, row_number() OVER (PARTITION BY player_id, tournament_year, week_end ORDER BY points DESC) AS rn FROM charts)""",
    """now AS (SELECT player_id, tournament_year, week_end, sum(points)::BIGINT AS sp FROM ranked WHERE rn <= 75 GROUP BY ALL)""",
    """both_weeks AS (SELECT n.*, coalesce(p.sp, 0) AS was FROM now n LEFT JOIN now p
                ON p.player_id = n.player_id AND p.tournament_year = n.tournament_year AND p.week_end = n.week_end - 7)""") + """
SELECT a.tournament_year, a.week_end, a.player_id, a.sp AS song_points,
       count(*) FILTER (WHERE b.was > a.was AND b.sp < a.sp) AS overtook,
       count(*) FILTER (WHERE b.was < a.was AND b.sp > a.sp) AS overtaken_by
FROM both_weeks a JOIN both_weeks b ON a.tournament_year = b.tournament_year AND a.week_end = b.week_end
GROUP BY ALL"""


def player_strength(spark: SparkSession, base_dir: str) -> DataFrame:
    """Players rated by whom they beat on the charts they share, per season.

    Only the order of the best scores on a chart counts, so playing more charts earns no advantage by
    itself.
    """
    checkpoint_root(spark)
    scores = SeasonInputs(spark, base_dir).unified(cutoff=False, keep_raw_ex=True).where("ex_raw is not null")
    bests = scores.groupBy("tournament_year", "player_id", "chart_id").agg(F.max("ex_raw").alias("best"))
    rated = order_strengths(bests, ["tournament_year"], "player_id", "chart_id", "best")
    rated = rated.select("player_id", "tournament_year", F.col("items").alias("charts"), F.exp("s").alias("strength"))
    return strict_position(rated, ["tournament_year"], "strength", block_width=0.001)
