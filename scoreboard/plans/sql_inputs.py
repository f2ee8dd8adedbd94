"""Shared SQL (DuckDB dialect) that states the flat inputs in plain terms.

The job modules append a final query to these common table expressions to
say, independently of the DataFrame code, what each job returns.  Tables are
expected as views named after the Parquet files.
"""

# Shape of a well-formed export timestamp, and its format.
DATE_SHAPE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z"
DATE_FORMAT = "%Y-%m-%dT%H:%M:%S.%gZ"


def parsed_instant(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{DATE_SHAPE}') "
            f"THEN try_strptime({col}, '{DATE_FORMAT}') END")


def parsed_date(col: str) -> str:
    return f"CAST({parsed_instant(col)} AS DATE)"


FLAT_INPUTS = f"""
latest AS (
  SELECT * FROM score_exports
  QUALIFY row_number() OVER (PARTITION BY player_id, tournament_year
                             ORDER BY exported_at DESC, export_id DESC) = 1
),
entries AS (
  SELECT export_id, player_id, tournament_year,
         unnest(charts) AS e, generate_subscripts(charts, 1) AS entry_pos
  FROM latest
),
x_scores_raw AS (
  SELECT player_id, tournament_year, e.id AS chart_id, e.meter AS level,
         e.title AS title, e.difficulty AS difficulty, e.artist AS artist,
         e.points AS max_points, unnest(e.scores) AS s
  FROM entries
),
x_scores AS (
  SELECT player_id, tournament_year, chart_id, level, title, difficulty, artist,
         max_points, s.dateAdded AS date_added, s.clearType AS clear_type,
         s.fantasticPlus AS fantastic_plus, s.ex AS ex_raw, s.ex / 100 AS ex,
         s.points AS points, {parsed_date('s.dateAdded')} AS score_date
  FROM x_scores_raw
),
x_best AS (
  SELECT player_id, tournament_year, e.id AS chart_id, e.meter AS level,
         e.title AS title, e.difficulty AS difficulty, e.points AS max_points,
         e.topScore.dateAdded AS date_added, e.topScore.clearType AS clear_type,
         e.topScore.fantasticPlus AS fantastic_plus, e.topScore.ex AS ex_raw,
         e.topScore.ex / 100 AS ex, e.topScore.points AS points,
         {parsed_date('e.topScore.dateAdded')} AS score_date
  FROM entries
  WHERE e.topScore IS NOT NULL AND e.topScore.ex IS NOT NULL
),
scores AS (
  SELECT x.* FROM x_scores x LEFT JOIN seasons s USING (tournament_year)
  WHERE s.cutoff_date IS NULL OR x.score_date <= s.cutoff_date
),
best AS (
  SELECT x.* FROM x_best x LEFT JOIN seasons s USING (tournament_year)
  WHERE s.cutoff_date IS NULL OR x.score_date <= s.cutoff_date
),
feed1 AS (
  SELECT event_id, received_at, player_id, tournament_year, chart_id, date_added,
         clear_type, fantastic_plus, ex AS ex_raw, ex / 100 AS ex, points,
         {parsed_date('date_added')} AS score_date
  FROM score_feed
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
),
feed_scores AS (
  SELECT f.* FROM feed1 f LEFT JOIN seasons s USING (tournament_year)
  WHERE s.cutoff_date IS NULL OR f.score_date <= s.cutoff_date
),
unified AS (
  SELECT 'export' AS source, player_id, tournament_year, chart_id, date_added,
         score_date, clear_type, fantastic_plus, ex_raw, ex, points FROM scores
  UNION ALL
  SELECT 'feed' AS source, player_id, tournament_year, chart_id, date_added,
         score_date, clear_type, fantastic_plus, ex_raw, ex, points FROM feed_scores
),
catalog_cur AS (
  SELECT * FROM chart_catalog
  QUALIFY row_number() OVER (PARTITION BY tournament_year, chart_id
                             ORDER BY published_at DESC) = 1
)"""


def with_inputs(*ctes: str) -> str:
    """``WITH`` clause holding the flat inputs plus extra named CTEs."""
    extra = "".join(f",\n{c}" for c in ctes)
    return f"WITH {FLAT_INPUTS}{extra}\n"
