"""Loading exports: raw JSON, re-runs on changed input, and what a scan reads."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from scoreboard.plans import flatten, rankings, season
from scoreboard.plans.storage import read_latest_runs, read_snapshot
from scoreboard.sources import schemas as S
from scoreboard.sources.exports import EXPORT_KEYS, read_export_json

SEASON_END = dt.date(2023, 6, 19)


def submission(date, ex=9000, points=900):
    return {"dateAdded": date, "clearType": 1, "fantasticPlus": 5, "ex": ex, "points": points}


def entry(chart, scores, title="Song"):
    return {"id": chart, "points": 1000, "playstyle": 1, "title": title, "subtitle": None,
            "artist": "Artist", "pack": "Pack", "stepartist": "Author", "techDescription": "",
            "difficulty": "Hard", "meter": 9, "minBpm": 120.0, "maxBpm": 180.0, "isNoCmod": False,
            "topScore": scores[0] if scores else None, "scores": scores}


def export(export_id, player, day, charts):
    return {"export_id": export_id, "player_id": player, "tournament_year": "2023",
            "exported_at": dt.datetime(2023, 7, day), "source_file": None, "charts": charts}


# Made-up documents: player 1 was exported twice, and one date is malformed.
GOOD, BAD = "2023-04-01T10:00:00.000Z", "yesterday"
EXPORTS = [export(1, 1, 1, [entry(5, [submission(GOOD)])]),
           export(2, 1, 2, [entry(5, [submission(GOOD), submission(BAD)]), entry(6, [])]),
           export(3, 2, 1, [entry(5, [submission(GOOD, ex=None)]), entry(7, [submission(GOOD)])])]


def write_tables(spark, root, exports):
    root.mkdir(exist_ok=True)
    rows = [tuple(e[f] for f in S.SCORE_EXPORTS.names) for e in exports]
    spark.createDataFrame(rows, S.SCORE_EXPORTS).write.parquet(str(root / "score_exports.parquet"))
    spark.createDataFrame([("2023", "Open", dt.date(2023, 2, 1), SEASON_END)],
                          S.SEASONS).write.parquet(str(root / "seasons.parquet"))
    return str(root)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("exports") / "tables", EXPORTS)


@pytest.mark.parametrize("with_manifest", [False, True])
def test_json_documents_load_like_parquet(spark, tables, tmp_path, with_manifest):
    raw = tmp_path / "raw"
    raw.mkdir()
    for e in EXPORTS:
        doc = {"charts": e["charts"]}
        if not with_manifest:
            doc |= {k: e[k] for k in EXPORT_KEYS.names} | {"exported_at": e["exported_at"].isoformat()}
        (raw / f"player export {e['export_id']}.json").write_text(json.dumps(doc, indent=2))
    manifest = spark.createDataFrame(
        [(f"player export {e['export_id']}.json", *(e[k] for k in EXPORT_KEYS.names)) for e in EXPORTS],
        S.T.StructType([S.T.StructField("file_name", S.T.StringType()), *EXPORT_KEYS.fields]))
    docs = read_export_json(spark, str(raw), manifest if with_manifest else None)
    out, plain = str(tmp_path / "json"), str(tmp_path / "parquet")
    found = rows(flatten.ingest_exports(spark, tables, out, exports=docs))
    assert found == rows(flatten.ingest_exports(spark, tables, plain))
    assert [r[:4] for r in found] == [(1, "2023", 2, 2), (2, "2023", 3, 1)]
    schema = flatten.export_scores(spark, tables).schema
    for name in ("scores", "best_scores"):
        assert rows(read_latest_runs(spark, out, name, schema)) == rows(
            read_latest_runs(spark, plain, name, schema))


def test_rerun_on_corrected_input_replaces_every_table(spark, tables, tmp_path):
    out = str(tmp_path / "out")
    assert sum(r["bad_dates"] for r in flatten.ingest_exports(spark, tables, out).collect()) == 1
    mended = json.loads(json.dumps(EXPORTS, default=str).replace(BAD, GOOD))
    for e in mended:
        e["exported_at"] = dt.datetime.fromisoformat(e["exported_at"])
    again = flatten.ingest_exports(spark, write_tables(spark, tmp_path / "mended", mended), out).collect()
    assert sum(r["bad_dates"] for r in again) == 0
    assert sum(r["score_rows"] for r in again) == 4


def test_unfinished_run_is_not_read(spark, tables, tmp_path):
    from scoreboard.plans.storage import write_season_run
    out = str(tmp_path / "out")
    flatten.ingest_exports(spark, tables, out)
    scores = flatten.export_scores(spark, tables)
    before = rows(read_latest_runs(spark, out, "scores", scores.schema))
    write_season_run(scores.limit(1), f"{out}/scores", "9999-stopped-half-way")
    assert rows(read_latest_runs(spark, out, "scores", scores.schema)) == before


def test_report_is_refreshed_in_the_same_folder(spark, tables, tmp_path):
    out = str(tmp_path / "report")
    first = season.season_report(spark, tables, out)
    assert first.count() == 2
    only = write_tables(spark, tmp_path / "one", EXPORTS[:1])
    second = rows(season.season_report(spark, only, out))
    assert len(second) == 1
    assert rows(read_snapshot(spark, out, first.schema)) == second


def test_chart_attributes_are_read_without_submissions(spark, tables):
    def read(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        return " ".join(re.findall(r"ReadSchema: \S+", plan))

    length = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(length)
    spark.conf.set(length, 10000)
    charts = read(flatten.export_charts(spark, tables))
    spark.conf.set(length, before)
    assert "stepartist" in charts
    assert "scores" not in charts and "topScore" not in charts and "dateAdded" not in charts


def test_many_players_tied_for_first(spark, tmp_path):
    made = [export(p, p, 1, [entry(5, [submission(GOOD, ex=10000 if p <= 12 else 9000)])])
            for p in range(1, 16)]
    folder = write_tables(spark, tmp_path / "ties", made)
    spark.createDataFrame([], S.SCORE_FEED).write.parquet(f"{folder}/score_feed.parquet")
    top = rankings.chart_leaderboard(spark, folder)
    assert sorted((r["place"], r["player_id"]) for r in top.collect()) == [(1, p) for p in range(1, 13)]
    wider = rankings.chart_leaderboard(spark, folder, n=13).where(F.col("place") == 13)
    assert sorted(r["player_id"] for r in wider.collect()) == [13, 14, 15]


def test_figures_shuffle_no_documents(spark, tables):
    """Without broadcasts too, only keys and figures are exchanged."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    plans = [job(spark, tables)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        for job in (season.max_ex, season.song_points, season.season_report_frame)]
    for key, value in before.items():
        spark.conf.set(key, value)
    for plan in plans:
        moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
        assert moved and "export_id" in " ".join(moved)
        assert not any("_scores#" in columns or "_top#" in columns for columns in moved)


def test_documents_of_a_table_load_like_those_of_a_folder(spark, tmp_path):
    # Documents made up for the test; the second is cut off and the third is empty.
    keys = '"player_id": 7,\n "tournament_year": "2023", "exported_at": "2023-05-01T00:00:00Z"'
    texts = ['{%s,\n "charts": [{"id": 1, "scores": []}, {"id": 2}]}' % keys, '{%s,\n "charts": [{"id"' % keys, ""]
    spark.createDataFrame([("2023", None)], "tournament_year string, cutoff_date date").write.parquet(f"{tmp_path}/seasons.parquet")
    table = spark.createDataFrame(list(enumerate(texts, 1)), "export_id long, text string")
    found = flatten.load_json_exports(spark, str(tmp_path), table).orderBy("export_id").collect()
    assert [tuple(r) for r in found] == [(1, "loaded", 7, "2023", 2, 0, 0), (2, "damaged", None, None, 0, 0, 0), (3, "damaged", None, None, 0, 0, 0)]
    for i, text in enumerate(texts[:2], 1):
        (tmp_path / "raw" / f"export_id={i}").mkdir(parents=True)
        (tmp_path / "raw" / f"export_id={i}" / "document.json").write_text(text)
    assert flatten.load_json_exports(spark, str(tmp_path), f"{tmp_path}/raw").orderBy("export_id").collect() == found[:2]
