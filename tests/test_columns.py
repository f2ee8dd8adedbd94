"""Scalar expressions: date parsing, exact means, composite ids, text keys."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from scoreboard.functions.columns import half_up_mean, padded_chart_id, play_instant, score_date
from scoreboard.functions.text import fold_key, song_key


def test_score_date_accepts_only_the_export_shape(spark):
    texts = ["2023-04-07T18:19:36.705Z", "2023-04-07T18:19:36Z", "2023-04-07T18:19:36.705+00:00",
             "2023-04-07t18:19:36.705z", "2023-04-07T18:19:36.7Z", "junk", "", None,
             "2023-02-30T10:00:00.000Z", "2023-06-19T23:59:59.999Z"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(score_date("d")).collect()]
    assert got == [dt.date(2023, 4, 7), None, None, None, None, None, None, None, None,
                   dt.date(2023, 6, 19)]


def test_score_date_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2023-06-19T23:59:59.999Z",), ("2024-03-10T02:30:00.000Z",),
                                ("2023-06-19T23:59:60.000Z",)], "d string")
    cols = [score_date("d"), F.unix_micros(play_instant("d"))]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        found = {}
        for zone in ["Pacific/Kiritimati", "America/New_York", "UTC"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            found[zone] = [tuple(r) for r in df.select(*cols).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found["Pacific/Kiritimati"] == found["America/New_York"] == found["UTC"]
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    first = dt.datetime(2023, 6, 19, 23, 59, 59, 999000, tzinfo=dt.timezone.utc)
    assert found["UTC"][0] == (dt.date(2023, 6, 19), (first - epoch) // dt.timedelta(microseconds=1))
    assert found["UTC"][2] == (None, None)


def test_strict_score_date_raises_on_malformed_text(spark):
    df = spark.createDataFrame([("2023-04-07T18:19:36Z",)], "d string")
    with pytest.raises(Exception):
        df.select(score_date("d", strict=True)).collect()


@pytest.mark.parametrize("values,mult", [([8008, 8009], 1), ([1, 2], 1), ([5, 5, 6], 1),
                                         ([-5, -6], 1), ([700, 800, 990], 100), ([1210, 1211], 100),
                                         ([-1, -2], 100), ([3], 100)])
def test_half_up_mean_is_exact(spark, values, mult):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = df.agg(half_up_mean(F.sum("v"), F.count("v"), mult)).first()[0]
    exact = Decimal(sum(values)) * mult / len(values)
    want = float(exact.quantize(Decimal(1), rounding=ROUND_HALF_UP) / 100)
    assert got == want


def test_padded_id_pads_but_never_truncates(spark):
    df = spark.createDataFrame([("2023", 1), ("2024", 123), ("2024", 1234), ("2023", 0)],
                               "y string, c long")
    assert [r[0] for r in df.select(padded_chart_id("y", "c")).collect()] == [
        "2023001", "2024123", "20241234", "2023000"]


def test_fold_key_laws(spark):
    # Made-up handles for the test: case, surrounding spaces and composed versus
    # decomposed accents do not matter; inner spaces do.
    rows = [("Café",), ("  CAFÉ ",), ("café ",), ("ca fé",), ("STRASSE",), ("straße",), (None,)]
    keys = [r[0] for r in spark.createDataFrame(rows, "h string").select(fold_key("h")).collect()]
    assert keys[0] == keys[1] == keys[2] == "café"
    assert keys[3] != keys[0]
    assert keys[4] == keys[5] == "strasse"
    assert keys[6] is None


def test_song_key_joins_parts_with_tabs(spark):
    df = spark.createDataFrame([(" Title ", "ARTIST", "Hard"), ("t", None, "Hard")],
                               "t string, a string, d string")
    got = [r[0] for r in df.select(song_key("t", "a", "d")).collect()]
    assert got == ["title\tartist\thard", None]


def test_strict_flattening_fails_on_malformed_dates(spark):
    import datetime as dt
    from scoreboard.sources import schemas as S
    from scoreboard.sources.exports import export_scores
    score = ("2023-04-07T18:19:36Z", 1, 10, 9000, 100)
    entry = (1, 1000, 1, "t", "", "a", "p", "s", "", "Hard", 7, 120.0, 180.0, False, None, [score])
    docs = spark.createDataFrame([(1, 7, "2023", dt.datetime(2023, 9, 1), "f", [entry])],
                                 S.SCORE_EXPORTS)
    assert export_scores(docs).first()["score_date"] is None
    with pytest.raises(Exception):
        export_scores(docs, strict=True).collect()
