"""Season specs, date parsing, keys, numbering, cleaning and CSV round trips on small hand-built rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from courtline.functions.dates import parse_iso_timestamp, soft_parse_dates
from courtline.functions.keys import normalize_key
from courtline.functions.payloads import payload_is_object
from courtline.functions.seasons import expand_season_spec, season_labels, season_spec_is_valid
from courtline.operators.cleaning import append_with_drift, clean_for_bi, drop_exact_duplicates, lead_columns
from courtline.operators.numbering import add_game_numbers, global_position
from courtline.sources.csv_io import read_csv, read_keyed_csv, write_csv
from courtline.sources.store import read_or_empty


@pytest.mark.parametrize(
    "spec,expected",
    [
        ("2025-26", ["2025-26"]),
        ("2020-2026", [f"{y}-{(y + 1) % 100:02d}" for y in range(2020, 2027)]),
        ("1999-2000", ["1999-00", "2000-01"]),
        ("2025-2025", ["2025-26"]),
        ("2025-99", ["2025-99"]),
        ("2026-2020", []),
    ],
)
def test_expand_valid_specs(spark, spec, expected):
    assert expand_season_spec(spec) == expected
    row = spark.createDataFrame([(spec,)], "s string").select(
        season_spec_is_valid(F.col("s")).alias("v"), season_labels(F.col("s")).alias("l")
    ).first()
    assert row.v is True and row.l == expected


@pytest.mark.parametrize("spec", ["2025", "2025-026", "25-26", "2025/26", "", " 2025-26", "2025-26\n", "２０２５-26", "abcd-ef"])
def test_invalid_specs(spark, spec):
    with pytest.raises(ValueError):
        expand_season_spec(spec)
    row = spark.createDataFrame([(spec,)], "s string").select(
        season_spec_is_valid(F.col("s")).alias("v"), season_labels(F.col("s")).alias("l")
    ).first()
    assert row.v is False and row.l is None


def test_iso_parse_is_value_by_value(spark):
    values = ["2025-10-21", "2025-10-21 19:30:00", "2025-10-21T19:30:00", " 2025-10-21 ", "TBD", "10/21/2025", None,
              "", "2025-02-30", "2025"]
    got = [r.p for r in spark.createDataFrame([(v,) for v in values], "d string")
           .select(parse_iso_timestamp(F.col("d")).alias("p")).collect()]
    assert got == [dt.datetime(2025, 10, 21), dt.datetime(2025, 10, 21, 19, 30), dt.datetime(2025, 10, 21, 19, 30),
                   dt.datetime(2025, 10, 21), None, None, None, None, None, None]


def test_soft_parse_is_all_or_nothing(spark):
    df = spark.createDataFrame(
        [("2025-10-21", "2025-10-21", "2025-10-21"), (None, "TBD", "2025-10-22")], "gameDate string, loadDate string, dateOfGame string"
    )
    out = soft_parse_dates(df)
    types = dict(out.dtypes)
    assert types == {"gameDate": "timestamp_ntz", "loadDate": "string", "dateOfGame": "string"}
    assert out.collect()[1].loadDate == "TBD"


def test_normalize_key_rules(spark):
    assert normalize_key(spark.createDataFrame([(10, "0022500001")], "points long, GAME_ID string")).columns == ["points", "gameId"]
    both = normalize_key(spark.createDataFrame([("a", "b")], "game_id string, GAME_ID string"))
    assert both.columns == ["game_id", "gameId"]
    kept = normalize_key(spark.createDataFrame([("a", "b")], "gameId string, GAME_ID string"))
    assert kept.columns == ["gameId", "GAME_ID"]
    with pytest.raises(ValueError):
        normalize_key(spark.createDataFrame([(1,)], "x long"))


def test_game_numbers_with_ties_and_undated(spark):
    rows = [
        (1, "2025", "003", "2025-10-25"), (1, "2025", "001", "2025-10-21"), (1, "2025", "004", "TBD"),
        (1, "2025", "002", "2025-10-25"), (2, "2025", "001", "2025-10-21"), (1, "2024", "009", "2024-10-22"),
        (None, "2025", "005", "2025-10-26"),
    ]
    df = spark.createDataFrame(rows, "TEAM_ID long, SEASON_ID string, GAME_ID string, GAME_DATE string").withColumn(
        "GAME_DATE", parse_iso_timestamp(F.col("GAME_DATE"))
    )
    want = {("1", "2025", "003"): (3, 2), ("1", "2025", "001"): (1, 4), ("1", "2025", "004"): (4, 1),
            ("1", "2025", "002"): (2, 3), ("2", "2025", "001"): (1, 1), ("1", "2024", "009"): (1, 1),
            ("None", "2025", "005"): (None, None)}
    for offset in (0, 82):
        got = {(str(r.TEAM_ID), r.SEASON_ID, r.GAME_ID): (r.GAME_NUMBER, r.GAME_NUMBER_REV)
               for r in add_game_numbers(df, offset).collect()}
        assert got == {k: (None, None) if v[0] is None else (v[0] + offset, v[1] + offset) for k, v in want.items()}


def test_global_position_numbers_a_hot_order_value_across_tasks(spark):
    # Most rows share one order value; a few sort before and after it, and some rows repeat exactly.
    rows = [(5, i % 97) for i in range(4000)] + [(1, 0), (1, 0), (9, 3), (None, 2)]
    df = spark.createDataFrame(rows, "k int, v int")
    got = global_position(df, [F.asc_nulls_last("k")], partitions=8).withColumn("_task", F.spark_partition_id())
    out = got.toPandas()
    assert sorted(out.position) == list(range(1, len(rows) + 1))
    by_pos = out.sort_values("position")
    assert list(by_pos.k.iloc[:2]) == [1, 1] and by_pos.k.iloc[-2] == 9 and by_pos.k.isna().iloc[-1]
    assert out.groupby("_task").size().max() < len(rows) / 2


def test_global_position_without_exchange_reuse(spark):
    df = spark.range(1_500_000).select((F.col("id") * 7919 % 1000).alias("k"), "id")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = global_position(df, [F.col("k")]).agg(F.count_distinct("position"), F.min("position"), F.max("position")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert got[:] == (1_500_000, 1, 1_500_000)


def test_payload_must_be_one_whole_object(spark):
    # Made-up responses, some of them damaged on purpose.
    texts = {'{"player":[]}': True, ' {"team":[]} \n': True, "{}": True, '{"player":[]} trailing': False, '{"a":1}{"b":2}': False, '{"a":1},{"b":2}': False,
             '{"player":[': False, "[]": False, "1": False, "": False, None: False}
    df = spark.createDataFrame([(t,) for t in texts], "payload string").withColumn("ok", payload_is_object(F.col("payload")))
    assert {r.payload: r.ok for r in df.collect()} == texts


def test_exact_duplicates_keep_rows_that_differ(spark):
    df = spark.createDataFrame([("001", 10), ("001", 10), ("001", 12), ("002", None), ("002", None)], "gameId string, points long")
    assert drop_exact_duplicates(df).count() == 3


def test_clean_for_bi_collapses_two_spellings_of_one_instant(spark):
    df = spark.createDataFrame([("001", "2025-10-21"), ("001", "2025-10-21 00:00:00")], "gameId string, loadDate string")
    out = clean_for_bi(df)
    assert dict(out.dtypes)["loadDate"] == "timestamp_ntz" and out.count() == 1


def test_lead_columns_moves_present_only(spark):
    df = spark.createDataFrame([(1, "x", "g")], "PTS long, other string, GAME_ID string")
    assert lead_columns(df).columns == ["GAME_ID", "PTS", "other"]


def test_append_with_drift_widens_and_keeps_text(spark):
    stored = spark.createDataFrame([("001", "34:12")], "gameId string, minutes string")
    new = spark.createDataFrame([("002", "30:00", 5)], "gameId string, minutes string, plusMinusPoints long")
    out = append_with_drift(stored, new)
    assert out.columns == ["gameId", "minutes", "plusMinusPoints"]
    assert [tuple(r) for r in out.collect()] == [("001", "34:12", None), ("002", "30:00", 5)]


def test_missing_store_reads_empty(spark, scratch_dir):
    df = read_or_empty(spark, os.path.join(scratch_dir, "no-such-store"))
    assert df.count() == 0 and df.columns == ["league_id", "season", "season_type", "gameId"]


def test_csv_round_trip_keeps_every_value(spark, scratch_dir):
    # Made-up values chosen to break naive CSV handling.
    rows = [Row(gameId="0022500001", text='say "hi", then', pad="  spaced  ", empty="", missing=None, city="Montréal",
                when=dt.datetime(2025, 10, 21, 19, 30)),
            Row(gameId="0022500002", text="two\nlines", pad=" ", empty="", missing=None, city='"', when=dt.datetime(2025, 10, 21, 1, 2, 3, 456789))]
    df = spark.createDataFrame(rows, "gameId string, text string, pad string, empty string, missing string, city string, when timestamp_ntz")
    path = os.path.join(scratch_dir, "roundtrip")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_keyed_csv_alias_keeps_zeros_and_missing_file_is_empty(spark, scratch_dir):
    path = os.path.join(scratch_dir, "keyed")
    spark.createDataFrame([(10, "0022500001")], "points long, GAME_ID string").coalesce(1).write.option("header", True).csv(path)
    df = read_keyed_csv(spark, path)
    assert df.columns == ["points", "gameId"] and df.first().gameId == "0022500001"
    empty = read_keyed_csv(spark, os.path.join(scratch_dir, "nothing-here"))
    assert empty.columns == ["gameId"] and empty.count() == 0
    nokey = os.path.join(scratch_dir, "nokey")
    spark.createDataFrame([(1,)], "x long").write.option("header", True).csv(nokey)
    with pytest.raises(ValueError):
        read_keyed_csv(spark, nokey)
