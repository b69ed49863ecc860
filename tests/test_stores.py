"""Stores by scope, replaced exports, rebuilt stores and the game store's stream, on small made-up tables."""

import datetime as dt
import json
import os
import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from courtline.functions.payloads import ROW_SCHEMAS
from courtline.operators.team_games import latest_team_games, team_season_records
from courtline.plans.history import line_history
from courtline.plans.rebuild import rebuild_stores
from courtline.sources.csv_io import read_csv, write_csv
from courtline.sources.store import BoxStore, Scope
from courtline.sources.tables import STORE_TABLES
from courtline.streaming import game_store
from tests.conftest import tables_dir
from tests.test_loads import payloads, player, response, seeded_store


def new_path(root, name):
    return os.path.join(root, f"{name}-{uuid.uuid4().hex}")


def test_a_scope_opens_no_other_files(spark, scratch_dir):
    store = BoxStore(new_path(scratch_dir, "store"))
    rows = [("00", s, t, f"{i}", i) for i, (s, t) in enumerate([("2024-25", "Regular Season"), ("2025-26", "Regular Season"), ("2025-26", "Playoffs")])]
    store.append(spark.createDataFrame(rows, "league_id string, season string, season_type string, gameId string, points long"))
    broken = os.path.join(store.path, "league_id=00", "season=2024-25", "season_type=Regular Season", "part-broken.parquet")
    with open(broken, "w") as f:
        f.write("not a Parquet file")
    got = store.read(spark, Scope("00", ("2025-26", "2026-27"), "Regular Season")).collect()
    assert [tuple(r) for r in got] == [("00", "2025-26", "Regular Season", "1", 1)]
    assert store.read(spark, Scope("10", ("2025-26",), "Playoffs")).count() == 0
    with pytest.raises((PySparkException, Py4JJavaError)):
        store.read(spark).collect()


def test_a_failed_export_leaves_the_old_one(spark, scratch_dir):
    path = new_path(scratch_dir, "export")
    old = spark.createDataFrame([(1,), (2,)], "x long")
    write_csv(old, path)
    with pytest.raises((PySparkException, Py4JJavaError)):
        write_csv(old.select(F.when(F.col("x") == 2, F.raise_error(F.lit("broken row"))).otherwise(F.col("x")).cast("long").alias("x")), path)
    assert sorted(r.x for r in read_csv(spark, path, old.schema).collect()) == [1, 2]
    write_csv(read_csv(spark, path, old.schema).where("x = 2"), path)  # reads what it replaces
    assert [r.x for r in read_csv(spark, path, old.schema).collect()] == [2]


def test_rebuilt_stores_take_corrections_once(spark, scratch_dir):
    stores = {n: BoxStore(new_path(scratch_dir, n)) for n in STORE_TABLES}
    stores["player_box_trad"] = seeded_store(spark, scratch_dir)  # holds game 001 with players 7 and 8
    paths = {n: s.path for n, s in stores.items()}
    other = json.dumps({"player": [player("002", 7, 1)], "team": []})
    pays = payloads(spark, extra=[response("009", other, 8)])  # rows of another game than the one requested
    first = {r.dataset: tuple(r)[1:] for r in rebuild_stores(spark, pays, paths, new_path(scratch_dir, "run")).collect()}
    assert first["player_box_trad"] == (1, 1, 0, 0, 2) and first["player_box_adv"] == (1, 0, 0, 0, 1)
    rows = {(r.gameId, r.personId, r.points, r.loadDate) for r in stores["player_box_trad"].read(spark).collect()}
    assert rows == {("001", 7, 99, "2025-11-02"), ("002", 7, 11, "2025-11-02")}
    again = {r.dataset: tuple(r)[1:] for r in rebuild_stores(spark, pays, paths, new_path(scratch_dir, "run")).collect()}
    assert again["player_box_trad"] == (0, 0, 2, 0, 2)
    kept = {r.dataset: tuple(r)[1:] for r in rebuild_stores(spark, pays.limit(0), paths, new_path(scratch_dir, "run")).collect()}
    assert kept["player_box_trad"] == (0, 0, 0, 2, 2) and kept["team_box_adv"] == (0, 0, 0, 0, 0)


def batches(spark):
    """Landed rows in three batches; the last moves a game to another season and corrects one of its rows."""
    log = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "game_log.parquet"))
    cut = log.agg(F.percentile_approx(F.unix_micros(F.col("landed_at").cast("timestamp")), 0.5).alias("q")).first().q
    late = F.unix_micros(F.col("landed_at").cast("timestamp")) > cut
    moved = log.where(F.col("GAME_ID") == log.where("TEAM_ID IS NOT NULL AND GAME_ID IS NOT NULL").orderBy("GAME_ID").first().GAME_ID)
    moved = moved.withColumns({"SEASON_ID": F.lit("21999"), "PTS": F.lit(1).cast("long"), "landed_at": F.lit(dt.datetime(2030, 1, 1))})
    return log.schema, [log.where(~late), log.where(late), moved.select(*log.columns)]


def test_live_records_follow_corrections(spark, scratch_dir):
    schema, parts = batches(spark)
    store = new_path(scratch_dir, "live")
    seen = None
    for i, part in enumerate(parts):
        seen = part if seen is None else seen.unionByName(part)
        for _ in range(2):  # a replayed batch changes nothing
            game_store.update_records(part, i, store, schema)
        want, got = team_season_records(seen), game_store.live_records(spark, store)
        assert got.exceptAll(want.select(*got.columns)).isEmpty() and want.select(*got.columns).exceptAll(got).isEmpty()
    games = game_store.current_games(spark, store, schema)
    want = latest_team_games(seen).select(*games.columns)
    assert games.exceptAll(want).isEmpty() and want.exceptAll(games).isEmpty()
    # The last batch has written one part of the store alone.
    assert len([d for d in os.listdir(f"{store}/parts/batch_{2:012d}") if d.startswith("part=")]) == 1


def test_history_gives_each_moment_its_lines(spark):
    fields = ROW_SCHEMAS[("trad", "player")].fieldNames()
    pays = spark.read.parquet(os.path.join(tables_dir("odd"), "box_payloads.parquet")).where("mode = 'trad'")
    usable = {}
    for r in pays.orderBy("fetched_at", "payload").collect():
        try:
            rows = json.loads(r.payload).get("player")
        except (ValueError, AttributeError):
            continue
        if rows and all(x.get("gameId") == r.request_id for x in rows):
            usable.setdefault(r.request_id, {})[r.fetched_at] = {tuple(x.get(f) for f in fields) for x in rows}
    held = {}
    for r in line_history(pays).collect():
        held.setdefault(r.gameId, []).append((r.valid_from, r.valid_to, tuple(r[f] for f in fields)))
    assert held.keys() == usable.keys() and any(len(v) > 1 for v in usable.values())
    for game, moments in usable.items():
        for at, rows in moments.items():
            now = [row for start, end, row in held[game] if start <= at and (end is None or at < end)]
            assert len(now) == len(rows) and set(now) == rows
        assert len(held[game]) <= sum(map(len, moments.values()))


def test_a_season_has_few_files(spark, scratch_dir):
    store = BoxStore(new_path(scratch_dir, "store"))
    rows = spark.range(20_000).selectExpr(
        "'00' AS league_id", "concat('20', 10 + id % 5) AS season", "'Playoffs' AS season_type", "cast(id DIV 10 AS string) AS gameId", "id AS points")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # small partitions stay apart, as large ones would
    try:
        store.append(rows)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    files = store.read(spark).select("season", "gameId", F.input_file_name().alias("file"))
    assert files.groupBy("season").agg(F.countDistinct("file").alias("n")).agg(F.max("n")).first()[0] <= 2
    assert files.groupBy("season", "gameId").agg(F.countDistinct("file").alias("n")).agg(F.max("n")).first()[0] == 1
    assert files.count() == 20_000
