"""Incremental loads, failure reasons, idempotence and the streamed load on small hand-built inputs.

All games, players and payloads here are made up for the tests."""

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from courtline.functions.payloads import ENVELOPE_SCHEMA
from courtline.plans.ingest import dataset_schema, load_dataset
from courtline.sources.store import BoxStore
from courtline.streaming.ingest import all_requested_ids, ingested_table, load_batch, run_ingest_stream

SCOPE = ("00", "2025-26", "Regular Season")
LOG_SCHEMA = "GAME_ID string, GAME_DATE string, SEASON_ID string, TEAM_ID long, league_id string, season string, season_type string, landed_at timestamp_ntz"


def game_log(spark, ids):
    rows = []
    for i, gid in enumerate(ids):
        for team in (1, 2):
            rows.append((gid, f"2025-10-{21 + i:02d}", "22025", team, *SCOPE, dt.datetime(2025, 11, 1)))
    return spark.createDataFrame(rows, LOG_SCHEMA)


def player(gid, person, points):
    return {"gameId": gid, "teamId": 1, "teamTricode": "AAA", "personId": person, "firstName": "Test",
            "familyName": f"Player{person}", "position": "G", "comment": "", "minutes": "30:00", "points": points,
            "plusMinusPoints": 3}


def response(gid, payload, minute, mode="trad"):
    return (gid, *SCOPE, mode, dt.datetime(2025, 11, 2, 0, minute), payload)


def payloads(spark, extra=()):
    rows = [
        response("001", json.dumps({"player": [player("001", 7, 99)], "team": []}), 1),
        response("002", '{"player":[],"team":[]}', 2),
        response("002", json.dumps({"player": [player("002", 7, 10), player("002", 8, 12)], "team": []}), 3),
        response("002", json.dumps({"player": [player("002", 7, 11)], "team": []}), 4),
        response("002", json.dumps({"player": [player("002", 9, 1)], "team": []}), 0, mode="adv"),
        response("003", '{"player":[{"gameId":"003","teamId":1', 5),
        response("004", '{"player": [], "team": []}', 6),
        *extra,
    ]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def seeded_store(spark, root):
    schema = dataset_schema("trad", "player")
    stored = [{**{f: None for f in schema.fieldNames()}, "league_id": "00", "season": "2025-26",
               "season_type": "Regular Season", "gameId": "001", "teamId": 1, "personId": p, "points": 20 + p,
               "minutes": "10:00", "loadDate": "2025-10-30"} for p in (7, 8)]
    path = os.path.join(root, f"store-{uuid.uuid4().hex}")
    store = BoxStore(path)
    store.append(spark.createDataFrame(stored, schema).drop("plusMinusPoints"))
    return store


def run(spark, store, root, pays, ids=("001", "002", "002", "003", "004", "005")):
    return load_dataset(spark, game_log(spark, ids), pays, store, *SCOPE[:1], [SCOPE[1]], SCOPE[2], "trad", "player",
                        os.path.join(root, f"run-{uuid.uuid4().hex}"))


def test_first_load_second_load_and_late_fix(spark, scratch_dir):
    store = seeded_store(spark, scratch_dir)
    first = run(spark, store, scratch_dir, payloads(spark))
    assert (first.stored_games, first.pending_games, first.loaded_games) == (1, 4, 1)
    rows = {(r.gameId, r.personId, r.points) for r in first.table.collect()}
    # 001 keeps its stored rows although a different response landed; 002 takes its earliest usable response.
    assert rows == {("001", 7, 27), ("001", 8, 28), ("002", 7, 10), ("002", 8, 12)}
    reasons = {(r.gameId, r.reason, r.responses) for r in spark.read.parquet(first.failures_path).collect()}
    assert reasons == {("003", "corrupt", 1), ("004", "empty", 1), ("005", "missing", 0)}

    again = run(spark, store, scratch_dir, payloads(spark))
    assert (again.stored_games, again.pending_games, again.loaded_games) == (2, 3, 0)
    assert sorted(map(tuple, again.table.collect())) == sorted(map(tuple, first.table.collect()))

    fixed = payloads(spark, extra=[response("003", json.dumps({"player": [player("003", 5, 4)], "team": []}), 9)])
    third = run(spark, store, scratch_dir, fixed)
    assert third.loaded_games == 1 and third.table.count() == 5
    assert "plusMinusPoints" in third.table.columns


def test_null_game_key_in_a_row_makes_the_response_corrupt(spark, scratch_dir):
    store = seeded_store(spark, scratch_dir)
    bad = json.dumps({"player": [player("002", 7, 1), {**player("002", 8, 2), "gameId": None}], "team": []})
    pays = spark.createDataFrame([response("002", bad, 1)], ENVELOPE_SCHEMA)
    result = run(spark, store, scratch_dir, pays, ids=("002",))
    assert result.loaded_games == 0
    assert [r.reason for r in spark.read.parquet(result.failures_path).collect()] == ["corrupt"]


def land(spark, df, folder, n):
    ordered = df.orderBy("fetched_at").collect()
    size = (len(ordered) + n - 1) // n
    for i in range(n):
        part = ordered[i * size:(i + 1) * size]
        if part:
            spark.createDataFrame(part, ENVELOPE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"slice_{i:03d}"))


@pytest.mark.parametrize("files,per_trigger", [(1, 1), (4, 1), (4, 3)])
def test_stream_equals_batch_however_batched(spark, scratch_dir, files, per_trigger):
    pays = payloads(spark, extra=[response("003", json.dumps({"player": [player("003", 5, 4)], "team": []}), 9)])
    ids = ("001", "002", "003", "004", "005")
    batch_store = seeded_store(spark, scratch_dir)
    batch = run(spark, batch_store, scratch_dir, pays, ids).table

    stream_store = seeded_store(spark, scratch_dir)
    landing = os.path.join(scratch_dir, f"landing-{uuid.uuid4().hex}")
    land(spark, pays, landing, files)
    checkpoint = os.path.join(scratch_dir, f"ckpt-{uuid.uuid4().hex}")
    requested = all_requested_ids(game_log(spark, ids))
    run_ingest_stream(spark, landing, requested, stream_store, checkpoint, files_per_trigger=per_trigger)
    # A restart with nothing new changes nothing.
    run_ingest_stream(spark, landing, requested, stream_store, checkpoint, files_per_trigger=per_trigger)
    streamed = ingested_table(spark, stream_store)
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_stream_restart_picks_up_late_files(spark, scratch_dir):
    pays = payloads(spark)
    store = seeded_store(spark, scratch_dir)
    landing = os.path.join(scratch_dir, f"landing-{uuid.uuid4().hex}")
    checkpoint = os.path.join(scratch_dir, f"ckpt-{uuid.uuid4().hex}")
    ids = ("001", "002", "003")
    requested = all_requested_ids(game_log(spark, ids))
    land(spark, pays, landing, 2)
    run_ingest_stream(spark, landing, requested, store, checkpoint)
    late = spark.createDataFrame(
        [response("003", json.dumps({"player": [player("003", 5, 4)], "team": []}), 30)], ENVELOPE_SCHEMA
    )
    late.write.parquet(os.path.join(landing, "slice_late"))
    run_ingest_stream(spark, landing, requested, store, checkpoint)
    games = {r.gameId for r in ingested_table(spark, store).select("gameId").distinct().collect()}
    assert games == {"001", "002", "003"}
    assert ingested_table(spark, store).where(F.col("gameId") == "002").count() == 2


def test_a_batch_of_responses_is_not_kept_in_memory(spark, tmp_path):
    held = lambda: set(spark.sparkContext._jsc.getPersistentRDDs())
    before, during = held(), []

    class WatchedStore(BoxStore):
        def stored_ids(self, spark, scope=None):
            during.append(held())
            return super().stored_ids(spark, scope)

    store = WatchedStore(str(tmp_path / "store"))
    load_batch(payloads(spark), all_requested_ids(game_log(spark, ["001", "002", "003"])), store, "trad", "player")
    assert during == [before]
    assert {r.gameId for r in store.read(spark).collect()} == {"001", "002"}
