"""Game-log streams: a game store kept current by key, and live team records.

The store holds the latest landing of each (league_id, season_type, GAME_ID, TEAM_ID), ties to the greatest whole row,
however late it landed. Its rows lie in parts by the first characters of the game id, which name league, segment and
year. A micro-batch merges its rows into the parts that hold their games and writes these anew, in a folder of its own;
then it writes a snapshot, a small table that tells for each part which batch wrote it last. Readers take the newest
complete snapshot, and a batch builds on the one before its own, so a batch that fails or is replayed changes nothing
twice. A store belongs to one checkpoint. Rows with a null game or team go to a quarantine folder instead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.operators.team_games import GAME_KEY, latest_team_games, records_from, with_opponent
from courtline.sources.folders import newest_folder

SEASON_PARTITION = ("league_id", "season_type", "SEASON_ID")
RECORDS_SCHEMA = T.StructType(
    [T.StructField("TEAM_ID", T.LongType()), T.StructField("games", T.LongType()), T.StructField("wins", T.LongType()),
     T.StructField("losses", T.LongType()), T.StructField("win_pct", T.DoubleType()),
     T.StructField("pts_for", T.DoubleType()), T.StructField("pts_against", T.DoubleType()),
     T.StructField("home_wins", T.LongType()), T.StructField("away_wins", T.LongType()),
     T.StructField("league_id", T.StringType()), T.StructField("season_type", T.StringType()),
     T.StructField("SEASON_ID", T.StringType())]
)
#: Characters of a game id that name the store's part it lies in.
PART_CHARACTERS = 5
SNAPSHOT_SCHEMA = "part string, folder string, league_id string, season_type string, SEASON_ID string"


def _keyed() -> Column:
    return F.col("GAME_ID").isNotNull() & F.col("TEAM_ID").isNotNull()


def part_of(game_id: Column) -> Column:
    """The part of the store that a game lies in, as a folder name. It depends on the id alone, so that a correction,
    whatever it changes, meets the row that it corrects."""
    return F.concat(F.lit("games-"), F.regexp_replace(F.substring(game_id, 1, PART_CHARACTERS), "[^0-9A-Za-z]", "_"))


def _batch_name(batch_id: int) -> str:
    return f"batch_{batch_id:012d}"


def _snapshot(spark: SparkSession, store_dir: str, before: int | None = None) -> DataFrame:
    """The newest snapshot, or the newest that an earlier batch than `before` wrote: one row per part and season in it."""
    found = newest_folder(spark, f"{store_dir}/snapshots", None if before is None else _batch_name(before))
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(found) if found else spark.createDataFrame([], SNAPSHOT_SCHEMA)


def _read_parts(spark: SparkSession, snapshot: DataFrame, schema: T.StructType) -> DataFrame:
    """The rows of a snapshot's parts. Their folders, as few as leagues have seasons, are listed on the driver."""
    folders = [r.folder for r in snapshot.select("folder").distinct().collect()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def current_games(spark: SparkSession, store_dir: str, schema: T.StructType) -> DataFrame:
    """The store's current rows: one per key, its latest landing."""
    return _read_parts(spark, _snapshot(spark, store_dir), schema)


def merge_games(batch: DataFrame, batch_id: int, store_dir: str, schema: T.StructType) -> None:
    """Merge a batch's rows into the parts that hold their games; all other parts stay as they are."""
    spark, name = batch.sparkSession, _batch_name(batch_id)
    batch.where(~_keyed()).write.mode("overwrite").parquet(f"{store_dir}/quarantine/{name}")
    rows = batch.where(_keyed()).select(*schema.fieldNames())
    before = _snapshot(spark, store_dir, batch_id)
    touched = rows.select(part_of(F.col("GAME_ID")).alias("part")).distinct()
    old = _read_parts(spark, before.join(touched, "part", "left_semi"), schema)
    merged = latest_team_games(old.unionByName(rows)).withColumn("part", part_of(F.col("GAME_ID")))
    merged.write.mode("overwrite").partitionBy("part").parquet(f"{store_dir}/parts/{name}")

    written = T.StructType([*schema.fields, T.StructField("part", T.StringType())])
    fresh = spark.read.schema(written).parquet(f"{store_dir}/parts/{name}").select(
        "part", F.concat(F.lit(f"{store_dir}/parts/{name}/part="), "part").alias("folder"), *SEASON_PARTITION).distinct()
    before.join(touched, "part", "left_anti").unionByName(fresh).write.mode("overwrite").parquet(f"{store_dir}/snapshots/{name}")


def _game_log_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_trigger: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).option("recursiveFileLookup", "true").parquet(landing_dir)


def run_game_store_stream(
    spark: SparkSession, landing_dir: str, schema: T.StructType, store_dir: str, checkpoint_dir: str, files_per_trigger: int = 1
) -> None:
    """Merge every available landed game-log file into the store, batch by batch, then stop."""
    query = (
        _game_log_stream(spark, landing_dir, schema, files_per_trigger)
        .writeStream.foreachBatch(lambda batch, batch_id: merge_games(batch, batch_id, store_dir, schema))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def update_records(batch: DataFrame, batch_id: int, store_dir: str, schema: T.StructType) -> None:
    """Merge the batch's rows, then work out anew the records of all seasons that its games count in, or did before it.

    A correction can move a game to another season, so both seasons' records change, and those of the opponent's season
    too. A season that has lost its last game is written with a row without a team, which takes the old rows' place."""
    merge_games(batch, batch_id, store_dir, schema)
    spark = batch.sparkSession
    before, now = _snapshot(spark, store_dir, batch_id), _snapshot(spark, store_dir)
    games = batch.where(_keyed()).select(*GAME_KEY, part_of(F.col("GAME_ID")).alias("part")).distinct()
    seasons = None
    for snapshot in (before, now):
        rows = _read_parts(spark, snapshot.join(games.select("part"), "part", "left_semi"), schema)
        found = rows.join(games, list(GAME_KEY), "left_semi").select(*SEASON_PARTITION)
        seasons = found if seasons is None else seasons.unionByName(found)
    seasons = seasons.distinct().persist()
    same_season = [F.col(f"s.{c}").eqNullSafe(F.col(f"x.{c}")) for c in SEASON_PARTITION]
    parts = now.alias("x").join(seasons.alias("s"), same_season, "left_semi")
    records = records_from(with_opponent(_read_parts(spark, parts, schema)))
    touched = seasons.alias("s").join(records.alias("x"), same_season, "left").select(
        *[F.col(f"s.{f.name}" if f.name in SEASON_PARTITION else f"x.{f.name}").alias(f.name) for f in RECORDS_SCHEMA.fields])
    (
        touched.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*SEASON_PARTITION)
        .parquet(f"{store_dir}/records")
    )
    seasons.unpersist()


def run_live_records_stream(
    spark: SparkSession, landing_dir: str, schema: T.StructType, store_dir: str, checkpoint_dir: str, files_per_trigger: int = 1
) -> None:
    """Keep team season records current as game-log files land, batch by batch, then stop."""
    query = (
        _game_log_stream(spark, landing_dir, schema, files_per_trigger)
        .writeStream.foreachBatch(lambda batch, batch_id: update_records(batch, batch_id, store_dir, schema))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def live_records(spark: SparkSession, store_dir: str) -> DataFrame:
    """The records table; partition values are read as text, never inferred as numbers."""
    df = spark.read.schema(RECORDS_SCHEMA).parquet(f"{store_dir}/records").where(F.col("TEAM_ID").isNotNull())
    return df.select(
        "league_id", "season_type", "SEASON_ID", "TEAM_ID", "games", "wins", "losses", "win_pct", "pts_for",
        "pts_against", "home_wins", "away_wins",
    )
