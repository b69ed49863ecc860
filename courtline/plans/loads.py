"""Load jobs over several datasets: load summaries, a full season refresh, appends with schema drift and the
update of a named CSV dataset."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.keys import STORE_KEY
from courtline.functions.payloads import GRAINS, MODES
from courtline.operators.cleaning import append_with_drift
from courtline.operators.numbering import PLAYOFFS, REGULAR_SEASON, in_export_order, numbered_game_log
from courtline.plans.ingest import (
    LoadSpec, conform_dataset, dataset_columns, dataset_name, dataset_schema, load_datasets, lookup_responses,
    new_rows, pending_ids, requested_ids, response_outcomes,
)
from courtline.sources.csv_io import read_csv, read_keyed_csv, write_csv
from courtline.sources.store import BoxStore, ordered_like
from courtline.sources.tables import store_table_name
from courtline.sources.workspace import export_path

SUMMARY_SCHEMA = "table string, stored_games bigint, remaining bigint, loaded bigint, rows_after bigint"
REFRESH_SCHEMA = "dataset string, stored_games bigint, pending_games bigint, loaded_games bigint, rows_after bigint"


def load_summary(
    spark: SparkSession, game_log: DataFrame, payloads: DataFrame, store_paths: Mapping[str, str], run_dir: str,
    league: str, seasons: Sequence[str], segment: str,
) -> DataFrame:
    """Load every store for one scope (one scan of the responses for all four) and report, per table, the counts
    before its load and its rows afterwards."""
    specs = [
        LoadSpec(store_table_name(mode, grain), BoxStore(store_paths[store_table_name(mode, grain)]), mode, grain,
                 league, tuple(seasons), segment)
        for mode in MODES for grain in GRAINS
    ]
    results = load_datasets(spark, game_log, payloads, specs, run_dir)
    rows = [(name, r.stored_games, r.pending_games, r.loaded_games, r.table.count()) for name, r in results.items()]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def refresh_season(
    spark: SparkSession, game_log: DataFrame, payloads: DataFrame, store_paths: Mapping[str, str], run_dir: str,
    season: str, league: str,
) -> DataFrame:
    """Refresh one season of one league: both numbered game logs as CSV exports, then the eight box-score
    datasets (mode x grain x segment), each loaded into its store and exported. The responses are scanned once
    for all eight, and of the stores only this season is read. One row of counts per dataset; box-score counts are
    taken before its load. Each refresh replaces the exports of the one before."""
    rows = []
    for segment, suffix in ((REGULAR_SEASON, "regular"), (PLAYOFFS, "playoffs")):
        numbered = numbered_game_log(game_log, league, season, segment)
        name = f"games_{season}_{suffix}"
        path = write_csv(in_export_order(numbered), export_path(spark, name))
        rows.append((name, None, None, None, read_csv(spark, path, numbered.schema).count()))
    specs = [
        LoadSpec(
            dataset_name(season, mode, grain, segment), BoxStore(store_paths[store_table_name(mode, grain)]), mode,
            grain, league, (season,), segment, export_path=export_path(spark, dataset_name(season, mode, grain, segment)),
            only_scope=True,
        )
        for segment in (REGULAR_SEASON, PLAYOFFS) for mode in MODES for grain in GRAINS
    ]
    for spec, result in zip(specs, load_datasets(spark, game_log, payloads, specs, run_dir).values()):
        rows.append((spec.name, result.stored_games, result.pending_games, result.loaded_games,
                     result.table.count()))
    return spark.createDataFrame(rows, REFRESH_SCHEMA)


def append_new_rows(
    spark: SparkSession, game_log: DataFrame, payloads: DataFrame, store_path: str, run_dir: str, league: str,
    seasons: Sequence[str], segment: str, mode: str = "trad", grain: str = "player",
) -> DataFrame:
    """Append the parsed rows of a scope's pending games to a store whose schema lacks some of their fields, and
    return the widened table: stored rows as stored (new fields null) and the new rows, not deduplicated."""
    store = BoxStore(store_path)
    pending = pending_ids(requested_ids(game_log, league, seasons, segment), store.stored_ids(spark))
    outcomes_path = f"{run_dir}/outcomes"
    response_outcomes(lookup_responses(payloads, pending, mode), mode, grain).write.mode("overwrite").parquet(outcomes_path)
    store.append(ordered_like(new_rows(spark.read.parquet(outcomes_path), mode, grain), dataset_columns(mode, grain)))
    return conform_dataset(store.read(spark), mode, grain)


def update_named_target(
    spark: SparkSession, target_path: str, game_log: DataFrame, payloads: DataFrame, league: str,
    seasons: Sequence[str], segment: str, staging_root: str, mode: str = "trad", grain: str = "player",
) -> DataFrame:
    """Add the missing games' rows to the CSV dataset at `target_path` (created if missing) and replace that same
    dataset. The target's key may carry an alias name; a target without any key column is an error."""
    target = read_keyed_csv(spark, target_path, known_types=dataset_schema(mode, grain))
    target_ids = target.select(F.col(STORE_KEY).cast("string").alias(STORE_KEY)).distinct()
    pending = pending_ids(requested_ids(game_log, league, seasons, segment), target_ids)
    outcomes_path = f"{staging_root}/outcomes"
    response_outcomes(lookup_responses(payloads, pending, mode), mode, grain).write.mode("overwrite").parquet(outcomes_path)
    added = new_rows(spark.read.parquet(outcomes_path), mode, grain)
    # A CSV file is read by one task, which would gather all its different rows: they are dealt out by game before that.
    combined = conform_dataset(append_with_drift(target, added).repartition(STORE_KEY).dropDuplicates(), mode, grain)
    write_csv(combined, target_path)
    return read_csv(spark, target_path, combined.schema)
