"""Incremental box-score loads: load only the requested games a store does not hold yet.

For one dataset (mode trad/adv, grain player/team) and one scope (league, seasons, segment):

  requested  distinct non-null game ids of the game log in scope, as text
  pending    requested ids with no row in the store (anti join on the key only)
  responses  landed responses of the dataset's mode whose request_id is pending (semi join)
  chosen     per pending id, the earliest usable response by (fetched_at, payload text)
  new rows   the grain's rows of the chosen responses, scope columns taken from the response
  failures   pending ids without a usable response: 'missing', 'corrupt' (every response) or 'empty'

All of it is joins and one grouped aggregation; no id list ever reaches the driver. The pending ids and the per-id
outcome table are written once to the run's folder: that pins the pending set before the store changes and
cuts the lineage, so the payloads are parsed a single time for the failure table, the counts and the append. Counts describe the store before the load, so they are taken before
anything is appended.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.keys import STORE_KEY
from courtline.functions.payloads import (
    CORRUPT, EMPTY, GRAINS, MISSING, ROW_SCHEMAS, SCOPE_COLUMNS, USABLE, check_dataset, explode_grain,
    grain_outcome, parse_payload, payload_is_object,
)
from courtline.functions.seasons import expand_season_spec
from courtline.operators.cleaning import clean_for_bi
from courtline.operators.numbering import first_seen_order, select_scope
from courtline.sources.csv_io import write_csv
from courtline.sources.store import BoxStore, Scope, ordered_like
from courtline.sources.tables import BOX_PAYLOADS, GAME_LOG, read_table

LOAD_DATE = "loadDate"


def dataset_columns(mode: str, grain: str) -> list[str]:
    """Canonical column order of a stored dataset: scope, the row's fields as the source sends them, loadDate."""
    return [*SCOPE_COLUMNS, *ROW_SCHEMAS[(mode, grain)].fieldNames(), LOAD_DATE]


def dataset_schema(mode: str, grain: str) -> T.StructType:
    """Types of a stored dataset's canonical columns: scope and loadDate as text, the row's fields as sent."""
    text = T.StringType()
    return T.StructType(
        [T.StructField(c, text) for c in SCOPE_COLUMNS]
        + list(ROW_SCHEMAS[(mode, grain)].fields)
        + [T.StructField(LOAD_DATE, text)]
    )


def conform_dataset(df: DataFrame, mode: str, grain: str) -> DataFrame:
    """A dataset in its canonical columns: fields the store has not seen yet are added as typed nulls, then the
    canonical order; columns outside it follow."""
    types = {f.name: f.dataType for f in ROW_SCHEMAS[(mode, grain)].fields}
    missing = [c for c in dataset_columns(mode, grain) if c not in df.columns]
    filled = df.select("*", *[F.lit(None).cast(types.get(c, "string")).alias(c) for c in missing])
    return ordered_like(filled, dataset_columns(mode, grain))


def requested_ids(game_log: DataFrame, league: str, seasons: Sequence[str], segment: str) -> DataFrame:
    """Distinct non-null game ids of a scope, as text, in a column named gameId."""
    return (
        select_scope(game_log, league, seasons, segment)
        .where(F.col("GAME_ID").isNotNull())
        .select(F.col("GAME_ID").cast("string").alias(STORE_KEY))
        .distinct()
    )


def pending_ids(requested: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Requested ids with no stored row, compared as exact text."""
    return requested.join(stored_ids, STORE_KEY, "left_anti")


def lookup_responses(payloads: DataFrame, pending: DataFrame, mode: str) -> DataFrame:
    """Landed responses of a mode for pending games; each repeated response is kept, payloads untouched.

    The responses are the largest table. Spark broadcasts the pending ids if they are small, so that the responses are
    filtered where they are read, and else splits a request id that holds many of them."""
    return payloads.where(F.col("mode") == mode).join(pending, payloads["request_id"] == pending[STORE_KEY], "left_semi")


# Just enough of a response to classify it for either grain: both tables' game keys.
KEYS_ONLY = "struct<player:array<struct<gameId:string>>,team:array<struct<gameId:string>>>"


def dataset_outcomes(responses: DataFrame, datasets: Sequence[tuple[str, str]]) -> DataFrame:
    """Per (mode, grain, request_id) of the wanted datasets: responses, how many are corrupt and usable, and the
    earliest usable one by (fetched_at, payload text).

    Each response is parsed once, into just its game keys, and classified for both grains in the same pass;
    the full typed parse is left for the few chosen responses. The grouping combines on the map side, so an id
    polled thousands of times shrinks to one row per task before the shuffle."""
    for mode, grain in datasets:
        check_dataset(mode, grain)
    keys = F.when(payload_is_object(F.col("payload")), F.from_json(F.col("payload"), KEYS_ONLY))
    classified = responses.withColumn("_k", keys).select(
        "request_id", "mode", "fetched_at", "payload", *SCOPE_COLUMNS,
        F.inline(F.array(*[
            F.struct(F.lit(g).alias("grain"), grain_outcome(F.col("_k"), g).alias("outcome")) for g in GRAINS
        ])),
    )
    wanted = F.lit(False)
    for mode, grain in datasets:
        wanted = wanted | ((F.col("mode") == mode) & (F.col("grain") == grain))
    usable = F.col("outcome") == USABLE
    first_usable = F.min(F.when(usable, F.struct("fetched_at", "payload", *[F.col(c) for c in SCOPE_COLUMNS])))
    return classified.where(wanted).groupBy("mode", "grain", "request_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("outcome") == CORRUPT).alias("corrupt"),
        F.count_if(usable).alias("usable"),
        first_usable.alias("chosen"),
    )


def response_outcomes(responses: DataFrame, mode: str, grain: str) -> DataFrame:
    """Outcomes of one dataset's responses per request_id (see dataset_outcomes)."""
    return dataset_outcomes(responses.where(F.col("mode") == mode), [(mode, grain)]).drop("mode", "grain")


def new_rows(outcomes: DataFrame, mode: str, grain: str) -> DataFrame:
    """The grain's rows of each chosen response, with the response's scope columns; no loadDate."""
    chosen = outcomes.where(F.col("chosen").isNotNull()).select(
        *[F.col("chosen")[c].alias(c) for c in SCOPE_COLUMNS],
        parse_payload(F.col("chosen.payload"), mode).alias("parsed"),
    )
    return explode_grain(chosen, grain, SCOPE_COLUMNS)


def failures(pending: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Pending ids with no usable response, and why; they stay pending for the next run."""
    joined = pending.join(outcomes, pending[STORE_KEY] == outcomes["request_id"], "left")
    responses = F.coalesce(F.col("responses"), F.lit(0)).cast("long")
    reason = (
        F.when(responses == 0, F.lit(MISSING))
        .when(F.col("corrupt") == F.col("responses"), F.lit(CORRUPT))
        .otherwise(F.lit(EMPTY))
    )
    return joined.where(F.coalesce(F.col("usable"), F.lit(0)) == 0).select(
        F.col(STORE_KEY), reason.alias("reason"), responses.alias("responses")
    )


def resume_cut(pending: DataFrame, scoped_games: DataFrame, start_id: str | None) -> DataFrame:
    """Keep pending ids at or after `start_id` in first-seen order, if `start_id` is pending; else keep all.

    First-seen order is each id's earliest row by (TEAM_ID nulls last, SEASON_ID, GAME_DATE nulls last,
    GAME_ID). Only the start id's sort key (one row) is brought to the driver."""
    if start_id is None:
        return pending
    keyed = pending.join(
        first_seen_order(scoped_games).withColumnRenamed("GAME_ID", STORE_KEY), STORE_KEY, "left"
    )
    start = keyed.where(F.col(STORE_KEY) == start_id).select("first_key").first()
    if start is None:
        return pending
    return keyed.where(F.col("first_key") >= _struct_literal(start["first_key"], keyed.schema["first_key"].dataType)).select(STORE_KEY)


def _struct_literal(row, dtype) -> Column:
    return F.struct(*[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in dtype.fields])


@dataclass
class LoadResult:
    """What one load did: counts taken before the append, where the side table and export went, and the
    whole cleaned table afterwards."""

    table: DataFrame
    stored_games: int
    pending_games: int
    loaded_games: int
    failures_path: str
    export_path: str | None


@dataclass(frozen=True)
class LoadSpec:
    """One dataset to load: its store, mode and grain, the scope of requested games, and what to report.

    With `only_scope` the store's other scopes aren't read: they can't mark a game as loaded, and stay out of the
    counts, the table and the export."""

    name: str
    store: BoxStore
    mode: str
    grain: str
    league: str
    seasons: tuple[str, ...]
    segment: str
    export_path: str | None = None
    resume_from: str | None = None
    only_scope: bool = False

    @property
    def scope(self) -> Scope | None:
        """What is read of the store: everything, or the scope alone."""
        return Scope(self.league, self.seasons, self.segment) if self.only_scope else None


DATASET_INDEX = "_dataset"
PENDING_SCHEMA = T.StructType([T.StructField(STORE_KEY, T.StringType()), T.StructField(DATASET_INDEX, T.IntegerType())])


def count_in_one_job(frames: Sequence[DataFrame]) -> tuple[int, ...]:
    """Row counts of several DataFrames from a single job: each is tagged, all are unioned, and the counts per
    tag (as many rows as frames) are collected."""
    tagged = None
    for i, df in enumerate(frames):
        part = df.select(F.lit(i).alias("_frame"))
        tagged = part if tagged is None else tagged.unionByName(part)
    got = {r["_frame"]: r["count"] for r in tagged.groupBy("_frame").count().collect()}
    return tuple(int(got.get(i, 0)) for i in range(len(frames)))


def load_datasets(
    spark: SparkSession, game_log: DataFrame, payloads: DataFrame, specs: Sequence[LoadSpec], run_dir: str
) -> dict[str, LoadResult]:
    """Load several datasets with a single scan of the landed responses.

    1. Each dataset's pending ids (requested minus stored, cut at its resume id) are written under the run,
       tagged with the dataset's mode and grain.
    2. The responses of all pending ids are read once (ids broadcast when their counted size allows) and
       classified per (mode, grain, id); that outcome table is written once.
    3. Per dataset, in order: the counts before its load, its failure table, the append of the chosen
       responses' rows (each game's rows together), the cleaned table and its export.
    """
    for spec in specs:
        check_dataset(spec.mode, spec.grain)
    # Every dataset's pending ids in one write, one partition folder per dataset.
    tagged = None
    for k, spec in enumerate(specs):
        stored_ids = spec.store.stored_ids(spark, spec.scope)
        pending = pending_ids(requested_ids(game_log, spec.league, spec.seasons, spec.segment), stored_ids)
        if spec.resume_from is not None:
            scoped = select_scope(game_log, spec.league, spec.seasons, spec.segment)
            pending = resume_cut(pending, scoped, spec.resume_from)
        pending = pending.select(STORE_KEY, F.lit(k).alias(DATASET_INDEX))
        tagged = pending if tagged is None else tagged.unionByName(pending)
    pending_root = f"{run_dir}/pending"
    tagged.write.mode("overwrite").partitionBy(DATASET_INDEX).parquet(pending_root)
    written = spark.read.schema(PENDING_SCHEMA).parquet(pending_root)
    modes_by_index = F.element_at(F.array(*[F.lit(s.mode) for s in specs]), F.col(DATASET_INDEX) + 1)
    all_pending = written.select(modes_by_index.alias("_mode"), STORE_KEY).distinct()
    modes = sorted({s.mode for s in specs})
    responses = payloads.where(F.col("mode").isin(modes)).join(
        all_pending, (payloads["request_id"] == all_pending[STORE_KEY]) & (payloads["mode"] == all_pending["_mode"]), "left_semi"
    )
    outcomes_path = f"{run_dir}/outcomes"
    datasets = sorted({(s.mode, s.grain) for s in specs})
    dataset_outcomes(responses, datasets).write.mode("overwrite").parquet(outcomes_path)
    all_outcomes = spark.read.parquet(outcomes_path)

    results = {}
    for k, spec in enumerate(specs):
        pending = written.where(F.col(DATASET_INDEX) == k).select(STORE_KEY)
        outcomes = (
            all_outcomes.where((F.col("mode") == spec.mode) & (F.col("grain") == spec.grain))
            .join(pending, all_outcomes["request_id"] == pending[STORE_KEY], "left_semi")
            .drop("mode", "grain")
        )
        counts = count_in_one_job([
            spec.store.stored_ids(spark, spec.scope),
            pending,
            outcomes.where(F.col("usable") > 0).select("request_id"),
        ])
        failures_path = f"{run_dir}/failures/{k:03d}"
        failures(pending, outcomes).write.mode("overwrite").parquet(failures_path)
        spec.store.append(ordered_like(new_rows(outcomes, spec.mode, spec.grain), dataset_columns(spec.mode, spec.grain)))
        table = conform_dataset(spec.store.read(spark, spec.scope).dropDuplicates(), spec.mode, spec.grain)
        if spec.export_path is not None:
            write_csv(clean_for_bi(table), spec.export_path)
        results[spec.name] = LoadResult(table, *counts, failures_path, spec.export_path)
    return results


def load_dataset(
    spark: SparkSession,
    game_log: DataFrame,
    payloads: DataFrame,
    store: BoxStore,
    league: str,
    seasons: Sequence[str],
    segment: str,
    mode: str,
    grain: str,
    run_dir: str,
    export_path: str | None = None,
    resume_from: str | None = None,
    only_scope: bool = False,
) -> LoadResult:
    """Load the pending games of one dataset into its store, record failures, export the cleaned dataset."""
    spec = LoadSpec("dataset", store, mode, grain, league, tuple(seasons), segment, export_path, resume_from, only_scope)
    return load_datasets(spark, game_log, payloads, [spec], run_dir)["dataset"]


def dataset_name(season_token: str, mode: str, grain: str, segment: str) -> str:
    """Export name of a box-score dataset, e.g. 'trad_boxscores_2024-25_player' (+ '_playoffs')."""
    suffix = "_playoffs" if segment == "Playoffs" else ""
    return f"{mode}_boxscores_{season_token}_{grain}{suffix}"


def backfill_job(
    spark: SparkSession,
    tables_dir: str,
    store_path: str,
    run_dir: str,
    league: str,
    spec: str,
    segment: str,
    mode: str,
    grain: str,
    resume_from: str | None = None,
) -> DataFrame:
    """Backfill one stored table from the landed game log and responses in `tables_dir`; returns the whole
    cleaned table. The failures go to `{run_dir}/failures`, the export to `{run_dir}/exports/<dataset>`."""
    export = f"{run_dir}/exports/{dataset_name(spec, mode, grain, segment)}"
    result = load_dataset(
        spark,
        read_table(spark, tables_dir, GAME_LOG),
        read_table(spark, tables_dir, BOX_PAYLOADS),
        BoxStore(store_path),
        league,
        expand_season_spec(spec),
        segment,
        mode,
        grain,
        run_dir,
        export_path=export,
        resume_from=resume_from,
    )
    return result.table
