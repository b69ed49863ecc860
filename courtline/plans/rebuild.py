"""Rebuilding the box-score stores from the latest usable responses.

A load never touches a stored game again, so corrections don't reach the stores. A rebuild puts the rows of each game's
latest usable response in the place of the stored ones, keeps the stored games that no usable response covers, and
tells per store what changed. Run again on the rebuilt stores, it changes nothing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.keys import STORE_KEY
from courtline.functions.payloads import GRAINS, MODES, ROW_SCHEMAS, SCOPE_COLUMNS, explode_grain, parse_payload, payload_is_object
from courtline.plans.ingest import KEYS_ONLY, LOAD_DATE, conform_dataset
from courtline.sources.store import BoxStore
from courtline.sources.tables import store_table_name

REPORT_SCHEMA = "dataset string, added bigint, corrected bigint, unchanged bigint, uncovered bigint, rows_after bigint"


def usable_responses(payloads: DataFrame) -> DataFrame:
    """Responses with the `grain` that they are usable for, one row each: all rows of that grain, and there is one at
    least, belong to the requested game. Each response is parsed once, into its game keys alone."""
    keys = F.when(payload_is_object(F.col("payload")), F.from_json("payload", KEYS_ONLY))
    own = lambda grain: (F.size(F.col("keys")[grain]) > 0) & F.forall(
        F.col("keys")[grain], lambda row: row["gameId"].eqNullSafe(F.col("request_id")))
    grains = F.filter(F.array(*[F.when(own(g), F.lit(g)) for g in GRAINS]), lambda g: g.isNotNull())
    return payloads.withColumn("keys", keys).select("mode", "request_id", "fetched_at", "payload", *SCOPE_COLUMNS, F.explode(grains).alias("grain"))


def latest_usable_responses(payloads: DataFrame) -> DataFrame:
    """Per mode, grain and request_id the latest usable response by fetched_at, then text."""
    latest = F.max(F.struct("fetched_at", "payload", *SCOPE_COLUMNS)).alias("latest")
    return usable_responses(payloads).groupBy("mode", "grain", "request_id").agg(latest).select("mode", "grain", "request_id", "latest.*")


def response_rows(latest: DataFrame, mode: str, grain: str) -> DataFrame:
    """The different rows of one dataset's latest responses, as they are stored: with the response's scope and day."""
    parsed = latest.where((F.col("mode") == mode) & (F.col("grain") == grain)).select(
        *SCOPE_COLUMNS, F.date_format("fetched_at", "yyyy-MM-dd").alias(LOAD_DATE), parse_payload(F.col("payload"), mode).alias("parsed"))
    return explode_grain(parsed, grain, (*SCOPE_COLUMNS, LOAD_DATE)).distinct()


def game_changes(stored: DataFrame, fresh: DataFrame, fields: list[str]) -> DataFrame:
    """Per game: whether it is `stored` and `covered` by the fresh rows, and whether both have the `same` rows."""
    sides = stored.select(*fields, F.lit(True).alias("old")).unionByName(fresh.select(*fields, F.lit(False).alias("old")))
    rows = sides.groupBy(*fields).agg(F.max("old").alias("stored"), F.max(~F.col("old")).alias("covered"))
    return rows.groupBy(STORE_KEY).agg(
        F.max("stored").alias("stored"), F.max("covered").alias("covered"), F.min(F.col("stored") == F.col("covered")).alias("same"))


def rebuild_stores(spark: SparkSession, payloads: DataFrame, store_paths: Mapping[str, str], run_dir: str) -> DataFrame:
    """Rebuild all four stores and report per store how many games were added, corrected, left as they were, or had no
    usable response, and how many rows it has now. Every store stays readable until its new rows are complete; what was
    found is kept in `run_dir`."""
    path = f"{run_dir}/latest-responses"
    found = latest_usable_responses(payloads)
    found.write.partitionBy("mode", "grain").parquet(path)
    latest = spark.read.schema(found.schema).parquet(path)
    report = []
    for mode in MODES:
        for grain in GRAINS:
            name = store_table_name(mode, grain)
            store = BoxStore(store_paths[name])
            stored = conform_dataset(store.read(spark), mode, grain).withColumn(STORE_KEY, F.col(STORE_KEY).cast("string")).distinct()
            fresh = response_rows(latest, mode, grain)
            known = set(store.read(spark).columns)
            fields = [f for f in ROW_SCHEMAS[(mode, grain)].fieldNames() if f in known]
            changes = f"{run_dir}/changes/{name}"
            game_changes(stored, fresh, fields).write.parquet(changes)
            games = spark.read.parquet(changes)
            both = F.col("stored") & F.col("covered")
            counts = games.agg(
                F.count_if(F.col("covered") & ~F.col("stored")), F.count_if(both & ~F.col("same")), F.count_if(both & F.col("same")),
                F.count_if(~F.col("covered"))).first()
            uncovered = stored.join(games.where(~F.col("covered")), STORE_KEY, "left_semi")
            store.replace(conform_dataset(fresh, mode, grain).unionByName(uncovered, allowMissingColumns=True))
            report.append((name, *counts, store.read(spark).count()))
    return spark.createDataFrame(report, REPORT_SCHEMA)
