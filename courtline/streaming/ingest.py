"""Checkpointed box-score ingest from landed responses read as a stream.

Each micro-batch loads, for requested games the store does not hold yet, the grain's rows of their earliest
usable response in the batch. The store itself is the state: every batch reads the stored keys afresh and
anti-joins them, so a batch replayed after a failure (foreachBatch is at-least-once) adds nothing twice, and a
response that lands months late still loads. Progress lives in the stream's checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.keys import STORE_KEY
from courtline.functions.payloads import ENVELOPE_SCHEMA
from courtline.plans.ingest import dataset_columns, lookup_responses, new_rows, response_outcomes
from courtline.sources.store import BoxStore, ordered_like


def all_requested_ids(game_log: DataFrame) -> DataFrame:
    """Every distinct non-null game id of the log, as text."""
    return game_log.where(F.col("GAME_ID").isNotNull()).select(F.col("GAME_ID").cast("string").alias(STORE_KEY)).distinct()


def load_batch(batch: DataFrame, requested: DataFrame, store: BoxStore, mode: str, grain: str) -> None:
    """Append the rows of pending requested games that have a usable response in this batch.

    A micro-batch names few games, while the requested and stored id sets grow with history; so the batch's
    ids are matched into both large sets, by a broadcast where Spark finds them small. The batch isn't kept in memory: its
    ids are read from their own column, and its responses once."""
    spark = batch.sparkSession
    batch = batch.where(F.col("mode") == mode)
    in_batch = batch.select(F.col("request_id").alias(STORE_KEY)).where(F.col(STORE_KEY).isNotNull()).distinct()
    if in_batch.isEmpty():
        return
    wanted = requested.join(in_batch, STORE_KEY)
    already = store.stored_ids(spark).join(in_batch, STORE_KEY)
    pending = wanted.join(already, STORE_KEY, "left_anti")
    outcomes = response_outcomes(lookup_responses(batch, pending, mode), mode, grain)
    store.append(ordered_like(new_rows(outcomes, mode, grain), dataset_columns(mode, grain)))


def run_ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    requested: DataFrame,
    store: BoxStore,
    checkpoint_dir: str,
    mode: str = "trad",
    grain: str = "player",
    files_per_trigger: int = 1,
) -> None:
    """Consume every landed response file available now, batch by batch, then stop. Rerunning with the same
    checkpoint continues where the last run stopped."""
    stream = (
        spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).option("recursiveFileLookup", "true").parquet(landing_dir)
    )
    query = (
        stream.writeStream.foreachBatch(lambda batch, _id: load_batch(batch, requested, store, mode, grain))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingested_table(spark: SparkSession, store: BoxStore, mode: str = "trad", grain: str = "player") -> DataFrame:
    """The whole store after ingest, exact duplicates removed."""
    return ordered_like(store.read(spark).dropDuplicates(), dataset_columns(mode, grain))
