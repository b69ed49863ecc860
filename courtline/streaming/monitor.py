"""Response monitor: landed responses per league, mode, day and outcome, as they stream in.

The stream keeps no state of its own: each micro-batch writes its counts per (league, mode, day, outcome,
request_id) to a folder named by its batch id (replaced on replay). The monitor table sums them, so a
response counts on the day it was fetched however late it lands, and distinct games stay exact across
batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.payloads import ENVELOPE_SCHEMA, payload_is_object, response_outcome

PARTIAL_SCHEMA = T.StructType(
    [T.StructField("league_id", T.StringType()), T.StructField("mode", T.StringType()),
     T.StructField("day", T.DateType()), T.StructField("outcome", T.StringType()),
     T.StructField("request_id", T.StringType()), T.StructField("responses", T.LongType())]
)


# Just enough of a response to classify it: both tables' game keys. Classification needs no other field.
KEYS_ONLY = "struct<player:array<struct<gameId:string>>,team:array<struct<gameId:string>>>"


def classify(responses: DataFrame) -> DataFrame:
    """Each response with its outcome over both tables: corrupt, empty or usable."""
    parsed = F.when(payload_is_object(F.col("payload")), F.from_json(F.col("payload"), KEYS_ONLY))
    return responses.withColumn("outcome", response_outcome(parsed))


def batch_counts(batch: DataFrame) -> DataFrame:
    return (
        classify(batch)
        .groupBy("league_id", "mode", F.to_date("fetched_at").alias("day"), "outcome", "request_id")
        .agg(F.count(F.lit(1)).alias("responses"))
    )


def run_monitor_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_trigger: int = 1) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch_counts(batch).write.mode("overwrite").parquet(f"{out_dir}/partials/batch_{batch_id:012d}")

    query = (
        spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).option("recursiveFileLookup", "true").parquet(landing_dir)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def monitor_table(spark: SparkSession, out_dir: str) -> DataFrame:
    partials = spark.read.schema(PARTIAL_SCHEMA).parquet(f"{out_dir}/partials/batch_*")
    return partials.groupBy("league_id", "mode", "day", "outcome").agg(
        F.sum("responses").cast("long").alias("responses"), F.count_distinct("request_id").alias("games")
    )
