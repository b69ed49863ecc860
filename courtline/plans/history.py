"""The history of box-score lines: every version that a usable response has brought, with the time it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions.payloads import ROW_SCHEMAS, SCOPE_COLUMNS, explode_grain, parse_payload
from courtline.plans.rebuild import usable_responses
from courtline.sources.folders import replace_folder
from courtline.sources.tables import BOX_PAYLOADS, read_table
from courtline.sources.workspace import export_path


def line_history(payloads: DataFrame, mode: str = "trad", grain: str = "player") -> DataFrame:
    """One row per different line and unbroken run of its game's usable responses that have it.

    A line holds from the run's first response, which gives its scope too, until the next response after the run; it is
    open if there is none. Of responses fetched at one time the one with the greatest text counts. At any moment the
    lines that hold are those of the latest usable response so far."""
    usable = usable_responses(payloads.where(F.col("mode") == mode)).where(F.col("grain") == grain)
    single = usable.groupBy("request_id", "fetched_at").agg(F.max(F.struct("payload", *SCOPE_COLUMNS)).alias("r"))
    game = Window.partitionBy("request_id").orderBy("fetched_at")
    numbered = single.select(
        "r.*", "fetched_at", F.row_number().over(game).alias("number"), F.lead("fetched_at").over(game).alias("next"))
    about = F.struct("number", "fetched_at", "next", *SCOPE_COLUMNS).alias("response")
    parsed = numbered.select(about, parse_payload(F.col("payload"), mode).alias("parsed"))
    fields = ROW_SCHEMAS[(mode, grain)].fieldNames()
    lines = explode_grain(parsed, grain, ("response",)).distinct()
    same = Window.partitionBy(*fields).orderBy("response.number")
    runs = lines.withColumn("run", F.col("response.number") - F.row_number().over(same)).groupBy(*fields, "run").agg(
        F.min("response").alias("first"), F.max("response").alias("last"))
    return runs.select(
        *[F.col(f"first.{c}").alias(c) for c in SCOPE_COLUMNS], *fields, F.col("first.fetched_at").alias("valid_from"),
        F.col("last.next").alias("valid_to"))


def player_line_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of traditional player lines, written as a table that replaces the one before."""
    history = line_history(read_table(spark, tables_dir, BOX_PAYLOADS))
    path = export_path(spark, "player_line_history")
    replace_folder(spark, path, history.write.parquet)
    return spark.read.schema(history.schema).parquet(path)
