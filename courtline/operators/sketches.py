"""Approximate figures for dashboard tiles and load monitoring.

Distinct counts use HyperLogLog sketches (mergeable, fixed size per group, partially aggregated on the map
side); quantiles use Spark's Greenwald-Khanna percentile_approx, whose answers are values present in the group.
Heavy request ids are found with an exact grouped count, which Spark combines on the map side, so an id polled
millions of times costs one row per task before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.players import UNMATCHED_PERSON, played

# log2 of the HLL sketch's bucket count: 2^14 buckets give about 0.8% relative standard error, and the
# sketch's exact list mode keeps small groups exact.
HLL_LG_K = 14
# percentile_approx accuracy: the rank error is at most 1 / accuracy of the group's rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_players(player_box_trad: DataFrame) -> DataFrame:
    """Estimated distinct matched players per league, season and segment."""
    lines = player_box_trad.where(F.col("personId") != UNMATCHED_PERSON)
    return lines.groupBy("league_id", "season", "season_type").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("personId", HLL_LG_K)).alias("players")
    )


def approx_game_log_profile(game_log: DataFrame) -> DataFrame:
    """Per league: exact rows, estimated distinct games and teams, and the landed time span."""
    return game_log.groupBy("league_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("GAME_ID", HLL_LG_K)), F.lit(0)).alias("games"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("TEAM_ID", HLL_LG_K)), F.lit(0)).alias("teams"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def points_quantiles(player_box_trad: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of points per played, matched player line, per league and season."""
    lines = player_box_trad.dropDuplicates().where(
        (F.col("personId") != UNMATCHED_PERSON) & played(F.col("minutes")) & F.col("points").isNotNull()
    )
    q = F.percentile_approx("points", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return lines.groupBy("league_id", "season").agg(q.alias("_q"), F.count(F.lit(1)).alias("lines")).select(
        "league_id", "season",
        F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"), "lines",
    )


def heavy_polled_games(payloads: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Request ids holding at least `min_share` of all landed responses. The total is one scalar (a count
    that Parquet answers from file metadata); the per-id counts never leave the cluster."""
    total = payloads.count()
    per_id = payloads.groupBy("request_id").agg(F.count(F.lit(1)).alias("responses"))
    return per_id.where(F.col("responses") >= F.lit(min_share * total)).select(
        "request_id", "responses", (F.col("responses") / F.lit(float(max(total, 1)))).alias("share")
    )
