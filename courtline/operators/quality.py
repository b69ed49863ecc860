"""Load-quality checks: reconcile the stores with each other and with the game log, measure coverage, and find
what the insert-only store cannot fix by itself (corrections, conflicting versions, schema drift)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.keys import STORE_KEY
from courtline.functions.payloads import ROW_SCHEMAS, SCOPE_COLUMNS, USABLE, explode_grain, with_parsed
from courtline.functions.reference_sql import (
    LATEST_TEAM_GAMES, LATEST_TEAM_TRAD_LINES, STORE_COLUMNS, latest_by,
)
from courtline.operators.latest import latest_rows
from courtline.operators.team_games import latest_team_games

TEAM_LINE_KEY = ("league_id", "season_type", "gameId", "teamId")
STORE_META_COLUMNS = (*SCOPE_COLUMNS, "loadDate")


def latest_team_lines(team_box: DataFrame) -> DataFrame:
    """One stored team line per (league, segment, game, team): greatest loadDate, ties to the greatest row."""
    return latest_rows(team_box, TEAM_LINE_KEY, order_by=("loadDate",))


def box_log_points_check(game_log: DataFrame, team_box_trad: DataFrame) -> DataFrame:
    """Team-games whose stored box-score points disagree with the game log's points (or either is null)."""
    log = latest_team_games(game_log).select(
        "league_id", "season_type", F.col("GAME_ID").cast("string").alias("gameId"), F.col("TEAM_ID").alias("teamId"),
        F.col("PTS").alias("log_pts"),
    )
    box = latest_team_lines(team_box_trad).select(*TEAM_LINE_KEY, F.col("points").alias("box_pts"))
    joined = log.join(box, list(TEAM_LINE_KEY), "inner")
    return joined.where(~F.col("log_pts").eqNullSafe(F.col("box_pts")) | F.col("log_pts").isNull() | F.col("box_pts").isNull())


def player_team_sum_check(player_box_trad: DataFrame, team_box_trad: DataFrame) -> DataFrame:
    """Team-games whose distinct player lines do not add up to the stored team line (points, rebounds, assists)."""
    sums = player_box_trad.dropDuplicates().groupBy(*TEAM_LINE_KEY).agg(
        F.sum("points").cast("long").alias("player_points"),
        F.sum("reboundsTotal").cast("long").alias("player_rebounds"),
        F.sum("assists").cast("long").alias("player_assists"),
    )
    team = latest_team_lines(team_box_trad).select(
        *TEAM_LINE_KEY, F.col("points").alias("team_points"), F.col("reboundsTotal").alias("team_rebounds"),
        F.col("assists").alias("team_assists"),
    )
    joined = sums.join(team, list(TEAM_LINE_KEY), "inner")
    differs = (
        ~F.col("player_points").eqNullSafe(F.col("team_points"))
        | ~F.col("player_rebounds").eqNullSafe(F.col("team_rebounds"))
        | ~F.col("player_assists").eqNullSafe(F.col("team_assists"))
    )
    return joined.where(differs).select(
        *TEAM_LINE_KEY, "player_points", "player_rebounds", "player_assists", "team_points", "team_rebounds", "team_assists"
    )


def unmatched_player_lines(stores: Mapping[str, DataFrame]) -> DataFrame:
    """Per player store and scope: lines, lines with personId 0, and their share."""
    parts = [
        df.groupBy(*SCOPE_COLUMNS).agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(F.col("personId") == 0).alias("unmatched")
        ).select(F.lit(name).alias("source"), *SCOPE_COLUMNS, "lines", "unmatched")
        for name, df in stores.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("share", F.col("unmatched") / F.col("lines"))


def store_coverage(game_log: DataFrame, stores: Mapping[str, DataFrame]) -> DataFrame:
    """Per store and scope: requested games, how many are stored, missing, the share, and stored extras."""
    scope_key = list(SCOPE_COLUMNS)
    requested = (
        game_log.where(F.col("GAME_ID").isNotNull())
        .select(*scope_key, F.col("GAME_ID").cast("string").alias(STORE_KEY))
        .distinct()
        .withColumn("_req", F.lit(True))
    )
    parts = []
    for name, df in stores.items():
        stored = df.select(*scope_key, F.col(STORE_KEY).cast("string").alias(STORE_KEY)).distinct().withColumn("_sto", F.lit(True))
        both = requested.join(stored, [*scope_key, STORE_KEY], "full")
        parts.append(
            both.groupBy(*scope_key).agg(
                F.count_if(F.col("_req")).alias("requested"),
                F.count_if(F.col("_req") & F.col("_sto")).alias("stored"),
                F.count_if(F.col("_sto") & F.col("_req").isNull()).alias("extra"),
            ).select(F.lit(name).alias("source"), *scope_key, "requested", "stored", "extra")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.where(F.col("requested") > 0)
    return out.select(
        "source", *scope_key, "requested", "stored", (F.col("requested") - F.col("stored")).alias("missing"),
        (F.col("stored") / F.col("requested")).alias("share"), "extra",
    )


def distinct_game_ids(game_log: DataFrame, stores: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct non-null game ids as exact text, per source table."""
    out = game_log.where(F.col("GAME_ID").isNotNull()).select(
        F.lit("game_log").alias("source"), F.col("GAME_ID").cast("string").alias(STORE_KEY)
    )
    for name, df in stores.items():
        out = out.unionByName(
            df.where(F.col(STORE_KEY).isNotNull()).select(F.lit(name).alias("source"), F.col(STORE_KEY).cast("string").alias(STORE_KEY))
        )
    return out.distinct()


def box_line_outliers(team_box_trad: DataFrame, min_lines: int = 10, z_limit: float = 3.0) -> DataFrame:
    """Stored team lines whose points lie more than z_limit population deviations from the team-season mean."""
    lines = latest_team_lines(team_box_trad.dropDuplicates()).where(F.col("points").isNotNull())
    group = Window.partitionBy("league_id", "season", "season_type", "teamId")
    stats = lines.select(
        "league_id", "season", "season_type", "teamId", "gameId", "points",
        F.count(F.lit(1)).over(group).alias("_n"),
        F.avg("points").over(group).alias("mean_points"),
        F.stddev_pop("points").over(group).alias("_s"),
    )
    return stats.where(
        (F.col("_n") >= min_lines) & (F.col("_s") > 0) & (F.abs(F.col("points") - F.col("mean_points")) > z_limit * F.col("_s"))
    ).select(
        "league_id", "season", "season_type", "teamId", "gameId", "points", "mean_points",
        F.try_divide(F.col("points") - F.col("mean_points"), F.col("_s")).alias("z"),
    )


def union_team_box_modes(team_box_trad: DataFrame, team_box_adv: DataFrame) -> DataFrame:
    """Traditional and advanced team lines side by side per (gameId, teamId)."""
    pair = ("gameId", "teamId")
    trad = latest_rows(team_box_trad, pair, order_by=("loadDate",)).select(
        *pair, *[F.col(c).alias(f"t_{c}") for c in SCOPE_COLUMNS], "points", "fieldGoalsAttempted", F.lit(True).alias("_trad")
    )
    adv = latest_rows(team_box_adv, pair, order_by=("loadDate",)).select(
        *pair, *[F.col(c).alias(f"a_{c}") for c in SCOPE_COLUMNS], "possessions", "offensiveRating", "defensiveRating", "pace"
    )
    both = trad.join(adv, list(pair), "full")
    has_trad = F.col("_trad").isNotNull()
    return both.select(
        *pair,
        *[F.when(has_trad, F.col(f"t_{c}")).otherwise(F.col(f"a_{c}")).alias(c) for c in SCOPE_COLUMNS],
        "points", "fieldGoalsAttempted", "possessions", "offensiveRating", "defensiveRating", "pace",
    )


def schema_drift_report(payloads: DataFrame, stores: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """Per store, every field seen in parsed responses of its mode and grain and every store column, with where it
    occurs and how many responses carry it. Field names are read from the JSON itself (json_object_keys of each
    row), so fields the store's schema does not know yet are still found."""
    parts = []
    for (mode, grain), store in stores.items():
        source = f"{grain}_box_{mode}"
        rows = payloads.where(F.col("mode") == mode).select(
            "request_id", "fetched_at", "payload",
            F.from_json(F.col("payload"), f"struct<{grain}:array<string>>")[grain].alias("_rows"),
            F.json_object_keys(F.col("payload")).alias("_keys"),
        ).where(F.col("_keys").isNotNull())
        fields = (
            rows.withColumn("_resp", F.monotonically_increasing_id())
            .select("_resp", F.explode("_rows").alias("_row"))
            .select("_resp", F.explode(F.json_object_keys(F.col("_row"))).alias("field"))
            .distinct()
            .groupBy("field")
            .agg(F.count(F.lit(1)).alias("responses"))
            .withColumn("in_responses", F.lit(True))
        )
        columns = [c for c in store.columns if c not in STORE_META_COLUMNS]
        known = store.sparkSession.createDataFrame([(c,) for c in columns], "field string").withColumn("in_store", F.lit(True))
        parts.append(
            fields.join(known, "field", "full").select(
                F.lit(source).alias("source"), "field",
                F.coalesce(F.col("in_responses"), F.lit(False)).alias("in_responses"),
                F.coalesce(F.col("in_store"), F.lit(False)).alias("in_store"),
                F.coalesce(F.col("responses"), F.lit(0)).cast("long").alias("responses"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unloaded_corrections(payloads: DataFrame, player_box_trad: DataFrame) -> DataFrame:
    """Stored games whose latest usable traditional response holds other player rows than the store."""
    mode, grain = "trad", "player"
    fields = [c for c in ROW_SCHEMAS[(mode, grain)].fieldNames() if c in player_box_trad.columns and c not in STORE_META_COLUMNS]
    stored = player_box_trad.select(*[F.col(c) for c in fields]).withColumn(STORE_KEY, F.col(STORE_KEY).cast("string")).distinct()
    stored_ids = stored.select(STORE_KEY).distinct()
    responses = payloads.where(F.col("mode") == mode).join(
        stored_ids, payloads["request_id"] == stored_ids[STORE_KEY], "left_semi"
    )
    parsed = with_parsed(responses, mode, grain).where(F.col("outcome") == USABLE)
    latest = parsed.groupBy("request_id").agg(F.max(F.struct("fetched_at", "payload")).alias("_last"))
    latest_rows_ = explode_grain(
        with_parsed(latest.select("request_id", F.col("_last.payload").alias("payload")), mode, grain), grain, ("request_id",))
    fresh = latest_rows_.select(F.col("request_id").alias("_gid"), *[F.col(c) for c in fields]).distinct()
    s_rows = stored.select(F.col(STORE_KEY).alias("_gid"), F.struct(*fields).alias("_row"))
    f_rows = fresh.select("_gid", F.struct(*fields).alias("_row"))
    s_counts = s_rows.groupBy("_gid").agg(F.count(F.lit(1)).alias("stored_rows"))
    f_counts = f_rows.groupBy("_gid").agg(F.count(F.lit(1)).alias("latest_rows"))
    only_one_side = _rows_missing_from(s_rows, f_rows).unionByName(_rows_missing_from(f_rows, s_rows)).distinct()
    return (
        only_one_side.join(s_counts, "_gid").join(f_counts, "_gid")
        .select(F.col("_gid").alias(STORE_KEY), "stored_rows", "latest_rows")
    )


def _rows_missing_from(left: DataFrame, right: DataFrame) -> DataFrame:
    """Game ids of `left` rows that `right` lacks, rows compared field by field with nulls equal."""
    r = right.select(F.col("_gid").alias("_rgid"), F.col("_row").alias("_rrow"))
    cond = (left["_gid"] == r["_rgid"]) & left["_row"].eqNullSafe(r["_rrow"])
    return left.join(r, cond, "left_anti").select("_gid")


# DuckDB reference SQL over the landed tables (views named after them), used by the tests.

BOX_LOG_POINTS_CHECK_SQL = f"""
WITH l AS (SELECT league_id, season_type, GAME_ID AS gameId, TEAM_ID AS teamId, PTS AS log_pts FROM ({LATEST_TEAM_GAMES})),
b AS (SELECT league_id, season_type, gameId, teamId, points AS box_pts FROM ({LATEST_TEAM_TRAD_LINES}))
SELECT league_id, season_type, gameId, teamId, log_pts, box_pts FROM l JOIN b USING (league_id, season_type, gameId, teamId)
WHERE log_pts IS DISTINCT FROM box_pts OR log_pts IS NULL OR box_pts IS NULL
"""

PLAYER_TEAM_SUM_CHECK_SQL = f"""
WITH p AS (SELECT league_id, season_type, gameId, teamId, sum(points)::BIGINT AS player_points,
                  sum(reboundsTotal)::BIGINT AS player_rebounds, sum(assists)::BIGINT AS player_assists
           FROM (SELECT DISTINCT * FROM player_box_trad) GROUP BY ALL),
t AS (SELECT league_id, season_type, gameId, teamId, points AS team_points, reboundsTotal AS team_rebounds,
             assists AS team_assists FROM ({LATEST_TEAM_TRAD_LINES}))
SELECT * FROM p JOIN t USING (league_id, season_type, gameId, teamId)
WHERE player_points IS DISTINCT FROM team_points OR player_rebounds IS DISTINCT FROM team_rebounds
   OR player_assists IS DISTINCT FROM team_assists
"""

UNMATCHED_PLAYER_LINES_SQL = """
SELECT source, league_id, season, season_type, count(*) AS lines, count(*) FILTER (WHERE personId = 0) AS unmatched,
       (count(*) FILTER (WHERE personId = 0)) / count(*) AS share
FROM (SELECT 'player_box_trad' AS source, league_id, season, season_type, personId FROM player_box_trad
      UNION ALL SELECT 'player_box_adv', league_id, season, season_type, personId FROM player_box_adv)
GROUP BY ALL
"""

STORE_COVERAGE_SQL = """
WITH req AS (SELECT DISTINCT league_id, season, season_type, GAME_ID AS gameId FROM game_log WHERE GAME_ID IS NOT NULL),
st AS (SELECT DISTINCT 'player_box_trad' AS source, league_id, season, season_type, gameId FROM player_box_trad
       UNION SELECT DISTINCT 'player_box_adv', league_id, season, season_type, gameId FROM player_box_adv
       UNION SELECT DISTINCT 'team_box_trad', league_id, season, season_type, gameId FROM team_box_trad
       UNION SELECT DISTINCT 'team_box_adv', league_id, season, season_type, gameId FROM team_box_adv),
src AS (SELECT * FROM (VALUES ('player_box_trad'), ('player_box_adv'), ('team_box_trad'), ('team_box_adv')) v(source)),
scopes AS (SELECT source, league_id, season, season_type, count(*) AS requested
           FROM src, req GROUP BY ALL),
stored AS (SELECT s.source, r.league_id, r.season, r.season_type, count(*) AS stored
           FROM req r JOIN st s USING (league_id, season, season_type, gameId) GROUP BY ALL),
extra AS (SELECT s.source, s.league_id, s.season, s.season_type, count(*) AS extra
          FROM st s ANTI JOIN req r USING (league_id, season, season_type, gameId) GROUP BY ALL)
SELECT source, league_id, season, season_type, requested, coalesce(stored, 0) AS stored,
       requested - coalesce(stored, 0) AS missing, coalesce(stored, 0) / requested AS share, coalesce(extra, 0) AS extra
FROM scopes LEFT JOIN stored USING (source, league_id, season, season_type)
LEFT JOIN extra USING (source, league_id, season, season_type)
"""

DISTINCT_GAME_IDS_SQL = """
SELECT DISTINCT 'game_log' AS source, GAME_ID AS gameId FROM game_log WHERE GAME_ID IS NOT NULL
UNION SELECT DISTINCT 'player_box_trad', gameId FROM player_box_trad WHERE gameId IS NOT NULL
UNION SELECT DISTINCT 'player_box_adv', gameId FROM player_box_adv WHERE gameId IS NOT NULL
UNION SELECT DISTINCT 'team_box_trad', gameId FROM team_box_trad WHERE gameId IS NOT NULL
UNION SELECT DISTINCT 'team_box_adv', gameId FROM team_box_adv WHERE gameId IS NOT NULL
"""

BOX_LINE_OUTLIERS_SQL = f"""
WITH l AS (SELECT * FROM ({LATEST_TEAM_TRAD_LINES}) WHERE points IS NOT NULL),
s AS (SELECT *, count(*) OVER g AS n, avg(points) OVER g AS mean_points, stddev_pop(points) OVER g AS sd FROM l
      WINDOW g AS (PARTITION BY league_id, season, season_type, teamId))
SELECT league_id, season, season_type, teamId, gameId, points, mean_points, (points - mean_points) / sd AS z
FROM s WHERE n >= 10 AND sd > 0 AND abs(points - mean_points) > 3 * sd
"""

UNION_TEAM_BOX_MODES_SQL = f"""
WITH t AS ({latest_by("(SELECT DISTINCT * FROM team_box_trad)", ("gameId", "teamId"), ("loadDate",), STORE_COLUMNS["team_box_trad"])}),
a AS ({latest_by("(SELECT DISTINCT * FROM team_box_adv)", ("gameId", "teamId"), ("loadDate",), STORE_COLUMNS["team_box_adv"])})
SELECT coalesce(t.gameId, a.gameId) AS gameId, coalesce(t.teamId, a.teamId) AS teamId,
       CASE WHEN t.gameId IS NOT NULL THEN t.league_id ELSE a.league_id END AS league_id,
       CASE WHEN t.gameId IS NOT NULL THEN t.season ELSE a.season END AS season,
       CASE WHEN t.gameId IS NOT NULL THEN t.season_type ELSE a.season_type END AS season_type,
       t.points, t.fieldGoalsAttempted, a.possessions, a.offensiveRating, a.defensiveRating, a.pace
FROM t FULL JOIN a ON t.gameId = a.gameId AND t.teamId = a.teamId
"""
