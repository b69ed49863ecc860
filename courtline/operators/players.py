"""Player analytics over the stored traditional box scores and the player register.

Every player figure starts from `player_lines`: one stored line per (league_id, season_type, gameId, teamId,
personId), the one with the greatest loadDate (ties to the greatest whole row), lines not matched to a player
(personId 0) left out. Picking the greatest row per key already collapses exact repeats, so no separate
distinct pass (and shuffle) is needed. A player played when minutes is neither null, blank nor '0:00'."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.dates import parse_iso_timestamp
from courtline.functions.reference_sql import (
    CLOCK_SECONDS, LATEST_PLAYER_LINES, PLAYED, PLAYER_LINE_KEY, STORE_COLUMNS, iso_timestamp, latest_by,
)
from courtline.operators.latest import latest_rows
from courtline.functions.shipping import ship_with_jobs

ship_with_jobs(__name__)

LINE_KEY = ("league_id", "season_type", "gameId", "teamId", "personId")
PLAYER_SEASON_KEY = ("league_id", "season", "season_type", "personId")
UNMATCHED_PERSON = 0
REGULAR_SEASON = "Regular Season"


def played(minutes: Column) -> Column:
    trimmed = F.trim(minutes)
    return minutes.isNotNull() & (trimmed != "") & (trimmed != "0:00")


def clock_seconds(minutes: Column) -> Column:
    """'MM:SS' as seconds; anything else is null."""
    parts = F.split(F.trim(minutes), ":")
    return F.when(
        F.trim(minutes).rlike(r"^[0-9]+:[0-9]{1,2}$"),
        parts[0].try_cast("long") * 60 + parts[1].try_cast("long"),
    )


def player_lines(player_box: DataFrame) -> DataFrame:
    """Latest stored line per player and game, matched players only.

    personId is part of the key, so unmatched lines (a tenth of all lines, one hot key per game) are dropped
    before the shuffle. The lines are hash-partitioned once by (league, segment, player): that clusters both the
    line key and every per-player-season grouping downstream, so those need no further shuffle."""
    matched = player_box.where(F.col("personId") != UNMATCHED_PERSON).repartition("league_id", "season_type", "personId")
    return latest_rows(matched, LINE_KEY, order_by=("loadDate",))


def played_lines(player_box: DataFrame) -> DataFrame:
    return player_lines(player_box).where(played(F.col("minutes")))


def player_season_totals(player_box: DataFrame) -> DataFrame:
    """Games played, totals and per-game averages per player, season and segment."""
    lines = played_lines(player_box)
    z = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("points", "reboundsTotal", "assists")}
    totals = lines.groupBy(*PLAYER_SEASON_KEY).agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(z["points"]).cast("long").alias("points"),
        F.sum(z["reboundsTotal"]).cast("long").alias("rebounds"),
        F.sum(z["assists"]).cast("long").alias("assists"),
        (F.coalesce(F.sum(clock_seconds(F.col("minutes"))), F.lit(0)) / 60.0).alias("minutes"),
        F.size(F.collect_set("teamId")).cast("long").alias("teams"),
    )
    return totals.select(
        *PLAYER_SEASON_KEY, "games", "points", "rebounds", "assists",
        (F.col("points") / F.col("games")).alias("ppg"),
        (F.col("rebounds") / F.col("games")).alias("rpg"),
        (F.col("assists") / F.col("games")).alias("apg"),
        "minutes", "teams",
    )


def top_scorers(player_box: DataFrame, players: DataFrame, min_games: int = 20, top: int = 10) -> DataFrame:
    """The leading scorers by points per game per league and regular season; ties at the cut all appear."""
    totals = player_season_totals(player_box).where(
        (F.col("season_type") == REGULAR_SEASON) & (F.col("games") >= min_games)
    )
    ranked = totals.withColumn(
        "rank", F.rank().over(Window.partitionBy("league_id", "season").orderBy(F.desc("ppg"))).cast("long")
    ).where(F.col("rank") <= top)
    names = players.select(F.col("person_id").alias("personId"), F.trim(F.col("display_name")).alias("display_name"))
    return ranked.join(names, "personId", "left").select(
        "league_id", "season", "rank", "personId", "display_name", "games", "ppg"
    )


def player_career(player_box: DataFrame) -> DataFrame:
    """Career summary across stored regular seasons; best season by ppg, ties to the earliest."""
    seasons = player_season_totals(player_box).where(F.col("season_type") == REGULAR_SEASON)
    return seasons.groupBy("league_id", "personId").agg(
        F.count(F.lit(1)).alias("seasons"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.sum("games").cast("long").alias("games"),
        F.sum("points").cast("long").alias("points"),
        (F.sum("points") / F.sum("games")).alias("ppg"),
        F.min(F.struct((-F.col("ppg")).alias("neg_ppg"), F.col("season").alias("season")))["season"].alias("best_season"),
    )


def game_dates(game_log: DataFrame) -> DataFrame:
    """One row per (league_id, gameId): the earliest parsed date of the game's log rows (null if none parse)."""
    return game_log.where(F.col("GAME_ID").isNotNull()).groupBy(
        "league_id", F.col("GAME_ID").cast("string").alias("gameId")
    ).agg(F.min(parse_iso_timestamp(F.col("GAME_DATE"))).alias("game_date"))


def player_game_highs(player_box: DataFrame, game_log: DataFrame, top: int = 3) -> DataFrame:
    """Each player's best scoring games per season (points desc, nulls last, then gameId), with the date."""
    lines = played_lines(player_box)
    w = Window.partitionBy("league_id", "season", "season_type", "personId").orderBy(
        F.desc_nulls_last("points"), F.asc("gameId")
    )
    best = lines.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= top)
    return best.join(game_dates(game_log), ["league_id", "gameId"], "left").select(
        "league_id", "season", "season_type", "personId", "rank", "gameId", "points", "game_date"
    )



USAGE_TREND_GAMES = 10


def player_usage_trend(player_box_adv: DataFrame, game_log: DataFrame, games: int = USAGE_TREND_GAMES) -> DataFrame:
    """Scouting trend lines from the advanced store: for each played game of a player-season, the mean usage
    and true shooting percentages over that game and up to `games` - 1 before it, ordered by game date (undated
    games last), then gameId and teamId. Dates come from one row per game of the game log, joined on the game
    key; the window partitions by player-season, which the line reduction has already clustered."""
    lines = played_lines(player_box_adv).join(game_dates(game_log), ["league_id", "gameId"], "left")
    frame = (
        Window.partitionBy(*PLAYER_SEASON_KEY)
        .orderBy(F.asc_nulls_last("game_date"), "gameId", "teamId")
        .rowsBetween(-(games - 1), Window.currentRow)
    )
    return lines.select(
        *PLAYER_SEASON_KEY, "gameId", "teamId", "game_date",
        F.count(F.lit(1)).over(frame).cast("long").alias("games_in_frame"),
        F.avg("usagePercentage").over(frame).alias("avg_usage"),
        F.avg("trueShootingPercentage").over(frame).alias("avg_true_shooting"),
    )


HIGH_SCORING_GAME = 20


def player_scoring_consistency(player_box_trad: DataFrame, min_games: int = 10) -> DataFrame:
    """Per player-season with at least `min_games` played games: mean and population standard deviation of
    points, their ratio (the coefficient of variation, null when the mean is 0) and the games of 20 points or
    more. One partial-then-final aggregation on the player-season key, which the line reduction has clustered."""
    lines = played_lines(player_box_trad)
    stats = lines.groupBy(*PLAYER_SEASON_KEY).agg(
        F.count(F.lit(1)).alias("games"), F.avg("points").alias("mean_points"),
        F.stddev_pop("points").alias("sd_points"),
        F.count_if(F.col("points") >= HIGH_SCORING_GAME).alias("games_20_plus"),
    ).where(F.col("games") >= min_games)
    return stats.select(
        "*", F.when(F.col("mean_points") > 0, F.col("sd_points") / F.col("mean_points")).alias("cv_points")
    )


def minutes_share(player_box_trad: DataFrame) -> DataFrame:
    """Rotation report: per team-season, each player's played games and minutes (from MM:SS clocks) and their
    share of all minutes the team's players logged. The per-player sums reuse the line reduction's player
    partitioning; the team total is one window over the team-season, a group bounded by the roster."""
    lines = played_lines(player_box_trad)
    per_player = lines.groupBy("league_id", "season", "season_type", "teamId", "personId").agg(
        F.count(F.lit(1)).alias("games"), F.coalesce(F.sum(clock_seconds(F.col("minutes"))), F.lit(0)).alias("_seconds"),
    )
    team = Window.partitionBy("league_id", "season", "season_type", "teamId")
    return per_player.select(
        "league_id", "season", "season_type", "teamId", "personId", "games",
        (F.col("_seconds") / 60.0).alias("minutes"),
        F.try_divide(F.col("_seconds").cast("double"), F.sum("_seconds").over(team)).alias("minutes_share"),
    )

@F.pandas_udf(T.StringType())
def clean_display_name(names: pd.Series) -> pd.Series:
    """White space trimmed at both ends and collapsed inside, accents composed (NFC)."""
    return names.str.split().str.join(" ").str.normalize("NFC")


@F.pandas_udf(T.StringType())
def name_match_key(names: pd.Series) -> pd.Series:
    """Case-folded, composed form of a cleaned name: equal for names that differ only in case or accent form."""
    return names.str.casefold().str.normalize("NFC")


def player_directory(players: DataFrame) -> DataFrame:
    """Players with a display name cleaned for matching; name_clash marks another player of the same league
    with the same name_key. The Unicode steps run as Arrow-batched pandas functions; the clash count is a
    grouped aggregation joined back on (league, key)."""
    with_name = players.withColumn("name", clean_display_name(F.col("display_name")))
    with_name = with_name.withColumn("name_key", name_match_key(F.col("name")))
    clashes = with_name.groupBy("league_id", "name_key").agg(F.count(F.lit(1)).alias("_n"))
    return with_name.join(clashes, ["league_id", "name_key"], "left").select(
        "person_id", "league_id", "name", "name_key", F.coalesce(F.col("_n") > 1, F.lit(False)).alias("name_clash"),
        "position", "height", "weight", "birth_date", "country",
    )


def store_key_conflicts(player_box: DataFrame) -> DataFrame:
    """Player lines sharing game, team and player that differ in other values, and whether points agree."""
    distinct = player_box.where(F.col("personId") != UNMATCHED_PERSON).dropDuplicates()
    pts = F.struct(F.col("points").isNull().alias("null_points"), F.col("points").alias("points"))
    return (
        distinct.groupBy(*LINE_KEY)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("loadDate").alias("load_dates"),
            (F.min(pts) == F.max(pts)).alias("same_points"),
        )
        .where(F.col("versions") > 1)
    )


# DuckDB reference SQL over the landed tables (views named after them), used by the tests.

PLAYER_SEASON_TOTALS_SQL = f"""
WITH l AS (SELECT * FROM ({LATEST_PLAYER_LINES}) WHERE personId <> 0 AND {PLAYED}),
s AS (SELECT league_id, season, season_type, personId, count(*) AS games,
             sum(coalesce(points, 0))::BIGINT AS points, sum(coalesce(reboundsTotal, 0))::BIGINT AS rebounds,
             sum(coalesce(assists, 0))::BIGINT AS assists, coalesce(sum({CLOCK_SECONDS}), 0) / 60.0 AS minutes,
             count(DISTINCT teamId) AS teams
      FROM l GROUP BY ALL)
SELECT league_id, season, season_type, personId, games, points, rebounds, assists,
       points / games AS ppg, rebounds / games AS rpg, assists / games AS apg, minutes, teams
FROM s
"""

PLAYER_CAREER_SQL = f"""
WITH s AS (SELECT * FROM ({PLAYER_SEASON_TOTALS_SQL}) WHERE season_type = 'Regular Season')
SELECT league_id, personId, count(*) AS seasons, min(season) AS first_season, max(season) AS last_season,
       sum(games)::BIGINT AS games, sum(points)::BIGINT AS points, sum(points) / sum(games) AS ppg,
       arg_min(season, (-ppg, season)) AS best_season
FROM s GROUP BY ALL
"""

TOP_SCORERS_SQL = f"""
WITH s AS (SELECT * FROM ({PLAYER_SEASON_TOTALS_SQL}) WHERE season_type = 'Regular Season' AND games >= 20),
r AS (SELECT *, rank() OVER (PARTITION BY league_id, season ORDER BY ppg DESC) AS rnk FROM s)
SELECT r.league_id, r.season, r.rnk::BIGINT AS rank, r.personId, trim(p.display_name) AS display_name, r.games, r.ppg
FROM r LEFT JOIN players p ON p.person_id = r.personId WHERE r.rnk <= 10
"""

PLAYER_GAME_HIGHS_SQL = f"""
WITH l AS (SELECT * FROM ({LATEST_PLAYER_LINES}) WHERE personId <> 0 AND {PLAYED}),
r AS (SELECT *, row_number() OVER (PARTITION BY league_id, season, season_type, personId
                                   ORDER BY points DESC NULLS LAST, gameId) AS rnk FROM l),
d AS (SELECT league_id, GAME_ID AS gameId, min({iso_timestamp('GAME_DATE')}) AS game_date
      FROM game_log WHERE GAME_ID IS NOT NULL GROUP BY ALL)
SELECT r.league_id, r.season, r.season_type, r.personId, r.rnk::BIGINT AS rank, r.gameId, r.points, d.game_date
FROM r LEFT JOIN d ON d.league_id = r.league_id AND d.gameId = r.gameId WHERE r.rnk <= 3
"""

STORE_KEY_CONFLICTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM player_box_trad WHERE personId <> 0)
SELECT league_id, season_type, gameId, teamId, personId, count(*) AS versions, count(DISTINCT loadDate) AS load_dates,
       count(DISTINCT coalesce(points::VARCHAR, '<null>')) = 1 AS same_points
FROM d GROUP BY ALL HAVING count(*) > 1
"""

PLAYER_USAGE_TREND_SQL = f"""
WITH l AS (SELECT * FROM ({latest_by("player_box_adv", PLAYER_LINE_KEY, ("loadDate",), STORE_COLUMNS["player_box_adv"],
                                     "personId <> 0")}) WHERE {PLAYED}),
d AS (SELECT league_id, GAME_ID AS gameId, min({iso_timestamp('GAME_DATE')}) AS game_date
      FROM game_log WHERE GAME_ID IS NOT NULL GROUP BY ALL)
SELECT l.league_id, l.season, l.season_type, l.personId, l.gameId, l.teamId, d.game_date,
       count(*) OVER w AS games_in_frame, avg(l.usagePercentage) OVER w AS avg_usage,
       avg(l.trueShootingPercentage) OVER w AS avg_true_shooting
FROM l LEFT JOIN d ON d.league_id = l.league_id AND d.gameId = l.gameId
WINDOW w AS (PARTITION BY l.league_id, l.season, l.season_type, l.personId
             ORDER BY d.game_date ASC NULLS LAST, l.gameId, l.teamId ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

PLAYER_SCORING_CONSISTENCY_SQL = f"""
WITH l AS (SELECT * FROM ({LATEST_PLAYER_LINES}) WHERE personId <> 0 AND {PLAYED}),
s AS (SELECT league_id, season, season_type, personId, count(*) AS games, avg(points) AS mean_points,
             stddev_pop(points) AS sd_points, count(*) FILTER (WHERE points >= 20) AS games_20_plus
      FROM l GROUP BY ALL HAVING count(*) >= 10)
SELECT *, CASE WHEN mean_points > 0 THEN sd_points / mean_points END AS cv_points FROM s
"""

MINUTES_SHARE_SQL = f"""
WITH l AS (SELECT * FROM ({LATEST_PLAYER_LINES}) WHERE personId <> 0 AND {PLAYED}),
p AS (SELECT league_id, season, season_type, teamId, personId, count(*) AS games,
             coalesce(sum({CLOCK_SECONDS}), 0) AS secs
      FROM l GROUP BY ALL)
SELECT league_id, season, season_type, teamId, personId, games, secs / 60.0 AS minutes,
       CASE WHEN sum(secs) OVER (PARTITION BY league_id, season, season_type, teamId) <> 0
            THEN secs::DOUBLE / sum(secs) OVER (PARTITION BY league_id, season, season_type, teamId) END AS minutes_share
FROM p
"""
