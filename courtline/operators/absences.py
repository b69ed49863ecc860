"""Spells of games that a player sat out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.dates import parse_iso_timestamp
from courtline.functions.reference_sql import LATEST_PLAYER_LINES, LATEST_TEAM_GAMES, PLAYED, iso_timestamp
from courtline.operators.players import played, player_lines
from courtline.operators.team_games import latest_team_games

PLAYER_TEAM_SEASON = ("league_id", "season", "teamId", "personId")


def player_absences(player_box_trad: DataFrame, game_log: DataFrame) -> DataFrame:
    """One row per longest run of missed games with one reason, in both segments of a season, and the date of return.

    A comment reads 'CODE - reason - detail'. Reasons that differ in case alone are one. A player's lines of a season are
    one window, which the schedule bounds; lines without a game date are left out."""
    dates = latest_team_games(game_log).select(
        "league_id", "season_type", F.col("GAME_ID").alias("gameId"), F.col("TEAM_ID").alias("teamId"),
        parse_iso_timestamp(F.col("GAME_DATE")).cast("date").alias("date")).where("date IS NOT NULL")
    part = lambda i: F.nullif(F.trim(F.get(F.split("comment", " - ", 3), F.lit(i))), F.lit(""))
    lines = player_lines(player_box_trad).join(dates, ["league_id", "season_type", "gameId", "teamId"]).select(
        *PLAYER_TEAM_SEASON, "season_type", "gameId", "date", part(1).alias("reason"), part(2).alias("detail"),
        F.when(played(F.col("minutes")), F.col("date")).alias("played_on"))
    season = Window.partitionBy(*PLAYER_TEAM_SEASON).orderBy("date", "gameId", "season_type")
    kind = F.struct(F.col("played_on").isNotNull().alias("on"), F.when(F.col("played_on").isNull(), F.lower("reason")).alias("reason"))
    marked = lines.withColumn("kind", kind).withColumns({
        "new": (~F.lag("kind").over(season).eqNullSafe(F.col("kind"))).cast("int"),
        "back_on": F.first("played_on", ignorenulls=True).over(season.rowsBetween(1, Window.unboundedFollowing))})
    spells = marked.withColumn("spell", F.sum("new").over(season)).where("played_on IS NULL").groupBy(*PLAYER_TEAM_SEASON, "spell").agg(
        F.min(F.struct("date", "gameId", "season_type", "reason", "detail")).alias("first"), F.max("date").alias("last_date"),
        F.count("*").alias("games"), F.first("back_on").alias("back_on"))
    return spells.select(
        "league_id", "season", "first.season_type", "first.gameId", "teamId", "personId", "first.reason", "first.detail",
        F.col("first.date").alias("first_date"), "last_date", "games", "back_on")


# DuckDB reference SQL over the landed tables (views named after them), used by the tests.

PLAYER_ABSENCES_SQL = f"""
WITH d AS (SELECT league_id, season_type, GAME_ID AS gameId, TEAM_ID AS teamId, {iso_timestamp('GAME_DATE')}::DATE AS date FROM ({LATEST_TEAM_GAMES})),
l AS (SELECT l.*, d.date, {PLAYED} AS played, regexp_extract(comment, '^(.*?) - (.*?)( - (.*))?$', 2) AS r,
             regexp_extract(comment, '^(.*?) - (.*?) - (.*)$', 3) AS t
      FROM ({LATEST_PLAYER_LINES}) l JOIN d USING (league_id, season_type, gameId, teamId) WHERE personId <> 0 AND date IS NOT NULL),
m AS (SELECT *, nullif(trim(r), '') AS reason, nullif(trim(t), '') AS detail, row_number() OVER w AS n FROM l
      WINDOW w AS (PARTITION BY league_id, season, teamId, personId ORDER BY date, gameId, season_type)),
g AS (SELECT *, n - row_number() OVER (PARTITION BY league_id, season, teamId, personId, lower(reason) ORDER BY n) AS island FROM m WHERE NOT played),
s AS (SELECT league_id, season, teamId, personId, arg_min(season_type, n) AS season_type, arg_min(gameId, n) AS gameId, min(n) AS a, max(n) AS b,
             min(date) AS first_date, max(date) AS last_date, count(*) AS games
      FROM g GROUP BY league_id, season, teamId, personId, lower(reason), island)
SELECT s.league_id, s.season, s.season_type, s.gameId, s.teamId, s.personId, f.reason, f.detail, s.first_date, s.last_date, s.games,
       (SELECT min(p.date) FROM m p WHERE p.played AND p.league_id = s.league_id AND p.season = s.season AND p.teamId = s.teamId
        AND p.personId = s.personId AND p.n > s.b) AS back_on
FROM s JOIN m f ON f.league_id = s.league_id AND f.season = s.season AND f.teamId = s.teamId AND f.personId = s.personId AND f.n = s.a
"""
