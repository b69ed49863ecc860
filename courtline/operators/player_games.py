"""Player games in context: one row per player and game with both box scores and the game itself, and how a player's
team fared with and without them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.dates import parse_iso_timestamp
from courtline.functions.reference_sql import (
    CLOCK_SECONDS, LATEST_PLAYER_LINES, LATEST_TEAM_GAMES, PLAYED, PLAYER_LINE_KEY, STORE_COLUMNS, TEAM_GAMES_WITH_OPPONENT,
    iso_timestamp, latest_by,
)
from courtline.operators.players import LINE_KEY, UNMATCHED_PERSON, clean_display_name, clock_seconds, played, player_lines
from courtline.operators.team_games import latest_team_games, team_games_with_opponents

TEAM_SEASON = ("league_id", "season", "season_type", "teamId")


def clock_minutes(minutes: Column) -> Column:
    """'MM:SS' in minutes; null and blank are 0."""
    blank = minutes.isNull() | (F.trim(minutes) == "")
    return F.when(blank, 0.0).otherwise(clock_seconds(minutes) / 60.0)


def player_game_facts(player_box_trad: DataFrame, player_box_adv: DataFrame, game_log: DataFrame, players: DataFrame,
                      teams: DataFrame) -> DataFrame:
    """One row per player, team and game in either player store, with the game's date, opponent and result.

    A side that is missing leaves its columns null. The names are cleaned in the two small registers before they are
    joined, so all work on the lines stays in the JVM."""
    trad = player_lines(player_box_trad).select(
        *LINE_KEY, F.struct("season", "minutes", "points", "reboundsTotal", "assists").alias("trad"))
    adv = player_lines(player_box_adv).select(
        *LINE_KEY, F.struct("season", "minutes", "usagePercentage", "trueShootingPercentage", "offensiveRating", "defensiveRating").alias("adv"))
    games = team_games_with_opponents(game_log).select(
        "league_id", "season_type", F.col("GAME_ID").alias("gameId"), F.col("TEAM_ID").alias("teamId"),
        parse_iso_timestamp(F.col("GAME_DATE")).cast("date").alias("game_date"),
        F.when(F.col("home"), True).when(F.col("away"), False).alias("home"), F.col("WL").alias("result"),
        F.col("PLUS_MINUS").alias("margin"), "opp_TEAM_ID")
    names = players.select(F.col("person_id").alias("personId"), clean_display_name(F.col("display_name")).alias("player"))
    opponents = teams.select(F.col("team_id").alias("opp_TEAM_ID"), F.trim("full_name").alias("opponent"))
    either = lambda c: F.when(F.col("trad").isNotNull(), F.col(f"trad.{c}")).otherwise(F.col(f"adv.{c}"))
    return (
        trad.join(adv, list(LINE_KEY), "full")
        .join(games, ["league_id", "season_type", "gameId", "teamId"], "left")
        .join(opponents, "opp_TEAM_ID", "left").join(names, "personId", "left")
        .select(
            "league_id", either("season").alias("season"), "season_type", "gameId", "teamId", "personId", "player",
            "game_date", "opponent", "home", "result", "margin", clock_minutes(either("minutes")).alias("minutes_played"),
            "trad.points", "trad.reboundsTotal", "trad.assists", "adv.usagePercentage", "adv.trueShootingPercentage",
            "adv.offensiveRating", "adv.defensiveRating")
    )


def player_on_off_margin(player_box_trad: DataFrame, game_log: DataFrame) -> DataFrame:
    """Per player, team and season: the team's mean points margin in games they played and in its others.

    Missed games are never listed: they are the team's totals less the player's own games. Also taken off are games in
    which a line without a player id bears the player's name, as nobody can tell whether they played."""
    lines = player_lines(player_box_trad)
    logged = latest_team_games(game_log).select(
        "league_id", "season", "season_type", F.col("GAME_ID").alias("gameId"), F.col("TEAM_ID").alias("teamId"),
        F.col("PLUS_MINUS").alias("margin"))
    in_store = player_box_trad.select(*TEAM_SEASON, "gameId").distinct()
    games = logged.join(in_store, [*TEAM_SEASON, "gameId"], "left_semi")
    totals = games.groupBy(*TEAM_SEASON).agg(F.count("*").alias("games"), F.sum("margin").alias("margins"))

    names = ["firstName", "familyName"]
    person = [*TEAM_SEASON, "personId"]
    nameless = player_box_trad.where(F.col("personId") == UNMATCHED_PERSON).select(*TEAM_SEASON, "gameId", *names).distinct()
    maybe = nameless.join(lines.select(*person, *names).distinct(), [*TEAM_SEASON, *names]).select(*person, "gameId").distinct()
    unclear = maybe.join(lines.select("league_id", "season_type", "gameId", "teamId", "personId"), list(LINE_KEY), "left_anti")
    own = lines.where(played(F.col("minutes"))).select(*person, "gameId", F.lit(True).alias("on")).unionByName(
        unclear.withColumn("on", F.lit(False)))
    per_player = own.join(games, [*TEAM_SEASON, "gameId"]).groupBy(*person).agg(
        F.count_if("on").alias("games_on"), F.sum(F.when(F.col("on"), F.col("margin"))).alias("margins_on"),
        F.count("*").alias("taken"), F.sum("margin").alias("margins_taken")).where("games_on > 0")
    rows = per_player.join(totals, list(TEAM_SEASON)).withColumns({
        "margin_on": F.col("margins_on") / F.col("games_on"), "games_off": F.col("games") - F.col("taken")})
    rows = rows.withColumn("margin_off", F.when(F.col("games_off") > 0, (F.col("margins") - F.col("margins_taken")) / F.col("games_off")))
    return rows.select(
        *person, "games_on", "margin_on", "games_off", "margin_off", (F.col("margin_on") - F.col("margin_off")).alias("on_off"))


# DuckDB reference SQL over the landed tables (views named after them), used by the tests.

_LATEST_ADV = latest_by("player_box_adv", PLAYER_LINE_KEY, ("loadDate",), STORE_COLUMNS["player_box_adv"], "personId <> 0")

PLAYER_GAME_FACTS_SQL = f"""
WITH t AS (SELECT * FROM ({LATEST_PLAYER_LINES}) WHERE personId <> 0), a AS ({_LATEST_ADV}), g AS ({TEAM_GAMES_WITH_OPPONENT}),
b AS (SELECT league_id, season_type, gameId, teamId, personId,
             CASE WHEN t.season IS NOT NULL THEN t.season ELSE a.season END AS season,
             CASE WHEN t.season IS NOT NULL THEN t.minutes ELSE a.minutes END AS minutes,
             points, reboundsTotal, assists, usagePercentage, trueShootingPercentage, offensiveRating, defensiveRating
      FROM t FULL JOIN a USING (league_id, season_type, gameId, teamId, personId))
SELECT b.league_id, b.season, b.season_type, b.gameId, b.teamId, b.personId,
       nfc_normalize(trim(regexp_replace(p.display_name, '\\s+', ' ', 'g'))) AS player,
       {iso_timestamp('g.GAME_DATE')}::DATE AS game_date, trim(o.full_name) AS opponent,
       CASE WHEN g.home THEN true WHEN g.away THEN false END AS home, g.WL AS result, g.PLUS_MINUS AS margin,
       CASE WHEN minutes IS NULL OR trim(minutes) = '' THEN 0 ELSE {CLOCK_SECONDS} / 60.0 END AS minutes_played,
       points, reboundsTotal, assists, usagePercentage, trueShootingPercentage, offensiveRating, defensiveRating
FROM b LEFT JOIN g ON g.league_id = b.league_id AND g.season_type = b.season_type AND g.GAME_ID = b.gameId AND g.TEAM_ID = b.teamId
LEFT JOIN teams o ON o.team_id = g.opp_TEAM_ID LEFT JOIN players p ON p.person_id = b.personId
"""

PLAYER_ON_OFF_MARGIN_SQL = f"""
WITH l AS (SELECT * FROM ({LATEST_PLAYER_LINES}) WHERE personId <> 0),
g AS (SELECT league_id, season, season_type, GAME_ID AS gameId, TEAM_ID AS teamId, PLUS_MINUS AS margin FROM ({LATEST_TEAM_GAMES}) x
      WHERE EXISTS (SELECT 1 FROM player_box_trad b WHERE b.league_id = x.league_id AND b.season_type = x.season_type
                    AND b.season = x.season AND b.gameId = x.GAME_ID AND b.teamId = x.TEAM_ID)),
who AS (SELECT DISTINCT league_id, season, season_type, teamId, personId FROM l),
every AS (SELECT w.*, g.gameId, g.margin,
            EXISTS (SELECT 1 FROM l WHERE l.league_id = w.league_id AND l.season = w.season AND l.season_type = w.season_type
                    AND l.teamId = w.teamId AND l.personId = w.personId AND l.gameId = g.gameId AND {PLAYED}) AS is_on,
            EXISTS (SELECT 1 FROM l WHERE l.league_id = w.league_id AND l.season_type = w.season_type AND l.teamId = w.teamId
                    AND l.personId = w.personId AND l.gameId = g.gameId) AS has_line,
            EXISTS (SELECT 1 FROM player_box_trad z JOIN l n ON n.league_id = z.league_id AND n.season = z.season
                    AND n.season_type = z.season_type AND n.teamId = z.teamId AND n.firstName = z.firstName AND n.familyName = z.familyName
                    WHERE z.personId = 0 AND z.league_id = w.league_id AND z.season = w.season AND z.season_type = w.season_type
                    AND z.teamId = w.teamId AND z.gameId = g.gameId AND n.personId = w.personId) AS named
          FROM who w JOIN g USING (league_id, season, season_type, teamId)),
s AS (SELECT league_id, season, season_type, teamId, personId, count(*) FILTER (WHERE is_on) AS games_on,
             avg(margin) FILTER (WHERE is_on) AS margin_on,
             count(*) FILTER (WHERE NOT is_on AND (has_line OR NOT named)) AS games_off,
             avg(margin) FILTER (WHERE NOT is_on AND (has_line OR NOT named)) AS margin_off
      FROM every GROUP BY ALL)
SELECT *, margin_on - margin_off AS on_off FROM s WHERE games_on > 0
"""
