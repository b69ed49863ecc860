"""What each player adds to the points margin, with teammates and opponents accounted for.

Every game of a season is an equation: its margin is the home edge plus the ratings of all who played, weighed by their
minutes and negative for the away side. Ratings that explain the season best are found by ridge regression, which keeps
those of players with few minutes near 0. Spark prepares the equations; one season of one league, whose size the
schedule bounds, is solved at a time."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.shipping import ship_with_jobs
from courtline.operators.latest import latest_rows
from courtline.operators.player_games import clock_minutes
from courtline.operators.players import REGULAR_SEASON, UNMATCHED_PERSON
from courtline.operators.team_games import is_away, is_home

ship_with_jobs(__name__)

GAME_MINUTES = 48
#: Weight of the ratings' squares beside the squared errors of the margins.
RIDGE = 50.0
RATINGS_SCHEMA = "league_id string, season string, personId bigint, games bigint, minutes double, rating double, home_edge double"


def player_equations(player_box_trad: DataFrame, game_log: DataFrame) -> DataFrame:
    """One row per player and game: league_id, season, gameId, the game's home margin, personId, minutes and `sign`, 1
    at home and -1 away.

    Games count that have a home and an away row of one season, and lines of both teams for that season."""
    keyed = game_log.where((F.col("season_type") == REGULAR_SEASON) & F.col("GAME_ID").isNotNull() & F.col("TEAM_ID").isNotNull())
    rows = latest_rows(keyed, ("league_id", "GAME_ID", "TEAM_ID"), ("landed_at",))
    side = lambda holds, name: F.max(F.when(holds(F.col("MATCHUP")), F.struct("TEAM_ID", "PTS"))).alias(name)
    games = rows.groupBy("league_id", F.col("GAME_ID").alias("gameId")).agg(
        F.count("*").alias("rows"), F.min("season").alias("season"), F.max("season").alias("other_season"),
        side(is_home, "home"), side(is_away, "away"),
    ).where("rows = 2 AND season = other_season AND home.TEAM_ID <> away.TEAM_ID")
    matched = player_box_trad.where((F.col("season_type") == REGULAR_SEASON) & (F.col("personId") != UNMATCHED_PERSON))
    lines = latest_rows(matched, ("league_id", "gameId", "teamId", "personId"), ("loadDate",)).select(
        "league_id", "season", "gameId", "teamId", "personId", F.coalesce(clock_minutes(F.col("minutes")), F.lit(0.0)).alias("minutes"))
    at_home = F.col("teamId") == F.col("home.TEAM_ID")
    played = lines.join(games, ["league_id", "season", "gameId"]).where(at_home | (F.col("teamId") == F.col("away.TEAM_ID")))
    both = played.groupBy("league_id", "season", "gameId").agg(F.count_distinct("teamId").alias("teams")).where("teams = 2")
    return played.join(both, ["league_id", "season", "gameId"], "left_semi").select(
        "league_id", "season", "gameId", (F.col("home.PTS") - F.col("away.PTS")).cast("double").alias("margin"), "personId",
        "minutes", F.when(at_home, 1.0).otherwise(-1.0).alias("sign")).where("margin IS NOT NULL")


def solve_season(rows: pd.DataFrame) -> pd.DataFrame:
    """Ratings of one league's season from the normal equations of its games; a player without minutes gets none."""
    game, games = pd.factorize(rows["gameId"])
    player, people = pd.factorize(rows["personId"], sort=True)
    shares = np.zeros((len(games), len(people) + 1))
    np.add.at(shares, (game, player), rows["sign"] * rows["minutes"] / GAME_MINUTES)
    shares[:, -1] = 1.0  # the home edge
    margins = np.zeros(len(games))
    margins[game] = rows["margin"]
    penalty = np.diag(np.r_[np.full(len(people), RIDGE), 0.0])
    found = np.linalg.solve(shares.T @ shares + penalty, shares.T @ margins)
    minutes = np.bincount(player, rows["minutes"], len(people))
    counted = rows[rows["minutes"] > 0].groupby("personId")["gameId"].nunique().reindex(people, fill_value=0)
    out = pd.DataFrame({
        "league_id": rows["league_id"].iloc[0], "season": rows["season"].iloc[0], "personId": people, "games": counted.to_numpy(),
        "minutes": minutes, "rating": found[:-1], "home_edge": found[-1]})
    return out[out["minutes"] > 0]


def player_impact_ratings(player_box_trad: DataFrame, game_log: DataFrame) -> DataFrame:
    """Per league, regular season and player: games and minutes, the rating in points per 48 minutes, and the home edge."""
    return player_equations(player_box_trad, game_log).groupBy("league_id", "season").applyInPandas(solve_season, RATINGS_SCHEMA)
