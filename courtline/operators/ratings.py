"""Team strength ratings: Elo, least-squares margin ratings and a random-walk rank on the results graph.

All three work on counted games: latest-landed rows, two rows per game, one 'W' and one 'L', one home and one
away, and a home date that parses. Each rating is computed per league and season (and segment), so a group's
size is bounded by the schedule, not by how much data the cluster holds:

- Elo is sequential within a season; one pandas function per season walks its games in date order.
- Margin ratings solve the normal equations. The (teams+1)^2 sums are aggregated by Spark from the games;
  only that small matrix reaches the pandas function that solves it.
- The random-walk rank runs on the aggregated loser -> winner edge weights, at most teams^2 per season.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.dates import parse_iso_timestamp
from courtline.functions.reference_sql import LATEST_TEAM_GAMES, iso_timestamp
from courtline.operators.team_games import game_pairs, is_away, is_home, latest_team_games
from courtline.functions.shipping import ship_with_jobs

ship_with_jobs(__name__)

ELO_START = 1500.0
ELO_K = 20.0
ELO_HOME_ADVANTAGE = 100.0
DAMPING = 0.85


def counted_games(game_log: DataFrame) -> DataFrame:
    """One row per counted game: home and away team, points, who won and the home row's date and season."""
    pairs = game_pairs(latest_team_games(game_log)).where(F.col("game_rows") == 2)
    lo_home = is_home(F.col("lo.MATCHUP")) & is_away(F.col("hi.MATCHUP"))
    hi_home = is_home(F.col("hi.MATCHUP")) & is_away(F.col("lo.MATCHUP"))
    home = F.when(lo_home, F.col("lo")).otherwise(F.col("hi"))
    away = F.when(lo_home, F.col("hi")).otherwise(F.col("lo"))
    one_each = ((F.col("lo.WL") == "W") & (F.col("hi.WL") == "L")) | ((F.col("lo.WL") == "L") & (F.col("hi.WL") == "W"))
    games = pairs.where((lo_home | hi_home) & one_each).select(
        "league_id", "season_type", "GAME_ID",
        home["SEASON_ID"].alias("SEASON_ID"),
        parse_iso_timestamp(home["GAME_DATE"]).alias("game_date"),
        home["TEAM_ID"].alias("home_team_id"), away["TEAM_ID"].alias("away_team_id"),
        home["PTS"].alias("home_pts"), away["PTS"].alias("away_pts"),
        (home["WL"] == "W").cast("int").alias("home_won"),
    )
    return games.where(F.col("game_date").isNotNull())


def home_court_edge(game_log: DataFrame) -> DataFrame:
    """Per league, segment and season: counted games, home wins, the home win share and the mean home points
    margin, a league-level trend of home advantage. One partial-then-final aggregation over counted games."""
    return counted_games(game_log).groupBy("league_id", "season_type", "SEASON_ID").agg(
        F.count(F.lit(1)).alias("games"), F.sum("home_won").cast("long").alias("home_wins"),
        F.avg("home_won").alias("home_win_pct"), F.avg(F.col("home_pts") - F.col("away_pts")).alias("mean_home_margin"),
    )


ELO_SCHEMA = (
    "league_id string, season_type string, SEASON_ID string, GAME_ID string, TEAM_ID bigint, "
    "elo_before double, elo_after double"
)


def _elo_season(games: pd.DataFrame) -> pd.DataFrame:
    games = games.sort_values(["game_date", "GAME_ID"], kind="mergesort")
    rating: dict[int, float] = {}
    out = []
    for g in games.itertuples(index=False):
        h, a = rating.get(g.home_team_id, ELO_START), rating.get(g.away_team_id, ELO_START)
        expected = 1.0 / (1.0 + 10.0 ** ((a - h - ELO_HOME_ADVANTAGE) / 400.0))
        delta = ELO_K * (float(g.home_won) - expected)
        rating[g.home_team_id], rating[g.away_team_id] = h + delta, a - delta
        out.append((g.league_id, g.season_type, g.SEASON_ID, g.GAME_ID, g.home_team_id, h, h + delta))
        out.append((g.league_id, g.season_type, g.SEASON_ID, g.GAME_ID, g.away_team_id, a, a - delta))
    return pd.DataFrame(out, columns=["league_id", "season_type", "SEASON_ID", "GAME_ID", "TEAM_ID", "elo_before", "elo_after"])


def elo_ratings(game_log: DataFrame) -> DataFrame:
    """Elo before and after each counted game; every team starts each season at 1500."""
    games = counted_games(game_log).select(
        "league_id", "season_type", "SEASON_ID", "GAME_ID", "game_date", "home_team_id", "away_team_id", "home_won"
    )
    return games.groupBy("league_id", "SEASON_ID", "season_type").applyInPandas(_elo_season, ELO_SCHEMA)


MARGIN_SCHEMA = "league_id string, SEASON_ID string, TEAM_ID bigint, games bigint, rating double, home_edge double"
_HOME_EDGE = -1  # index used for the home-edge unknown in the aggregated normal equations


def _normal_equation_terms(games: DataFrame) -> DataFrame:
    """Entries (i, j, a, b) of X'X and X'm per season. A game's design row has +1 for the home team, -1 for the
    away team and +1 for the home edge; its margin is home points minus away points."""
    h, a, e = F.col("home_team_id"), F.col("away_team_id"), F.lit(_HOME_EDGE).cast("long")
    m = (F.col("home_pts") - F.col("away_pts")).cast("double")
    terms = F.array(
        F.struct(h.alias("i"), h.alias("j"), F.lit(1.0).alias("a"), m.alias("b")),
        F.struct(a.alias("i"), a.alias("j"), F.lit(1.0).alias("a"), (-m).alias("b")),
        F.struct(e.alias("i"), e.alias("j"), F.lit(1.0).alias("a"), m.alias("b")),
        F.struct(h.alias("i"), a.alias("j"), F.lit(-1.0).alias("a"), F.lit(0.0).alias("b")),
        F.struct(a.alias("i"), h.alias("j"), F.lit(-1.0).alias("a"), F.lit(0.0).alias("b")),
        F.struct(h.alias("i"), e.alias("j"), F.lit(1.0).alias("a"), F.lit(0.0).alias("b")),
        F.struct(e.alias("i"), h.alias("j"), F.lit(1.0).alias("a"), F.lit(0.0).alias("b")),
        F.struct(a.alias("i"), e.alias("j"), F.lit(-1.0).alias("a"), F.lit(0.0).alias("b")),
        F.struct(e.alias("i"), a.alias("j"), F.lit(-1.0).alias("a"), F.lit(0.0).alias("b")),
    )
    return (
        games.select("league_id", "SEASON_ID", F.inline(terms))
        .groupBy("league_id", "SEASON_ID", "i", "j")
        .agg(F.sum("a").alias("a"), F.sum(F.when(F.col("i") == F.col("j"), F.col("b")).otherwise(0.0)).alias("b"))
    )


def _connected(n: int, edges: list[tuple[int, int]]) -> bool:
    parent = list(range(n))

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for x, y in edges:
        parent[find(x)] = find(y)
    return len({find(x) for x in range(n)}) == 1


def _solve_margin_season(terms: pd.DataFrame) -> pd.DataFrame:
    league, season = terms["league_id"].iloc[0], terms["SEASON_ID"].iloc[0]
    teams = sorted(int(t) for t in set(terms["i"]) if t != _HOME_EDGE)
    n = len(teams)
    pos = {t: k for k, t in enumerate(teams)}
    pos[_HOME_EDGE] = n
    mat = np.zeros((n + 1, n + 1))
    rhs = np.zeros(n + 1)
    for r in terms.itertuples(index=False):
        mat[pos[r.i], pos[r.j]] += r.a
        if r.i == r.j:
            rhs[pos[r.i]] += r.b
    edges = [(pos[int(r.i)], pos[int(r.j)]) for r in terms.itertuples(index=False) if r.i != r.j and _HOME_EDGE not in (r.i, r.j)]
    empty = pd.DataFrame(columns=["league_id", "SEASON_ID", "TEAM_ID", "games", "rating", "home_edge"])
    if n < 2 or not _connected(n, edges):
        return empty
    # Minimise under sum(ratings) = 0: the KKT system of the normal equations and the constraint.
    kkt = np.zeros((n + 2, n + 2))
    kkt[: n + 1, : n + 1] = mat
    kkt[:n, n + 1] = 1.0
    kkt[n + 1, :n] = 1.0
    if np.linalg.matrix_rank(kkt) < n + 2:
        return empty
    sol = np.linalg.solve(kkt, np.concatenate([rhs, [0.0]]))
    return pd.DataFrame(
        {
            "league_id": league, "SEASON_ID": season, "TEAM_ID": teams,
            "games": [int(round(mat[k, k])) for k in range(n)], "rating": sol[:n], "home_edge": sol[n],
        }
    )


def margin_ratings(game_log: DataFrame) -> DataFrame:
    """Least-squares ratings with a home edge per league and regular season; disconnected seasons give no rows."""
    games = counted_games(game_log).where(F.col("season_type") == "Regular Season")
    terms = _normal_equation_terms(games.where(F.col("home_pts").isNotNull() & F.col("away_pts").isNotNull()))
    return terms.groupBy("league_id", "SEASON_ID").applyInPandas(_solve_margin_season, MARGIN_SCHEMA)


RANK_SCHEMA = "league_id string, SEASON_ID string, season_type string, TEAM_ID bigint, score double, rank bigint"


def _rank_season(edges: pd.DataFrame) -> pd.DataFrame:
    league, season, segment = edges["league_id"].iloc[0], edges["SEASON_ID"].iloc[0], edges["season_type"].iloc[0]
    teams = sorted(set(edges["loser"]).union(edges["winner"]))
    n = len(teams)
    pos = {t: k for k, t in enumerate(teams)}
    weights = np.zeros((n, n))
    for r in edges.itertuples(index=False):
        weights[pos[r.loser], pos[r.winner]] += r.w
    out_weight = weights.sum(axis=1)
    dangling = out_weight == 0
    transition = np.divide(weights, out_weight[:, None], out=np.zeros_like(weights), where=~dangling[:, None])
    p = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = (1 - DAMPING) / n + DAMPING * (p @ transition + p[dangling].sum() / n)
        nxt /= nxt.sum()
        if np.abs(nxt - p).sum() < 1e-14:
            p = nxt
            break
        p = nxt
    rank = pd.Series(-p).rank(method="min").astype("int64").to_numpy()
    return pd.DataFrame(
        {"league_id": league, "SEASON_ID": season, "season_type": segment, "TEAM_ID": teams, "score": p, "rank": rank}
    )


def win_graph_rank(game_log: DataFrame) -> DataFrame:
    """Random-walk score per team and season on loser -> winner edges (damping 0.85), and its rank."""
    games = counted_games(game_log)
    winner = F.when(F.col("home_won") == 1, F.col("home_team_id")).otherwise(F.col("away_team_id"))
    loser = F.when(F.col("home_won") == 1, F.col("away_team_id")).otherwise(F.col("home_team_id"))
    edges = games.groupBy("league_id", "SEASON_ID", "season_type", loser.alias("loser"), winner.alias("winner")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )
    return edges.groupBy("league_id", "SEASON_ID", "season_type").applyInPandas(_rank_season, RANK_SCHEMA)


# DuckDB reference SQL over the landed tables (views named after them), used by the tests.

COUNTED_GAMES = f"""
WITH tg AS ({LATEST_TEAM_GAMES}),
two AS (SELECT league_id, season_type, GAME_ID FROM tg GROUP BY ALL HAVING count(*) = 2)
SELECT h.league_id, h.season_type, h.GAME_ID, h.SEASON_ID, {iso_timestamp('h.GAME_DATE')} AS game_date,
       h.TEAM_ID AS home_team_id, a.TEAM_ID AS away_team_id, h.PTS AS home_pts, a.PTS AS away_pts,
       (h.WL = 'W')::INT AS home_won
FROM tg h JOIN two USING (league_id, season_type, GAME_ID)
JOIN tg a ON a.league_id = h.league_id AND a.season_type = h.season_type AND a.GAME_ID = h.GAME_ID
         AND a.TEAM_ID <> h.TEAM_ID
WHERE coalesce(contains(h.MATCHUP, ' vs. '), false) AND coalesce(contains(a.MATCHUP, ' @ '), false)
  AND ((h.WL = 'W' AND a.WL = 'L') OR (h.WL = 'L' AND a.WL = 'W'))
"""

HOME_COURT_EDGE_SQL = f"""
SELECT league_id, season_type, SEASON_ID, count(*) AS games, sum(home_won)::BIGINT AS home_wins,
       avg(home_won) AS home_win_pct, avg(home_pts - away_pts) AS mean_home_margin
FROM ({COUNTED_GAMES}) WHERE game_date IS NOT NULL GROUP BY ALL
"""
