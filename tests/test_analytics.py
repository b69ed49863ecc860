"""Ratings, models, sketches and similarity checked against brute-force versions on the landed tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.operators import models, players, ratings, similarity, sketches
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def small(spark):
    d = tables_dir("sf0.1")
    return {t: spark.read.parquet(f"{d}/{t}.parquet") for t in ("game_log", "player_box_trad", "team_box_trad", "players")}


def test_similarity_matches_brute_force(spark, small):
    got = similarity.player_similarity(small["player_box_trad"]).toPandas()
    pts = similarity.standardized_seasons(small["player_box_trad"]).toPandas()
    want = []
    for lg, grp in pts.groupby("league_id"):
        z = grp[["z_ppg", "z_rpg", "z_apg"]].to_numpy()
        for i, row in enumerate(grp.itertuples(index=False)):
            d = np.sqrt(((z - z[i]) ** 2).sum(axis=1))
            cands = [(d[j], grp.personId.iloc[j], grp.season.iloc[j]) for j in range(len(grp))
                     if grp.personId.iloc[j] != row.personId]
            for rank, (dist, pid, season) in enumerate(sorted(cands)[:5], start=1):
                want.append((lg, row.season, row.personId, rank, season, pid, round(dist, 9)))
    got_rows = sorted((r.league_id, r.season, r.personId, r.rank, r.other_season, r.other_personId, round(r.distance, 9))
                      for r in got.itertuples(index=False))
    assert got_rows == sorted(want)


def _brute_force_neighbours(pts, k=5):
    want = []
    for lg, grp in pts.groupby("league_id"):
        z = grp[["z_ppg", "z_rpg", "z_apg"]].to_numpy()
        pids, seasons = grp.personId.to_numpy(), grp.season.to_numpy()
        for i in range(len(grp)):
            d = np.sqrt(((z - z[i]) ** 2).sum(axis=1))
            cands = sorted((d[j], pids[j], seasons[j]) for j in range(len(grp)) if pids[j] != pids[i])
            for rank, (dist, pid, season) in enumerate(cands[:k], start=1):
                want.append((lg, seasons[i], int(pids[i]), rank, season, int(pid), round(float(dist), 9)))
    return sorted(want)


def test_nearest_seasons_exact_on_duplicates_and_dense_clusters(spark):
    # Made-up feature vectors: one vector shared by 300 seasons (some players hold several seasons there),
    # a tight cluster of 400 distinct seasons that forces smaller first cells, and scattered outliers.
    rng = np.random.default_rng(11)
    rows = []
    for i in range(300):
        rows.append(("00", f"20{i % 7:02d}-x", 1000 + i // 3, 0.5, -0.25, 1.0))
    for i in range(400):
        x, y, z = rng.normal(0.0, 0.01, 3)
        rows.append(("00", "2015-16", 5000 + i, float(x), float(y), float(z)))
    for i in range(40):
        x, y, z = rng.normal(0.0, 3.0, 3)
        rows.append(("00", "2016-17", 9000 + i, float(x), float(y), float(z)))
    rows.append(("10", "2016-17", 1, 0.0, 0.0, 0.0))
    rows.append(("10", "2016-17", 2, 0.0, 0.0, 0.0))
    rows.append(("10", "2017-18", 2, 1.0, 0.0, 0.0))
    points = spark.createDataFrame(rows, "league_id string, season string, personId bigint, z_ppg double, z_rpg double, z_apg double")
    got = similarity.nearest_seasons(points, dense_cell=64).toPandas()
    got_rows = sorted((r.league_id, r.season, int(r.personId), int(r.rank), r.other_season, int(r.other_personId),
                       round(float(r.distance), 9)) for r in got.itertuples(index=False))
    assert got_rows == _brute_force_neighbours(points.toPandas())


def test_margin_from_box_model_matches_least_squares(spark, small):
    got = {r.term: r for r in models.margin_from_box_model(small["team_box_trad"]).collect()}
    data = models.box_factors(small["team_box_trad"]).toPandas().dropna()
    x = np.column_stack([np.ones(len(data)), data[["efg", "tov", "orb", "ft"]].to_numpy()])
    beta, *_ = np.linalg.lstsq(x, data["margin"].to_numpy(), rcond=None)
    for term, b in zip(models.FACTOR_TERMS, beta):
        assert abs(got[term].coefficient - b) <= 0.01 * max(abs(b), 1e-6) + 1e-9


def test_win_graph_rank_solves_the_stationary_equation(spark, small):
    got = ratings.win_graph_rank(small["game_log"]).toPandas()
    games = ratings.counted_games(small["game_log"]).toPandas()
    for (lg, season, seg), grp in got.groupby(["league_id", "SEASON_ID", "season_type"]):
        g = games[(games.league_id == lg) & (games.SEASON_ID == season) & (games.season_type == seg)]
        teams = sorted(grp.TEAM_ID)
        idx = {t: i for i, t in enumerate(teams)}
        n = len(teams)
        w = np.zeros((n, n))
        for r in g.itertuples(index=False):
            win, lose = (r.home_team_id, r.away_team_id) if r.home_won == 1 else (r.away_team_id, r.home_team_id)
            w[idx[lose], idx[win]] += 1
        out = w.sum(axis=1)
        m = np.where(out[:, None] > 0, w / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
        # p = 0.15/n + 0.85 p M  <=>  p (I - 0.85 M) = 0.15/n
        p = np.linalg.solve((np.eye(n) - 0.85 * m).T, np.full(n, 0.15 / n))
        p = p / p.sum()
        score = grp.set_index("TEAM_ID").loc[teams, "score"].to_numpy()
        assert np.allclose(score, p, atol=1e-9)


def test_elo_replays_games_in_order(spark, small):
    got = {(r.GAME_ID, r.TEAM_ID): (r.elo_before, r.elo_after) for r in ratings.elo_ratings(small["game_log"]).collect()}
    games = ratings.counted_games(small["game_log"]).toPandas().sort_values(["game_date", "GAME_ID"])
    for _, season in games.groupby(["league_id", "SEASON_ID", "season_type"]):
        rating = {}
        for r in season.itertuples(index=False):
            h, a = rating.get(r.home_team_id, 1500.0), rating.get(r.away_team_id, 1500.0)
            e = 1 / (1 + 10 ** ((a - h - 100) / 400))
            s = 1.0 if r.home_won == 1 else 0.0
            rating[r.home_team_id], rating[r.away_team_id] = h + 20 * (s - e), a - 20 * (s - e)
            assert got[(r.GAME_ID, r.home_team_id)] == pytest.approx((h, h + 20 * (s - e)))
            assert got[(r.GAME_ID, r.away_team_id)] == pytest.approx((a, a - 20 * (s - e)))


def test_margin_ratings_minimise_squared_error(spark, small):
    got = ratings.margin_ratings(small["game_log"]).toPandas()
    games = ratings.counted_games(small["game_log"]).where(F.col("season_type") == "Regular Season").toPandas()
    for (lg, season), grp in got.groupby(["league_id", "SEASON_ID"]):
        g = games[(games.league_id == lg) & (games.SEASON_ID == season)]
        teams = sorted(grp.TEAM_ID)
        idx = {t: i for i, t in enumerate(teams)}
        x = np.zeros((len(g) + 1, len(teams) + 1))
        y = np.zeros(len(g) + 1)
        for k, r in enumerate(g.itertuples(index=False)):
            x[k, idx[r.home_team_id]], x[k, idx[r.away_team_id]], x[k, -1] = 1, -1, 1
            y[k] = r.home_pts - r.away_pts
        x[-1, :-1] = 1000.0  # a heavy row that pins the ratings' sum to zero
        sol, *_ = np.linalg.lstsq(x, y, rcond=None)
        assert np.allclose(grp.set_index("TEAM_ID").loc[teams, "rating"].to_numpy(), sol[:-1], atol=1e-6)
        assert np.allclose(grp.home_edge.to_numpy(), sol[-1], atol=1e-6)


def test_approx_distinct_players_within_bounds(spark, small):
    est = {(r.league_id, r.season, r.season_type): r.players
           for r in sketches.approx_distinct_players(small["player_box_trad"]).collect()}
    exact = {(r.league_id, r.season, r.season_type): r.n for r in small["player_box_trad"].where(F.col("personId") != 0)
             .groupBy("league_id", "season", "season_type").agg(F.count_distinct("personId").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert est[k] == n if n <= 100 else abs(est[k] - n) <= 0.05 * n


def test_points_quantiles_rank_error(spark, small):
    got = sketches.points_quantiles(small["player_box_trad"]).collect()
    lines = small["player_box_trad"].dropDuplicates().where(
        (F.col("personId") != 0) & players.played(F.col("minutes")) & F.col("points").isNotNull()
    ).toPandas()
    for r in got:
        pts = lines[(lines.league_id == r.league_id) & (lines.season == r.season)].points.to_numpy()
        assert r.lines == len(pts)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in pts
            lo, hi = (pts < v).mean(), (pts <= v).mean()
            assert lo - 0.01 <= q <= hi + 0.01


def test_player_directory_laws(spark):
    # Made-up names: one typed three ways, one distinct.
    rows = [(1, "00", "  Zoë  Smith "), (2, "00", "ZOË SMITH"), (3, "00", "Zoë smith"), (4, "00", "Ann Lee")]
    df = spark.createDataFrame(rows, "person_id long, league_id string, display_name string").select(
        "*", *[F.lit(None).cast(t).alias(c) for c, t in
               (("position", "string"), ("height", "string"), ("weight", "int"), ("birth_date", "date"), ("country", "string"))]
    )
    out = {r.person_id: r for r in players.player_directory(df).collect()}
    assert out[1].name == "Zoë Smith"
    assert out[1].name_key == out[2].name_key == out[3].name_key
    assert out[1].name_clash and out[2].name_clash and out[3].name_clash and not out[4].name_clash


def test_home_win_model_probabilities(spark, small):
    out = models.home_win_model(small["game_log"]).toPandas()
    assert len(out) > 0 and out.p_home_win.between(0, 1).all()
    assert set(out.home_won.unique()) <= {0, 1}
    assert not math.isnan(out.p_home_win.mean())
