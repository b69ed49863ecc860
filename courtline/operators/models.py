"""Models for outcome odds, box-score factor values and scouting roles, trained with Spark ML or with normal
equations aggregated by Spark. Only fitted coefficients (a few numbers per league) reach the driver."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.players import played_lines, player_season_totals
from courtline.operators.quality import latest_team_lines
from courtline.operators.ratings import counted_games
from courtline.sources.workspace import ensure_checkpoint_dir

FORM_GAMES = 10
FORM_FEATURES = ("home_win_share", "home_margin", "away_win_share", "away_margin")


def team_form(games: DataFrame, window: int = FORM_GAMES) -> DataFrame:
    """Per team and counted game: win share and mean margin over its previous up to `window` counted games of
    the season (null with no previous game)."""
    margin = (F.col("home_pts") - F.col("away_pts")).cast("double")
    sides = [("home_team_id", F.col("home_won").cast("double"), margin),
             ("away_team_id", (1 - F.col("home_won")).cast("double"), -margin)]
    home_rows, away_rows = [
        games.select("league_id", "SEASON_ID", "GAME_ID", "game_date", F.col(team).alias("TEAM_ID"),
                     won.alias("won"), m.alias("margin"))
        for team, won, m in sides
    ]
    rows = home_rows.unionByName(away_rows)
    prior = (
        Window.partitionBy("league_id", "SEASON_ID", "TEAM_ID").orderBy("game_date", "GAME_ID").rowsBetween(-window, -1)
    )
    return rows.select(
        "league_id", "SEASON_ID", "GAME_ID", "TEAM_ID",
        F.avg("won").over(prior).alias("win_share"), F.avg("margin").over(prior).alias("mean_margin"),
    )


def home_win_features(game_log: DataFrame) -> DataFrame:
    games = counted_games(game_log).where(F.col("season_type") == "Regular Season")
    form = team_form(games)
    home = form.select("league_id", "GAME_ID", F.col("TEAM_ID").alias("home_team_id"),
                       F.col("win_share").alias("home_win_share"), F.col("mean_margin").alias("home_margin"))
    away = form.select("league_id", "GAME_ID", F.col("TEAM_ID").alias("away_team_id"),
                       F.col("win_share").alias("away_win_share"), F.col("mean_margin").alias("away_margin"))
    feats = games.join(home, ["league_id", "GAME_ID", "home_team_id"]).join(away, ["league_id", "GAME_ID", "away_team_id"])
    return feats.where(F.col("home_win_share").isNotNull() & F.col("away_win_share").isNotNull())


def home_win_model(game_log: DataFrame) -> DataFrame:
    """P(home win) from both teams' recent form, trained per league on every season but its latest and scored
    on the latest, with Spark ML's distributed logistic regression. The home win-share coefficient is bounded
    below by 0, so the odds never fall when only the home team's form improves. Only the list of leagues (a
    handful of codes) reaches the driver; one model is fitted per league. The form of all games is worked out once, into
    the shared checkpoint folder, and each fit reads it from there."""
    feats = home_win_features(game_log)
    latest = feats.groupBy("league_id").agg(F.max("SEASON_ID").alias("_latest"))
    feats = feats.join(latest, "league_id").withColumn("_train", F.col("SEASON_ID") < F.col("_latest"))
    data = VectorAssembler(inputCols=list(FORM_FEATURES), outputCol="features").transform(feats).withColumn(
        "label", F.col("home_won").cast("double")
    )
    ensure_checkpoint_dir(data.sparkSession)
    data = data.checkpoint()
    lower = [0.0 if c == "home_win_share" else -np.inf for c in FORM_FEATURES]
    parts: list[DataFrame] = []
    for league in sorted(r["league_id"] for r in data.select("league_id").distinct().collect()):
        train = data.where(F.col("_train") & (F.col("league_id") == league))
        test = data.where(~F.col("_train") & (F.col("league_id") == league))
        if train.select("label").distinct().count() < 2:
            # With one season, or one outcome, there is nothing to learn from but the rate itself.
            rate = train.agg(F.avg("label")).first()[0]
            parts.append(test.withColumn("p_home_win", F.lit(0.5 if rate is None else rate)))
            continue
        model = LogisticRegression(
            regParam=0.0, maxIter=200,
            lowerBoundsOnCoefficients=DenseMatrix(1, len(lower), lower),
        ).fit(train)
        parts.append(model.transform(test).withColumn("p_home_win", vector_to_array(F.col("probability"))[1]))
    if not parts:
        return game_log.sparkSession.createDataFrame(
            [], "league_id string, GAME_ID string, home_team_id bigint, away_team_id bigint, p_home_win double, home_won int"
        )
    columns = ["league_id", "GAME_ID", "home_team_id", "away_team_id", "p_home_win", "home_won"]
    return reduce(DataFrame.unionByName, [part.select(*columns) for part in parts]).select(
        *columns[:-1], F.col("home_won").cast("int").alias("home_won"),
    )


FACTOR_TERMS = ("intercept", "efg", "tov", "orb", "ft")


def box_factors(team_box_trad: DataFrame) -> DataFrame:
    """Per team and counted game: the four shooting, turnover, rebounding and free-throw factors minus the
    opponent's, and the points margin."""
    lines = latest_team_lines(team_box_trad.dropDuplicates())
    needed = ["fieldGoalsMade", "fieldGoalsAttempted", "threePointersMade", "freeThrowsMade", "freeThrowsAttempted",
              "turnovers", "reboundsOffensive", "reboundsDefensive", "points"]
    ok = F.lit(True)
    for c in needed:
        ok = ok & F.col(c).isNotNull()
    lines = lines.withColumn("_ok", ok & (F.col("fieldGoalsAttempted") > 0))
    side = F.struct("teamId", *needed, "_ok")
    games = lines.groupBy("league_id", "season_type", "gameId").agg(
        F.count(F.lit(1)).alias("_n"), F.min(side).alias("a"), F.max(side).alias("b"), F.count_if(~F.col("_ok")).alias("_bad")
    ).where((F.col("_n") == 2) & (F.col("_bad") == 0))

    def factors(t: str, o: str):
        fga = F.col(f"{t}.fieldGoalsAttempted")
        efg = (F.col(f"{t}.fieldGoalsMade") + 0.5 * F.col(f"{t}.threePointersMade")) / fga
        tov = F.try_divide(100.0 * F.col(f"{t}.turnovers"), fga + 0.44 * F.col(f"{t}.freeThrowsAttempted") + F.col(f"{t}.turnovers"))
        orb = F.try_divide(F.col(f"{t}.reboundsOffensive"), F.col(f"{t}.reboundsOffensive") + F.col(f"{o}.reboundsDefensive"))
        ft = F.col(f"{t}.freeThrowsMade") / fga
        return efg, tov, orb, ft

    rows = []
    for t, o in (("a", "b"), ("b", "a")):
        mine, theirs = factors(t, o), factors(o, t)
        rows.append(games.select(
            "league_id", "gameId",
            *[(m - th).alias(name) for m, th, name in zip(mine, theirs, FACTOR_TERMS[1:])],
            (F.col(f"{t}.points") - F.col(f"{o}.points")).cast("double").alias("margin"),
        ))
    return rows[0].unionByName(rows[1])


def margin_from_box_model(team_box_trad: DataFrame) -> DataFrame:
    """Least-squares value in points margin of each factor per league. X'X and X'y are summed by Spark in one
    pass (partial aggregation per task); the driver solves one 5x5 system per league."""
    data = box_factors(team_box_trad).na.drop(subset=list(FACTOR_TERMS[1:]) + ["margin"])
    xs = [F.lit(1.0)] + [F.col(c) for c in FACTOR_TERMS[1:]]
    k = len(xs)
    aggs = [F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.sum(xs[i] * F.col("margin")).alias(f"xy_{i}") for i in range(k)]
    aggs += [F.sum(F.col("margin") * F.col("margin")).alias("yy"), F.sum("margin").alias("y"),
             F.count(F.lit(1)).alias("n")]
    rows = []
    for r in data.groupBy("league_id").agg(*aggs).collect():
        xx = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                xx[i, j] = xx[j, i] = r[f"xx_{i}_{j}"]
        xy = np.array([r[f"xy_{i}"] for i in range(k)])
        beta = np.linalg.lstsq(xx, xy, rcond=None)[0]
        sse = r["yy"] - 2 * beta @ xy + beta @ xx @ beta
        sst = r["yy"] - r["y"] ** 2 / r["n"]
        r2 = float(1 - sse / sst) if sst > 0 else None
        rows += [(r["league_id"], term, float(b), r2, int(r["n"]) // 2) for term, b in zip(FACTOR_TERMS, beta)]
    spark = team_box_trad.sparkSession
    return spark.createDataFrame(rows, "league_id string, term string, coefficient double, r2 double, games bigint")


ROLE_FEATURES = ("pts36", "reb36", "ast36", "usage", "ast_pct", "reb_pct")


def player_role_clusters(player_box_trad: DataFrame, player_box_adv: DataFrame, roles: int = 5, min_games: int = 10, seed: int = 7) -> DataFrame:
    """Group regular-season player seasons into `roles` playing roles by k-means on standardised per-36-minute
    scoring, rebounding and passing and advanced usage, assist and rebound shares."""
    totals = player_season_totals(player_box_trad).where(
        (F.col("season_type") == "Regular Season") & (F.col("games") >= min_games) & (F.col("minutes") > 0)
    )
    adv = played_lines(player_box_adv).where(F.col("season_type") == "Regular Season").groupBy(
        "league_id", "season", "personId"
    ).agg(
        F.avg("usagePercentage").alias("usage"), F.avg("assistPercentage").alias("ast_pct"),
        F.avg("reboundPercentage").alias("reb_pct"),
    )
    per36 = 36.0 / F.col("minutes")
    seasons = totals.select(
        "league_id", "season", "personId", "games", "minutes",
        (F.col("points") * per36).alias("pts36"), (F.col("rebounds") * per36).alias("reb36"), (F.col("assists") * per36).alias("ast36"),
    ).join(adv, ["league_id", "season", "personId"], "left").na.fill(0.0, subset=["usage", "ast_pct", "reb_pct"])
    ensure_checkpoint_dir(seasons.sparkSession)
    seasons = seasons.checkpoint()
    found = seasons.count()
    if found == 0:
        return seasons.sparkSession.createDataFrame(
            [], "league_id string, season string, personId bigint, role int, games bigint, minutes double, "
            + ", ".join(f"{c} double" for c in ROLE_FEATURES)
        )
    roles = min(roles, found)
    assembled = VectorAssembler(inputCols=list(ROLE_FEATURES), outputCol="_raw").transform(seasons)
    scaled = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True).fit(assembled).transform(assembled)
    model = KMeans(k=roles, seed=seed, featuresCol="_x", predictionCol="role").fit(scaled)
    return model.transform(scaled).select(
        "league_id", "season", "personId", F.col("role").cast("int").alias("role"), "games", "minutes", *ROLE_FEATURES
    )

