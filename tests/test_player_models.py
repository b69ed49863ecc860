"""Impact ratings against a general minimiser, and what forecasts may and may not depend on."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.operators import forecasts, impact
from courtline.operators.models import home_win_model
from tests.conftest import tables_dir


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def tables(spark, request):
    d = tables_dir(request.param)
    return spark.read.parquet(f"{d}/player_box_trad.parquet"), spark.read.parquet(f"{d}/game_log.parquet")


def test_ratings_minimise_errors_and_squares(tables):
    box, log = tables
    equations = impact.player_equations(box, log).toPandas()
    ratings = impact.player_impact_ratings(box, log).toPandas()
    assert len(ratings) and not ratings.duplicated(["league_id", "season", "personId"]).any()
    for key, rows in equations.groupby(["league_id", "season"]):
        own = ratings[(ratings.league_id == key[0]) & (ratings.season == key[1])]
        people = sorted(rows.personId.unique())
        wide = rows.assign(x=rows.sign * rows.minutes / 48).pivot_table(index="gameId", columns="personId", values="x", aggfunc="sum", fill_value=0.0)
        margins = rows.groupby("gameId").margin.first().loc[wide.index].to_numpy()
        # The squares of the ratings as rows of their own; least squares finds the same minimum another way.
        x = np.block([[wide[people].to_numpy(), np.ones((len(wide), 1))], [np.sqrt(50.0) * np.eye(len(people)), np.zeros((len(people), 1))]])
        found = np.linalg.lstsq(x, np.r_[margins, np.zeros(len(people))], rcond=None)[0]
        assert np.allclose(own.home_edge, found[-1], atol=1e-6)
        assert np.allclose(own.sort_values("personId").rating, [found[people.index(p)] for p in sorted(own.personId)], atol=1e-6)


def test_forecasts_are_as_good_as_the_players_mean(tables):
    box, log = tables
    out = forecasts.player_forecast(box, log).toPandas()
    lines = forecasts.dated_lines(box, log).toPandas()
    past = {k: (g.day.to_numpy(), {s: g[s].to_numpy() for s in forecasts.STATISTICS}) for k, g in lines.groupby(["league_id", "personId"])}
    day = lines.set_index(["league_id", "season_type", "gameId", "teamId", "personId"]).day.to_dict()
    latest = lines.season == lines.groupby("league_id").season.transform("max")
    assert len(out) == (latest & (lines.day > lines.groupby(["league_id", "personId"]).day.transform("min"))).sum()
    for league, rows in out.groupby("league_id"):
        for s in forecasts.STATISTICS:
            simple = []
            for r in rows.itertuples():
                days, values = past[(league, r.personId)]
                simple.append(values[s][days < day[(league, r.season_type, r.gameId, r.teamId, r.personId)]].mean())
            error = ((rows[f"forecast_{s}"] - rows[s]) ** 2).mean()
            assert len(rows) < 100 or error <= 1.02 * ((np.array(simple) - rows[s]) ** 2).mean(), (league, s)


def test_later_lines_never_change_a_forecast(tables):
    box, log = tables
    key = ["league_id", "season_type", "gameId", "teamId", "personId"]
    days = forecasts.dated_lines(box, log).select(*key, "season", "day").cache()
    cut = days.where(F.col("season") == days.agg(F.max("season")).first()[0]).agg(F.percentile_approx("day", 0.5)).first()[0]
    later = days.where(F.col("day") >= cut).select(*key).distinct()
    changed = box.join(later.withColumn("later", F.lit(True)), key, "left").withColumn(
        "points", F.when(F.col("later"), F.lit(1000)).otherwise(F.col("points")).cast("long")).select(*box.columns)
    early = days.where(F.col("day") <= cut).select(*key).distinct()
    pick = lambda b: {tuple(r[:6]): r.forecast_points for r in forecasts.player_forecast(b, log).join(early, key, "left_semi").select(*key, "season", "forecast_points").collect()}
    before, after = pick(box), pick(changed)
    assert before.keys() == after.keys() and all(abs(before[k] - after[k]) < 1e-9 for k in before)


def test_home_win_model_works_out_form_once(spark):
    odds = home_win_model(spark.read.parquet(f"{tables_dir('sf0.01')}/game_log.parquet"))
    assert odds.count() > 0
    assert "Window" not in odds._jdf.queryExecution().optimizedPlan().toString()
