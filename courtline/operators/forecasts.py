"""Forecasts of player lines from earlier games.

A forecast starts from the mean of the player's lines of earlier dates. Two corrections are added to it: towards the
player's recent lines, which weigh more the newer they are, and towards the league's mean, for players with few lines.
How much of each is worth adding is learnt per league and statistic by least squares, from all lines that are older
than the season to forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.dates import parse_iso_timestamp
from courtline.operators.players import played_lines
from courtline.operators.team_games import latest_team_games

STATISTICS = {"points": "points", "rebounds": "reboundsTotal", "assists": "assists"}
#: Days after which a line weighs 1/e of a new one in the recent mean.
RECENT_DAYS = 60.0
#: Earlier lines from which on a player's own mean counts more than the league's.
OWN_LINES = 10.0
#: Lines that the corrections must have been learnt from before they are worth half of what was learnt.
LEARNT_LINES = 500.0


def dated_lines(player_box_trad: DataFrame, game_log: DataFrame) -> DataFrame:
    """Played lines whose game has a date: key columns, season, `day` and the statistics, nulls as 0."""
    dates = latest_team_games(game_log).select(
        "league_id", "season_type", F.col("GAME_ID").alias("gameId"), F.col("TEAM_ID").alias("teamId"),
        parse_iso_timestamp(F.col("GAME_DATE")).cast("date").alias("date")).where("date IS NOT NULL")
    return played_lines(player_box_trad).join(dates, ["league_id", "season_type", "gameId", "teamId"]).select(
        "league_id", "season", "season_type", "gameId", "teamId", "personId", F.unix_date("date").alias("day"),
        *[F.coalesce(F.col(c), F.lit(0)).alias(s) for s, c in STATISTICS.items()])


def with_earlier_means(lines: DataFrame) -> DataFrame:
    """Add `earlier`, the player's number of lines of earlier days, and of each statistic the mean and recent mean there."""
    player = Window.partitionBy("league_id", "personId").orderBy("day")
    before = player.rangeBetween(Window.unboundedPreceding, -1)
    # Weights grow from the player's first day on, so that one running sum serves every line.
    weight = F.exp((F.col("day") - F.first("day").over(player.rangeBetween(Window.unboundedPreceding, 0))) / RECENT_DAYS)
    weighed = lines.withColumn("weight", weight)
    return weighed.withColumns({
        "earlier": F.count("*").over(before),
        **{f"mean_{s}": F.avg(s).over(before) for s in STATISTICS},
        **{f"recent_{s}": F.sum(F.col(s) * F.col("weight")).over(before) / F.sum("weight").over(before) for s in STATISTICS},
    }).drop("weight")


def player_forecast(player_box_trad: DataFrame, game_log: DataFrame) -> DataFrame:
    """Forecast and actual points, rebounds and assists of each league's latest season, for players with earlier lines.

    Lines of the same or a later date never change a forecast: means end the day before, and the corrections are learnt
    from days before the season's first."""
    lines = with_earlier_means(dated_lines(player_box_trad, game_log))
    latest = lines.groupBy("league_id").agg(F.max(F.struct("season", (-F.col("day")).alias("day"))).alias("latest")).select(
        "league_id", F.col("latest.season").alias("latest"), (-F.col("latest.day")).alias("first_day"))
    marked = lines.join(latest, "league_id")
    past = marked.where("season < latest AND day < first_day")
    league = past.groupBy("league_id").agg(*[F.avg(s).alias(f"league_{s}") for s in STATISTICS])

    recent = {s: F.col(f"recent_{s}") - F.col(f"mean_{s}") for s in STATISTICS}
    common = {s: (F.col(f"league_{s}") - F.col(f"mean_{s}")) * OWN_LINES / (OWN_LINES + F.col("earlier")) for s in STATISTICS}
    sums = []
    for s in STATISTICS:
        error = F.col(s) - F.col(f"mean_{s}")
        products = {"rr": recent[s] * recent[s], "rc": recent[s] * common[s], "cc": common[s] * common[s], "re": recent[s] * error, "ce": common[s] * error}
        sums.append(F.struct(*[F.sum(p).alias(n) for n, p in products.items()]).alias(f"sums_{s}"))
    learnt = past.where("earlier > 0").join(league, "league_id").groupBy("league_id").agg(F.count("*").alias("learnt"), *sums)

    known = marked.where("season = latest AND earlier > 0").join(league.join(learnt, "league_id"), "league_id", "left")
    trust = F.col("learnt") / (F.col("learnt") + LEARNT_LINES)

    def forecast(s: str):
        rr, rc, cc, re, ce = (F.col(f"sums_{s}.{n}") for n in ("rr", "rc", "cc", "re", "ce"))
        spread = rr * cc - rc * rc
        fits = spread > 1e-9 * rr * cc
        share = lambda top: F.coalesce(F.when(fits, trust * top / spread), F.lit(0.0))
        added = share(re * cc - ce * rc) * recent[s] + share(ce * rr - re * rc) * common[s]
        return (F.col(f"mean_{s}") + F.coalesce(added, F.lit(0.0))).alias(f"forecast_{s}")

    return known.select(
        "league_id", "season", "season_type", "gameId", "teamId", "personId", *[forecast(s) for s in STATISTICS], *STATISTICS)
