"""Nearest player seasons by scoring, rebounding and passing rates, found exactly without comparing all pairs.

Features are standardised per league. The search runs on a grid over the standardised space, in rounds of
doubling cell size h. In a round, each unresolved player season is compared only with the seasons in its own
and the 26 neighbouring cells (an equi-join on league and cell). Every season within distance h is among those
candidates, so once a query finds k candidates within h its k nearest are final: anything outside the
neighbourhood is farther than h. Queries that are not resolved go to the next round; the last round's cells
span the whole league, so every query ends resolved.

Two measures keep the work per query bounded however the seasons cluster:

- The first cell size is halved until no cell holds more than a fixed number of candidate seasons, so a dense
  region is searched with small cells; queries there resolve in early rounds with small neighbourhoods.
- Seasons with identical feature vectors cannot be split by any grid. Of such a group only the first k + S
  members in tie order (personId, season) can appear in any answer, where S is the most seasons one player
  has at that vector: at most S of them belong to the query's own player, so at least k others precede every
  later member at the same distance. Only those members are candidates; every season is still a query. The
  cut is a row_number filter, which Spark evaluates as a per-task group limit before the shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.players import player_season_totals
from courtline.sources.workspace import ensure_checkpoint_dir

FEATURES = ("ppg", "rpg", "apg")
NEIGHBOURS = 5
START_CELL = 0.25
# Most candidate seasons a first-round cell may hold before the first cell size is halved.
DENSE_CELL = 256
# The first cell size is halved at most this many times (down to 0.25 / 2**30 standard deviations).
MAX_HALVINGS = 30
_OFFSETS = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]
_VECTOR = ("league_id", *[f"z_{f}" for f in FEATURES])


def standardized_seasons(player_box_trad: DataFrame, min_games: int = 20) -> DataFrame:
    """Regular-season player seasons with at least `min_games`, features standardised over their league."""
    seasons = player_season_totals(player_box_trad).where(
        (F.col("season_type") == "Regular Season") & (F.col("games") >= min_games)
    )
    stats = seasons.groupBy("league_id").agg(
        *[F.avg(f).alias(f"_m_{f}") for f in FEATURES], *[F.stddev_pop(f).alias(f"_s_{f}") for f in FEATURES]
    )
    z = [
        F.when(F.col(f"_s_{f}") > 0, (F.col(f) - F.col(f"_m_{f}")) / F.col(f"_s_{f}")).otherwise(0.0).alias(f"z_{f}")
        for f in FEATURES
    ]
    return seasons.join(stats, "league_id").select("league_id", "season", "personId", *z)


def _cells(df: DataFrame, h: float, prefix: str) -> DataFrame:
    return df.select(
        "*", *[F.floor(F.col(f"{prefix}z_{f}") / h).cast("long").alias(f"{prefix}c{i}") for i, f in enumerate(FEATURES)]
    )


def candidate_seasons(points: DataFrame, k: int) -> DataFrame:
    """The seasons that can appear in some answer: of each group with one feature vector, the first k + S in
    (personId, season) order, S being the most seasons one player has in such a group."""
    most_per_player = points.groupBy(*_VECTOR, "personId").count().agg(F.max("count")).first()[0] or 0
    cap = k + int(most_per_player)
    in_group = Window.partitionBy(*_VECTOR).orderBy("personId", "season")
    return points.withColumn("_member", F.row_number().over(in_group)).where(F.col("_member") <= cap).drop("_member")


def _first_cell(candidates: DataFrame, start_cell: float, dense_cell: int) -> float:
    """start_cell halved until no cell holds more than dense_cell candidates (or MAX_HALVINGS is reached)."""
    h = start_cell
    for _ in range(MAX_HALVINGS):
        densest = _cells(candidates, h, "").groupBy("league_id", "c0", "c1", "c2").count().agg(F.max("count")).first()[0]
        if densest is None or densest <= dense_cell:
            break
        h /= 2
    return h


def nearest_seasons(points: DataFrame, k: int = NEIGHBOURS, start_cell: float = START_CELL,
                    dense_cell: int = DENSE_CELL) -> DataFrame:
    """For each row of `points` (league_id, season, personId, z_ppg, z_rpg, z_apg), its k nearest rows of the
    same league with another personId, nearest first, ties by personId then season."""
    ensure_checkpoint_dir(points.sparkSession)
    points = points.checkpoint()
    candidates = candidate_seasons(points, k).checkpoint()
    spread = points.agg(*[(F.max(f"z_{f}") - F.min(f"z_{f}")).alias(f) for f in FEATURES]).first()
    widest = max([spread[f] or 0.0 for f in FEATURES] + [start_cell])
    h0 = _first_cell(candidates, start_cell, max(dense_cell, 2 * k))
    rounds = max(1, math.ceil(math.log2(widest / h0)) + 2)

    others = candidates.select(
        F.col("league_id").alias("o_league_id"), F.col("season").alias("other_season"), F.col("personId").alias("other_personId"),
        *[F.col(f"z_{f}").alias(f"o_z_{f}") for f in FEATURES],
    )
    offsets = F.array(*[F.struct(F.lit(a).alias("d0"), F.lit(b).alias("d1"), F.lit(c).alias("d2")) for a, b, c in _OFFSETS])
    unresolved = points
    found = []
    for r in range(rounds):
        h = h0 * (2 ** r)
        last = r == rounds - 1
        queries = _cells(unresolved, h, "").select("*", F.inline(offsets))
        queries = queries.select(
            "league_id", "season", "personId", *[f"z_{f}" for f in FEATURES],
            *[(F.col(f"c{i}") + F.col(f"d{i}")).alias(f"t{i}") for i in range(3)],
        )
        cands = _cells(others, h, "o_").join(
            queries,
            (F.col("o_c0") == F.col("t0")) & (F.col("o_c1") == F.col("t1")) & (F.col("o_c2") == F.col("t2"))
            & (F.col("o_league_id") == F.col("league_id")),
        ).where(F.col("other_personId") != F.col("personId"))
        dist = F.sqrt(sum((F.col(f"z_{f}") - F.col(f"o_z_{f}")) ** 2 for f in FEATURES))
        cands = cands.select(
            "league_id", "season", "personId", "other_season", "other_personId", dist.alias("distance")
        )
        per_query = Window.partitionBy("league_id", "season", "personId")
        ranked = cands.select(
            "*",
            F.row_number().over(per_query.orderBy("distance", "other_personId", "other_season")).alias("rank"),
            F.count_if(F.col("distance") <= h).over(per_query).alias("_within"),
        )
        done = ranked.where(F.lit(last) | (F.col("_within") >= k))
        found.append(done.where(F.col("rank") <= k).drop("_within").checkpoint())
        if last:
            break
        resolved = done.select("league_id", "season", "personId").distinct()
        unresolved = unresolved.join(resolved, ["league_id", "season", "personId"], "left_anti").checkpoint()
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out.select(
        "league_id", "season", "personId", F.col("rank").cast("int").alias("rank"), "other_season", "other_personId",
        "distance",
    )


def player_similarity(player_box_trad: DataFrame, k: int = NEIGHBOURS, start_cell: float = START_CELL) -> DataFrame:
    """For each regular-season player season, its k nearest other player seasons of the same league (not the
    same player) by standardised points, rebounds and assists per game, nearest first."""
    return nearest_seasons(standardized_seasons(player_box_trad), k, start_cell)
