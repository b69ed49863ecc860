"""Game numbering and export order.

Each team's games in a season are numbered from the start (1..n) and from the end (n..1), with an optional
offset that playoff logs use so their numbers continue a regular season. One window spec serves both numbers,
so the plan has a single shuffle on the team-season key and a single sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.dates import parse_iso_timestamp
from courtline.functions.reference_sql import GAME_LOG_COLUMNS, iso_timestamp
from courtline.functions.seasons import expand_season_spec
from courtline.operators.cleaning import LEAD_COLUMNS, lead_columns
from courtline.sources.workspace import ensure_checkpoint_dir

REGULAR_SEASON = "Regular Season"
PLAYOFFS = "Playoffs"
# Playoff game numbers continue after a regular season of this many games.
PLAYOFF_NUMBER_OFFSET = 82


def select_scope(game_log: DataFrame, league: str, seasons: Sequence[str], segment: str) -> DataFrame:
    """Rows of one league, segment and set of season labels; exact text matches, pushed into the scan."""
    return game_log.where(
        (F.col("league_id") == league) & (F.col("season_type") == segment) & F.col("season").isin(list(seasons))
    )


def scan_games(game_log: DataFrame, league: str, spec: str, segment: str) -> DataFrame:
    """Game log for a season spec, segment and league: typed GAME_DATE, text GAME_ID, lead columns first."""
    seasons = expand_season_spec(spec)
    typed = select_scope(game_log, league, seasons, segment).withColumns(
        {"GAME_ID": F.col("GAME_ID").cast("string"), "GAME_DATE": parse_iso_timestamp(F.col("GAME_DATE"))}
    )
    return lead_columns(typed)


def add_game_numbers(games: DataFrame, offset: int = 0) -> DataFrame:
    """Add GAME_NUMBER and GAME_NUMBER_REV per (league, segment, team, season).

    Rows are ordered by GAME_DATE (undated last), GAME_ID, landed_at. Rows with a null team or season
    belong to no team-season and get null numbers."""
    part = [c for c in ("league_id", "season_type") if c in games.columns] + ["TEAM_ID", "SEASON_ID"]
    order = [F.asc_nulls_last(c) for c in ("GAME_DATE", "GAME_ID", "landed_at") if c in games.columns]
    w = Window.partitionBy(*part).orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pos = F.row_number().over(w).cast("long")
    size = F.count(F.lit(1)).over(whole)
    keyed = F.col("TEAM_ID").isNotNull() & F.col("SEASON_ID").isNotNull()
    return games.withColumns(
        {
            "GAME_NUMBER": F.when(keyed, F.lit(offset) + pos).cast("long"),
            "GAME_NUMBER_REV": F.when(keyed, F.lit(offset) + size + 1 - pos).cast("long"),
        }
    )


def numbered_game_log(game_log: DataFrame, league: str, spec: str, segment: str) -> DataFrame:
    """Scoped, typed game log with game numbers; playoff numbers continue after the regular season."""
    offset = PLAYOFF_NUMBER_OFFSET if segment == PLAYOFFS else 0
    return add_game_numbers(scan_games(game_log, league, spec, segment), offset)


def export_order(df: DataFrame) -> list[Column]:
    """Order in which a games export is written: team, season, segment, date, game, landing; nulls last."""
    cols = ["TEAM_ID", "SEASON_ID", "season_type", "GAME_DATE", "GAME_ID", "landed_at"]
    return [F.asc_nulls_last(c) for c in cols if c in df.columns]


def in_export_order(df: DataFrame) -> DataFrame:
    """The rows sorted as a games export is written."""
    return df.orderBy(*export_order(df))


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in a total order without moving them all into one task.

    Rows are range-partitioned on the order, sorted within each partition, and numbered locally; each
    partition's start offset comes from a tiny per-partition count table (one row per partition), which is
    broadcast. The ranged rows are checkpointed, so that counting and numbering see the same partitions. Rows equal in every order column are interchangeable, so a hash of the whole row is the last
    sort key: a value shared by many rows is then spread over several range partitions instead of one task."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [*order, F.xxhash64(*[F.col(c) for c in df.columns])]
    ensure_checkpoint_dir(spark)
    ranged = (
        df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_pid", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33)).checkpoint()
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_pid")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_pid", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    numbered = ranged.join(F.broadcast(offsets), "_pid").withColumn(name, (F.col("_start") + F.col("_idx") + 1).cast("long"))
    return numbered.select(name, *df.columns)


def sort_games(game_log: DataFrame, league: str) -> DataFrame:
    """Each game-log row of a league with its position in the games export order."""
    typed = game_log.where(F.col("league_id") == league).withColumn("GAME_DATE", parse_iso_timestamp(F.col("GAME_DATE")))
    typed = lead_columns(typed)
    return global_position(typed, export_order(typed))


def first_seen_key(df: DataFrame) -> Column:
    """Sort key of a row in the numbered log: team (nulls last), season, parsed date (nulls last), game."""
    date = parse_iso_timestamp(F.col("GAME_DATE"))
    return F.struct(
        F.col("TEAM_ID").isNull().alias("t0"), F.col("TEAM_ID").alias("t1"),
        F.col("SEASON_ID").isNull().alias("s0"), F.col("SEASON_ID").alias("s1"),
        date.isNull().alias("d0"), date.alias("d1"),
        F.col("GAME_ID").alias("g"),
    )


def first_seen_order(games: DataFrame) -> DataFrame:
    """(GAME_ID, first_key): each distinct non-null id with the sort key of its earliest row."""
    return (
        games.where(F.col("GAME_ID").isNotNull())
        .select(F.col("GAME_ID").cast("string").alias("GAME_ID"), first_seen_key(games).alias("first_key"))
        .groupBy("GAME_ID")
        .agg(F.min("first_key").alias("first_key"))
    )


def first_seen_ids(game_log: DataFrame, league: str, spec: str, segment: str) -> DataFrame:
    """Distinct game ids of a scope numbered 1.. in order of first appearance in the games export."""
    scoped = select_scope(game_log, league, expand_season_spec(spec), segment)
    firsts = first_seen_order(scoped)
    return global_position(firsts, [F.col("first_key"), F.col("GAME_ID")]).select("GAME_ID", "position")



# DuckDB reference SQL over the landed tables (views named after them), used by the tests.

LEAD_ORDER = [*LEAD_COLUMNS, *[c for c in GAME_LOG_COLUMNS if c not in LEAD_COLUMNS]]
_LEAD_ORDER = ", ".join(LEAD_ORDER)


def _numbered_sql(seasons: str, segment: str, offset: int) -> str:
    typed = ", ".join(
        [f"{iso_timestamp('GAME_DATE')} AS GAME_DATE" if c == "GAME_DATE" else c for c in _LEAD_ORDER.split(", ")]
    )
    return f"""
WITH g AS (SELECT {typed} FROM game_log WHERE league_id = '00' AND season_type = '{segment}' AND season IN ({seasons}))
SELECT *, CASE WHEN TEAM_ID IS NOT NULL AND SEASON_ID IS NOT NULL THEN {offset} + row_number() OVER w END::BIGINT AS GAME_NUMBER,
       CASE WHEN TEAM_ID IS NOT NULL AND SEASON_ID IS NOT NULL
            THEN {offset} + count(*) OVER (PARTITION BY league_id, season_type, TEAM_ID, SEASON_ID) + 1 - row_number() OVER w END::BIGINT
            AS GAME_NUMBER_REV
FROM g WINDOW w AS (PARTITION BY league_id, season_type, TEAM_ID, SEASON_ID ORDER BY GAME_DATE ASC NULLS LAST, GAME_ID, landed_at)
"""


NUMBERED_GAME_LOG_SQL = _numbered_sql("'2021-22', '2022-23', '2023-24'", "Regular Season", 0)
NUMBERED_PLAYOFF_LOG_SQL = _numbered_sql("'2021-22', '2022-23', '2023-24'", "Playoffs", PLAYOFF_NUMBER_OFFSET)

SCAN_GAMES_SQL = f"""
SELECT {", ".join(f"{iso_timestamp('GAME_DATE')} AS GAME_DATE" if c == "GAME_DATE" else c for c in _LEAD_ORDER.split(", "))}
FROM game_log WHERE league_id = '00' AND season_type = 'Playoffs' AND season IN ('2023-24', '2024-25', '2025-26')
"""

FIRST_SEEN_IDS_SQL = f"""
WITH g AS (SELECT GAME_ID, min((TEAM_ID IS NULL, TEAM_ID, SEASON_ID IS NULL, SEASON_ID,
                                {iso_timestamp('GAME_DATE')} IS NULL, {iso_timestamp('GAME_DATE')}, GAME_ID)) AS k
           FROM game_log WHERE league_id = '00' AND season_type = 'Regular Season'
             AND season IN ('2021-22', '2022-23', '2023-24') AND GAME_ID IS NOT NULL GROUP BY GAME_ID)
SELECT GAME_ID, row_number() OVER (ORDER BY k, GAME_ID)::BIGINT AS position FROM g
"""

LEAD_COLUMNS_SQL = f"SELECT {_LEAD_ORDER} FROM game_log"
