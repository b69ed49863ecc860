"""Report jobs over a folder of landed tables: each takes (spark, tables_dir) and returns a DataFrame.

These are the queries a dashboard or a load monitor runs; they read the landed game log, responses, stores and
dimensions and write nothing, except the export jobs at the end, which write CSV datasets under the shared
folder named by `spark.checkpoint.dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.dates import parse_iso_timestamp, soft_parse_dates
from courtline.functions.keys import normalize_key
from courtline.functions.reference_sql import PLAYED, STORE_COLUMNS, iso_timestamp
from courtline.functions.seasons import expand_season_spec
from courtline.operators import (
    absences, boxscores, forecasts, impact, models, player_games, players, quality, ratings, sketches, similarity,
    team_games,
)
from courtline.operators.cleaning import clean_for_bi, drop_exact_duplicates, lead_columns, union_by_name
from courtline.operators.numbering import (
    LEAD_ORDER, PLAYOFFS, REGULAR_SEASON, first_seen_ids, in_export_order, numbered_game_log, scan_games, select_scope, sort_games,
)
from courtline.plans.ingest import (
    conform_dataset, dataset_columns, dataset_name, lookup_responses, pending_ids, requested_ids,
)
from courtline.plans.requests import request_worklist, season_requests
from courtline.sources.csv_io import read_csv, write_csv
from courtline.sources.store import read_or_empty
from courtline.sources.tables import (
    BOX_PAYLOADS, GAME_LOG, LOAD_REQUESTS, PLAYERS, STORE_TABLES, TEAMS, read_table, table_path,
)
from courtline.sources.workspace import export_path

LEAGUE = "00"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _stores(spark: SparkSession, tables_dir: str, names=STORE_TABLES) -> dict[str, DataFrame]:
    return {n: _t(spark, tables_dir, n) for n in names}


# Team-game analytics ---------------------------------------------------------------------------------------

def team_season_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_games.team_season_records(_t(spark, tables_dir, GAME_LOG))


def standings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_games.standings(_t(spark, tables_dir, GAME_LOG), _t(spark, tables_dir, TEAMS))


def head_to_head_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_games.head_to_head(_t(spark, tables_dir, GAME_LOG))


def rest_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_games.rest_days(_t(spark, tables_dir, GAME_LOG))


def rolling_team_form_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_games.rolling_team_form(_t(spark, tables_dir, GAME_LOG))


def strength_of_schedule_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_games.strength_of_schedule(_t(spark, tables_dir, GAME_LOG))


def scoring_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_games.scoring_breakdown(_t(spark, tables_dir, GAME_LOG))


def game_pairing_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_games.game_pairing_check(_t(spark, tables_dir, GAME_LOG))


def duplicate_landings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_games.duplicate_landings(_t(spark, tables_dir, GAME_LOG))


def late_landings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_games.late_landings(_t(spark, tables_dir, GAME_LOG))


def season_game_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_games.season_game_count(_t(spark, tables_dir, GAME_LOG))


def travel_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_games.travel_load(_t(spark, tables_dir, GAME_LOG))


def close_game_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_games.close_game_split(_t(spark, tables_dir, GAME_LOG))


def home_court_edge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.home_court_edge(_t(spark, tables_dir, GAME_LOG))


def elo_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.elo_ratings(_t(spark, tables_dir, GAME_LOG))


def margin_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.margin_ratings(_t(spark, tables_dir, GAME_LOG))


def win_graph_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.win_graph_rank(_t(spark, tables_dir, GAME_LOG))


def home_win_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.home_win_model(_t(spark, tables_dir, GAME_LOG))


def approx_game_log_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_game_log_profile(_t(spark, tables_dir, GAME_LOG))


# Player analytics ------------------------------------------------------------------------------------------

def player_season_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.player_season_totals(_t(spark, tables_dir, "player_box_trad"))


def top_scorers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.top_scorers(_t(spark, tables_dir, "player_box_trad"), _t(spark, tables_dir, PLAYERS))


def player_career_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.player_career(_t(spark, tables_dir, "player_box_trad"))


def player_game_highs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.player_game_highs(_t(spark, tables_dir, "player_box_trad"), _t(spark, tables_dir, GAME_LOG))


def player_usage_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.player_usage_trend(_t(spark, tables_dir, "player_box_adv"), _t(spark, tables_dir, GAME_LOG))


def player_scoring_consistency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.player_scoring_consistency(_t(spark, tables_dir, "player_box_trad"))


def minutes_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.minutes_share(_t(spark, tables_dir, "player_box_trad"))


def player_game_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = (_t(spark, tables_dir, n) for n in ("player_box_trad", "player_box_adv", GAME_LOG, PLAYERS, TEAMS))
    return player_games.player_game_facts(*tables)


def player_on_off_margin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_games.player_on_off_margin(_t(spark, tables_dir, "player_box_trad"), _t(spark, tables_dir, GAME_LOG))


def player_impact_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impact.player_impact_ratings(_t(spark, tables_dir, "player_box_trad"), _t(spark, tables_dir, GAME_LOG))


def player_absences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return absences.player_absences(_t(spark, tables_dir, "player_box_trad"), _t(spark, tables_dir, GAME_LOG))


def player_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasts.player_forecast(_t(spark, tables_dir, "player_box_trad"), _t(spark, tables_dir, GAME_LOG))


def player_directory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.player_directory(_t(spark, tables_dir, PLAYERS))


def store_key_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.store_key_conflicts(_t(spark, tables_dir, "player_box_trad"))


def approx_distinct_players_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_players(_t(spark, tables_dir, "player_box_trad"))


def points_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.points_quantiles(_t(spark, tables_dir, "player_box_trad"))


def player_similarity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.player_similarity(_t(spark, tables_dir, "player_box_trad"))


def player_role_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.player_role_clusters(_t(spark, tables_dir, "player_box_trad"), _t(spark, tables_dir, "player_box_adv"))


# Store analytics and checks --------------------------------------------------------------------------------

def team_efficiency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return boxscores.team_efficiency(_t(spark, tables_dir, "team_box_adv"))


def team_pace_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return boxscores.team_pace_trend(_t(spark, tables_dir, "team_box_adv"), _t(spark, tables_dir, GAME_LOG))


def margin_from_box_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.margin_from_box_model(_t(spark, tables_dir, "team_box_trad"))


def box_line_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.box_line_outliers(_t(spark, tables_dir, "team_box_trad"))


def box_log_points_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.box_log_points_check(_t(spark, tables_dir, GAME_LOG), _t(spark, tables_dir, "team_box_trad"))


def player_team_sum_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.player_team_sum_check(_t(spark, tables_dir, "player_box_trad"), _t(spark, tables_dir, "team_box_trad"))


def unmatched_player_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unmatched_player_lines(_stores(spark, tables_dir, ("player_box_trad", "player_box_adv")))


def store_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.store_coverage(_t(spark, tables_dir, GAME_LOG), _stores(spark, tables_dir))


def distinct_game_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.distinct_game_ids(_t(spark, tables_dir, GAME_LOG), _stores(spark, tables_dir))


def union_team_box_modes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.union_team_box_modes(
        _t(spark, tables_dir, "team_box_trad").dropDuplicates(), _t(spark, tables_dir, "team_box_adv").dropDuplicates()
    )


def schema_drift_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    stores = {(n.split("_")[2], n.split("_")[0]): _t(spark, tables_dir, n) for n in STORE_TABLES}
    return quality.schema_drift_report(_t(spark, tables_dir, BOX_PAYLOADS), stores)


def unloaded_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unloaded_corrections(_t(spark, tables_dir, BOX_PAYLOADS), _t(spark, tables_dir, "player_box_trad"))


def clean_store_for_bi_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_for_bi(_t(spark, tables_dir, "player_box_adv"))


def drop_exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_exact_duplicates(_t(spark, tables_dir, "team_box_trad"))


def read_or_empty_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored advanced team lines of league 00's 2025-26 playoffs; a store not created yet reads as empty."""
    store = read_or_empty(spark, table_path(tables_dir, "team_box_adv"))
    return store.where(
        (F.col("league_id") == LEAGUE) & (F.col("season") == "2025-26") & (F.col("season_type") == PLAYOFFS)
    )


# Landed responses ------------------------------------------------------------------------------------------

def parse_box_responses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return boxscores.flatten_responses(_t(spark, tables_dir, BOX_PAYLOADS), "trad", "player")


def extract_team_grain_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return boxscores.flatten_responses(_t(spark, tables_dir, BOX_PAYLOADS), "adv", "team")


def scan_boxscores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return boxscores.scan_responses(_t(spark, tables_dir, BOX_PAYLOADS), "adv")


def heavy_polled_games_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.heavy_polled_games(_t(spark, tables_dir, BOX_PAYLOADS))


def lookup_boxscores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed advanced responses of league 00's 2024-25 regular-season games missing from the player store."""
    requested = requested_ids(_t(spark, tables_dir, GAME_LOG), LEAGUE, ["2024-25"], REGULAR_SEASON)
    stored = _t(spark, tables_dir, "player_box_adv").select(F.col("gameId").cast("string").alias("gameId")).distinct()
    return lookup_responses(_t(spark, tables_dir, BOX_PAYLOADS), pending_ids(requested, stored), "adv")


def pending_games_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    requested = requested_ids(_t(spark, tables_dir, GAME_LOG), LEAGUE, expand_season_spec("2023-2025"), REGULAR_SEASON)
    return boxscores.pending_games(requested, _stores(spark, tables_dir))


# Load requests ---------------------------------------------------------------------------------------------

def season_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return season_requests(_t(spark, tables_dir, LOAD_REQUESTS))


def request_worklist_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_worklist(_t(spark, tables_dir, LOAD_REQUESTS), _t(spark, tables_dir, GAME_LOG), _stores(spark, tables_dir))


# Game-log shaping ------------------------------------------------------------------------------------------

def scan_games_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_games(_t(spark, tables_dir, GAME_LOG), LEAGUE, "2023-2025", PLAYOFFS)


def lead_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lead_columns(_t(spark, tables_dir, GAME_LOG))


def normalize_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_key(_t(spark, tables_dir, GAME_LOG))


def soft_parse_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return soft_parse_dates(_t(spark, tables_dir, GAME_LOG))


def game_date_parsing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw GAME_DATE spelling, its value-by-value parse and how many rows hold it."""
    log = _t(spark, tables_dir, GAME_LOG)
    return log.groupBy("GAME_DATE").agg(F.count(F.lit(1)).alias("rows")).select(
        "GAME_DATE", parse_iso_timestamp(F.col("GAME_DATE")).alias("parsed"), "rows"
    )


def first_seen_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_seen_ids(_t(spark, tables_dir, GAME_LOG), LEAGUE, "2021-2023", REGULAR_SEASON)


def sort_games_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sort_games(_t(spark, tables_dir, GAME_LOG), LEAGUE)


def union_seasons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regular-season logs of 2019-20, 2020-21 and 2021-22 stacked by column name."""
    log = _t(spark, tables_dir, GAME_LOG)
    logs = [select_scope(log, LEAGUE, [s], REGULAR_SEASON) for s in ("2019-20", "2020-21", "2021-22")]
    return union_by_name(logs, log.limit(0))


# Exports ---------------------------------------------------------------------------------------------------

def _export_numbered(spark: SparkSession, tables_dir: str, spec: str, segment: str) -> DataFrame:
    numbered = numbered_game_log(_t(spark, tables_dir, GAME_LOG), LEAGUE, spec, segment)
    suffix = "playoffs" if segment == PLAYOFFS else "regular"
    path = export_path(spark, f"games_{spec}_{suffix}")
    write_csv(in_export_order(numbered), path)
    return read_csv(spark, path, numbered.schema)


def numbered_game_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League 00's 2021-22 to 2023-24 regular-season log, numbered, written as a CSV export and read back."""
    return _export_numbered(spark, tables_dir, "2021-2023", REGULAR_SEASON)


def numbered_playoff_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same for the playoffs; playoff numbers continue after an 82-game regular season."""
    return _export_numbered(spark, tables_dir, "2021-2023", PLAYOFFS)


def export_games_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export_numbered(spark, tables_dir, "2021-2023", REGULAR_SEASON)


def export_boxscores_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League 00's 2024-25 regular-season traditional player lines, cleaned and exported as CSV, read back."""
    store = _t(spark, tables_dir, "player_box_trad").where(
        (F.col("league_id") == LEAGUE) & (F.col("season") == "2024-25") & (F.col("season_type") == REGULAR_SEASON)
    )
    cleaned = clean_for_bi(conform_dataset(store, "trad", "player"))
    path = export_path(spark, dataset_name("2024-25", "trad", "player", REGULAR_SEASON))
    write_csv(cleaned, path)
    return read_csv(spark, path, cleaned.schema)



# DuckDB reference SQL over the landed tables (views named after them), used by the tests.

GAME_DATE_PARSING_SQL = f"""
SELECT GAME_DATE, {iso_timestamp('GAME_DATE')} AS parsed, count(*) AS "rows" FROM game_log GROUP BY GAME_DATE
"""

NORMALIZE_KEY_SQL = "SELECT * RENAME (GAME_ID AS gameId) FROM game_log"

UNION_SEASONS_SQL = """
SELECT * FROM game_log WHERE league_id = '00' AND season_type = 'Regular Season' AND season IN ('2019-20', '2020-21', '2021-22')
"""

DROP_EXACT_DUPLICATES_SQL = "SELECT DISTINCT * FROM team_box_trad"

LOOKUP_BOXSCORES_SQL = """
WITH req AS (SELECT DISTINCT GAME_ID AS gameId FROM game_log WHERE GAME_ID IS NOT NULL AND league_id = '00'
             AND season = '2024-25' AND season_type = 'Regular Season'),
pending AS (SELECT gameId FROM req WHERE gameId NOT IN (SELECT gameId FROM player_box_adv))
SELECT * FROM box_payloads WHERE mode = 'adv' AND request_id IN (SELECT gameId FROM pending)
"""

HEAVY_POLLED_GAMES_SQL = """
SELECT request_id, count(*) AS responses, count(*) / (SELECT count(*) FROM box_payloads) AS share
FROM box_payloads GROUP BY request_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM box_payloads)
"""

CLEAN_STORE_FOR_BI_SQL = f"""
SELECT DISTINCT {", ".join(c if c != "loadDate" else "CAST(loadDate AS TIMESTAMP) AS loadDate" for c in STORE_COLUMNS["player_box_adv"])}
FROM player_box_adv
"""

READ_OR_EMPTY_SQL = "SELECT * FROM team_box_adv WHERE league_id = '00' AND season = '2025-26' AND season_type = 'Playoffs'"

EXPORT_BOXSCORES_CSV_SQL = f"""
SELECT DISTINCT {", ".join(
    "CAST(loadDate AS TIMESTAMP) AS loadDate" if c == "loadDate"
    else (c if c in STORE_COLUMNS["player_box_trad"] else f"NULL::BIGINT AS {c}")
    for c in dataset_columns("trad", "player"))}
FROM player_box_trad WHERE league_id = '00' AND season = '2024-25' AND season_type = 'Regular Season'
"""

APPROX_GAME_LOG_PROFILE_SQL = """
SELECT league_id, count(*) AS "rows", count(DISTINCT GAME_ID) AS games, count(DISTINCT TEAM_ID) AS teams,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM game_log GROUP BY league_id
"""

APPROX_DISTINCT_PLAYERS_SQL = """
SELECT league_id, season, season_type, count(DISTINCT personId) AS players
FROM player_box_trad WHERE personId <> 0 GROUP BY ALL
"""

# The date-named text column GAME_DATE stays text when any non-blank value fails to parse; this reference
# returns the log unchanged in that case and no rows otherwise (where the column would have converted).
SOFT_PARSE_DATES_SQL = f"""
SELECT * FROM game_log
WHERE (SELECT count(*) FROM game_log WHERE GAME_DATE IS NOT NULL AND trim(GAME_DATE) <> ''
       AND {iso_timestamp('GAME_DATE')} IS NULL) > 0
"""

SORT_GAMES_SQL = f"""
WITH g AS (SELECT {", ".join(f"{iso_timestamp('GAME_DATE')} AS GAME_DATE" if c == "GAME_DATE" else c for c in LEAD_ORDER)}
           FROM game_log WHERE league_id = '00')
SELECT row_number() OVER (ORDER BY TEAM_ID NULLS LAST, SEASON_ID NULLS LAST, season_type NULLS LAST,
                          GAME_DATE NULLS LAST, GAME_ID NULLS LAST, landed_at NULLS LAST)::BIGINT AS position, *
FROM g
"""

POINTS_QUANTILES_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM player_box_trad),
u AS (SELECT * FROM l WHERE personId <> 0 AND {PLAYED} AND points IS NOT NULL)
SELECT league_id, season, quantile_disc(points, 0.5)::BIGINT AS p50, quantile_disc(points, 0.9)::BIGINT AS p90,
       quantile_disc(points, 0.99)::BIGINT AS p99, count(*) AS lines
FROM u GROUP BY ALL
"""


def _schema_drift_sql() -> str:
    meta = {"league_id", "season", "season_type", "loadDate"}
    store_rows = ", ".join(
        f"('{t}', '{c}')" for t, cols in STORE_COLUMNS.items() for c in cols if c not in meta
    )
    return f"""
WITH p AS (SELECT row_number() OVER () AS rid, mode, payload FROM box_payloads
           WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
e AS (SELECT rid, mode, 'player' AS grain, unnest(json_extract(payload, '$.player[*]')) AS el FROM p
      WHERE json_type(payload, '$.player') = 'ARRAY'
      UNION ALL
      SELECT rid, mode, 'team', unnest(json_extract(payload, '$.team[*]')) FROM p WHERE json_type(payload, '$.team') = 'ARRAY'),
f AS (SELECT DISTINCT rid, grain || '_box_' || mode AS source, unnest(json_keys(el)) AS field FROM e WHERE json_type(el) = 'OBJECT'),
r AS (SELECT source, field, count(*) AS responses FROM f GROUP BY ALL),
s AS (SELECT * FROM (VALUES {store_rows}) v(source, field))
SELECT coalesce(r.source, s.source) AS source, coalesce(r.field, s.field) AS field, r.field IS NOT NULL AS in_responses,
       s.field IS NOT NULL AS in_store, coalesce(r.responses, 0)::BIGINT AS responses
FROM r FULL JOIN s ON r.source = s.source AND r.field = s.field
WHERE coalesce(r.source, s.source) IN ('player_box_trad', 'player_box_adv', 'team_box_trad', 'team_box_adv')
"""


SCHEMA_DRIFT_REPORT_SQL = _schema_drift_sql()
