"""Building blocks of the DuckDB reference SQL that the tests run against the Spark queries.

Each query's reference SQL lives next to its code as a constant named for what it computes; these are the
parts they share: the ISO date parse and the latest-row reductions, whose tie-break compares whole rows with
null the smallest value (DESC NULLS LAST on every column in table order)."""

from __future__ import annotations

GAME_LOG_COLUMNS = (
    "GAME_ID", "GAME_DATE", "SEASON_ID", "TEAM_ID", "TEAM_ABBREVIATION", "TEAM_NAME", "MATCHUP", "WL", "MIN", "PTS",
    "FGM", "FGA", "FG3M", "FG3A", "FTM", "FTA", "OREB", "DREB", "REB", "AST", "STL", "BLK", "TOV", "PF", "FG_PCT",
    "FG3_PCT", "FT_PCT", "PLUS_MINUS", "league_id", "season", "season_type", "landed_at",
)


def iso_timestamp(expr: str) -> str:
    """DuckDB: the text as a timestamp if it is an ISO date or date-time after trimming spaces, else NULL."""
    t = f"trim({expr})"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
        f"THEN try_strptime(replace({t}, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END"
    )


def greatest_row_order(columns: tuple[str, ...] | list[str], first: tuple[str, ...] = ()) -> str:
    return ", ".join(f'"{c}" DESC NULLS LAST' for c in (*first, *columns))


def latest_by(table: str, keys: tuple[str, ...], first: tuple[str, ...], columns, where: str = "TRUE") -> str:
    """SELECT of one row per key: greatest `first`, then the greatest whole row."""
    cols = ", ".join(f'"{c}"' for c in columns)
    return (
        f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)} "
        f"ORDER BY {greatest_row_order(columns, first)}) AS _rn FROM {table} WHERE {where}) WHERE _rn = 1"
    )


LATEST_TEAM_GAMES = latest_by(
    "game_log", ("league_id", "season_type", "GAME_ID", "TEAM_ID"), ("landed_at",), GAME_LOG_COLUMNS,
    "GAME_ID IS NOT NULL AND TEAM_ID IS NOT NULL",
)

# Latest team-game rows with home/away flags and the other row of two-row games.
TEAM_GAMES_WITH_OPPONENT = f"""
WITH tg AS ({LATEST_TEAM_GAMES}),
cnt AS (SELECT league_id, season_type, GAME_ID, count(*) AS game_rows FROM tg GROUP BY ALL)
SELECT t.*, c.game_rows,
       coalesce(contains(t.MATCHUP, ' vs. '), false) AS home,
       coalesce(contains(t.MATCHUP, ' @ '), false) AS away,
       o.TEAM_ID AS opp_TEAM_ID, o.PTS AS opp_PTS
FROM tg t JOIN cnt c USING (league_id, season_type, GAME_ID)
LEFT JOIN tg o ON c.game_rows = 2 AND o.league_id = t.league_id AND o.season_type = t.season_type
              AND o.GAME_ID = t.GAME_ID AND o.TEAM_ID <> t.TEAM_ID
"""


def _store_columns(mode: str, grain: str, without: tuple[str, ...] = ()) -> tuple[str, ...]:
    from courtline.functions.payloads import ROW_SCHEMAS, SCOPE_COLUMNS

    fields = [f for f in ROW_SCHEMAS[(mode, grain)].fieldNames() if f not in without]
    return (*SCOPE_COLUMNS, *fields, "loadDate")


# Columns of the four stored tables as landed; the traditional player store predates plusMinusPoints.
STORE_COLUMNS = {
    "player_box_trad": _store_columns("trad", "player", without=("plusMinusPoints",)),
    "player_box_adv": _store_columns("adv", "player"),
    "team_box_trad": _store_columns("trad", "team"),
    "team_box_adv": _store_columns("adv", "team"),
}

PLAYER_LINE_KEY = ("league_id", "season_type", "gameId", "teamId", "personId")
TEAM_LINE_KEY = ("league_id", "season_type", "gameId", "teamId")

LATEST_PLAYER_LINES = latest_by("player_box_trad", PLAYER_LINE_KEY, ("loadDate",), STORE_COLUMNS["player_box_trad"])
LATEST_TEAM_TRAD_LINES = latest_by("team_box_trad", TEAM_LINE_KEY, ("loadDate",), STORE_COLUMNS["team_box_trad"])
LATEST_TEAM_ADV_LINES = latest_by("team_box_adv", TEAM_LINE_KEY, ("loadDate",), STORE_COLUMNS["team_box_adv"])

PLAYED = "(minutes IS NOT NULL AND trim(minutes) <> '' AND trim(minutes) <> '0:00')"
CLOCK_SECONDS = (
    "CASE WHEN regexp_full_match(trim(minutes), '[0-9]+:[0-9]{1,2}') "
    "THEN split_part(trim(minutes), ':', 1)::BIGINT * 60 + split_part(trim(minutes), ':', 2)::BIGINT END"
)
