"""Team-game analytics over the landed game log.

The log holds one row per team and game, but rows can land more than once. Every analysis here starts from
`latest_team_games`: one row per (league_id, season_type, GAME_ID, TEAM_ID), the latest landing, rows with a
null game or team dropped. A row is home when MATCHUP contains ' vs. ' and away when it contains ' @ '.

The opponent of a row is the other row of its game, defined only for games with exactly two rows. It is found
without a self-join: the rows are hash-partitioned once by game, which already clusters every team-game key,
so the latest-row reduction and a window over the game (its row count and the lower and higher team's fields)
run in the same stage with no further shuffle; each row then takes the side that is not itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.dates import parse_iso_timestamp
from courtline.functions.reference_sql import GAME_LOG_COLUMNS, LATEST_TEAM_GAMES, TEAM_GAMES_WITH_OPPONENT, iso_timestamp
from courtline.operators.latest import latest_rows

GAME_KEY = ("league_id", "season_type", "GAME_ID")
TEAM_GAME_KEY = (*GAME_KEY, "TEAM_ID")
TEAM_SEASON_KEY = ("league_id", "season_type", "SEASON_ID", "TEAM_ID")
HOME_MARK = " vs. "
AWAY_MARK = " @ "
OPPONENT_FIELDS = ("TEAM_ID", "PTS", "WL", "MATCHUP", "GAME_DATE", "SEASON_ID")


def is_home(matchup: Column) -> Column:
    return F.coalesce(matchup.contains(HOME_MARK), F.lit(False))


def is_away(matchup: Column) -> Column:
    return F.coalesce(matchup.contains(AWAY_MARK), F.lit(False))


def latest_team_games(game_log: DataFrame) -> DataFrame:
    """One row per team-game key: the latest landed_at, ties to the greatest whole row (nulls smallest)."""
    keyed = game_log.where(F.col("GAME_ID").isNotNull() & F.col("TEAM_ID").isNotNull()).repartition(*GAME_KEY)
    return latest_rows(keyed, TEAM_GAME_KEY, order_by=("landed_at",))


def game_pairs(team_games: DataFrame) -> DataFrame:
    """One row per game: its row count and the fields of its lower and higher TEAM_ID row."""
    side = F.struct(*[F.col(c) for c in OPPONENT_FIELDS])
    return team_games.groupBy(*GAME_KEY).agg(
        F.count(F.lit(1)).alias("game_rows"), F.min(side).alias("lo"), F.max(side).alias("hi")
    )


def with_opponent(team_games: DataFrame) -> DataFrame:
    """Add home, away, game_rows and opp_* fields (null unless the game has exactly two rows)."""
    game = Window.partitionBy(*GAME_KEY)
    side = F.struct(*[F.col(c) for c in OPPONENT_FIELDS])
    framed = team_games.select(
        "*", F.count(F.lit(1)).over(game).alias("game_rows"), F.min(side).over(game).alias("_lo"),
        F.max(side).over(game).alias("_hi"),
    )
    opp = F.when(
        F.col("game_rows") == 2, F.when(F.col("TEAM_ID") == F.col("_lo.TEAM_ID"), F.col("_hi")).otherwise(F.col("_lo"))
    )
    return framed.select(
        *team_games.columns,
        F.col("game_rows"),
        is_home(F.col("MATCHUP")).alias("home"),
        is_away(F.col("MATCHUP")).alias("away"),
        *[opp[c].alias(f"opp_{c}") for c in OPPONENT_FIELDS],
    )


def team_games_with_opponents(game_log: DataFrame) -> DataFrame:
    return with_opponent(latest_team_games(game_log))


def records_from(team_games: DataFrame) -> DataFrame:
    """Win-loss record per team-season from latest rows that carry opponents."""
    win, loss = F.col("WL") == "W", F.col("WL") == "L"
    wins = F.count_if(win)
    losses = F.count_if(loss)
    return team_games.groupBy(*TEAM_SEASON_KEY).agg(
        F.count(F.lit(1)).alias("games"),
        wins.alias("wins"),
        losses.alias("losses"),
        F.when(wins + losses > 0, wins / (wins + losses)).alias("win_pct"),
        F.avg("PTS").alias("pts_for"),
        F.avg(F.when(F.col("opp_TEAM_ID").isNotNull(), F.col("opp_PTS"))).alias("pts_against"),
        F.count_if(win & F.col("home")).alias("home_wins"),
        F.count_if(win & F.col("away")).alias("away_wins"),
    )


def team_season_records(game_log: DataFrame) -> DataFrame:
    """Games, wins, losses, win share, mean points for and against, home and away wins per team-season."""
    return records_from(team_games_with_opponents(game_log))


def standings(game_log: DataFrame, teams: DataFrame) -> DataFrame:
    """Regular-season standings per league, season and conference.

    rank is 1 + the number of teams with a strictly higher win share (ties share a rank); games_behind is
    measured from the rank-1 team with most wins, then fewest losses. The teams dimension is joined on
    TEAM_ID; Spark broadcasts it only when its measured size is under the broadcast threshold."""
    records = records_from(
        team_games_with_opponents(game_log.where(F.col("season_type") == "Regular Season"))
    )
    dim = teams.select(F.col("team_id").alias("TEAM_ID"), "conference", "abbreviation")
    rows = records.join(dim, "TEAM_ID", "inner")
    group = Window.partitionBy("league_id", "SEASON_ID", "conference")
    ranked = rows.withColumn("rank", F.rank().over(group.orderBy(F.desc_nulls_last("win_pct"))).cast("long"))
    # The leader: among rank-1 teams, most wins then fewest losses (smallest (-wins, losses)).
    leader = F.min(
        F.when(F.col("rank") == 1, F.struct((-F.col("wins")).alias("neg_wins"), F.col("losses").alias("losses")))
    ).over(group)
    behind = ((-leader["neg_wins"] - F.col("wins")) + (F.col("losses") - leader["losses"])) / 2.0
    return ranked.select(
        "league_id", "SEASON_ID", "conference", "TEAM_ID", "abbreviation", "wins", "losses", "win_pct", "rank",
        behind.cast("double").alias("games_behind"),
    )


def head_to_head(game_log: DataFrame) -> DataFrame:
    """Season series between each pair of teams that met, team_a the lower TEAM_ID."""
    pairs = game_pairs(latest_team_games(game_log)).where(F.col("game_rows") == 2)
    return pairs.groupBy(
        "league_id", "season_type", F.col("lo.SEASON_ID").alias("SEASON_ID"),
        F.col("lo.TEAM_ID").alias("team_a"), F.col("hi.TEAM_ID").alias("team_b"),
    ).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("lo.WL") == "W").alias("a_wins"),
        F.count_if(F.col("hi.WL") == "W").alias("b_wins"),
        F.sum(F.coalesce(F.col("lo.PTS"), F.lit(0)) - F.coalesce(F.col("hi.PTS"), F.lit(0))).cast("long").alias("margin"),
    )


def rest_days(game_log: DataFrame) -> DataFrame:
    """Calendar days of rest before each dated team game; back_to_back when there were none."""
    rows = latest_team_games(game_log).withColumn("game_date", parse_iso_timestamp(F.col("GAME_DATE")).cast("date"))
    rows = rows.where(F.col("game_date").isNotNull())
    w = Window.partitionBy(*TEAM_SEASON_KEY).orderBy("game_date", "GAME_ID")
    rest = (F.datediff(F.col("game_date"), F.lag("game_date").over(w)) - 1).cast("long")
    return rows.select(
        "league_id", "season_type", "SEASON_ID", "TEAM_ID", "GAME_ID", "game_date", rest.alias("rest_days")
    ).withColumn("back_to_back", F.col("rest_days") == 0)


def rolling_team_form(game_log: DataFrame, games: int = 10) -> DataFrame:
    """Per team game: count, mean points, mean margin and wins over that game and up to games-1 before it."""
    rows = latest_team_games(game_log).withColumn("_date", parse_iso_timestamp(F.col("GAME_DATE")))
    frame = (
        Window.partitionBy(*TEAM_SEASON_KEY)
        .orderBy(F.asc_nulls_last("_date"), F.asc("GAME_ID"))
        .rowsBetween(-(games - 1), Window.currentRow)
    )
    return rows.select(
        "league_id", "season_type", "SEASON_ID", "TEAM_ID", "GAME_ID",
        F.count(F.lit(1)).over(frame).alias("games_in_frame"),
        F.avg("PTS").over(frame).alias("avg_pts"),
        F.avg("PLUS_MINUS").over(frame).alias("avg_margin"),
        F.sum(F.when(F.col("WL") == "W", 1).otherwise(0)).over(frame).cast("long").alias("wins_last10"),
    )


def strength_of_schedule(game_log: DataFrame) -> DataFrame:
    """Mean win share of the opponents each team played, game by game, per team-season."""
    rows = team_games_with_opponents(game_log)
    records = records_from(rows).select(
        "league_id", "season_type", "SEASON_ID", F.col("TEAM_ID").alias("opp_TEAM_ID"), F.col("win_pct").alias("opp_win_pct")
    )
    with_opp = rows.join(records, ["league_id", "season_type", "SEASON_ID", "opp_TEAM_ID"], "left")
    return with_opp.groupBy(*TEAM_SEASON_KEY).agg(
        F.count_if(F.col("opp_TEAM_ID").isNotNull()).alias("opp_games"),
        F.avg(F.when(F.col("opp_TEAM_ID").isNotNull(), F.col("opp_win_pct"))).alias("sos"),
    )


def scoring_breakdown(game_log: DataFrame) -> DataFrame:
    """Season points split into two-point shots, three-point shots and free throws, with shares."""
    sums = latest_team_games(game_log).groupBy(*TEAM_SEASON_KEY).agg(
        F.sum(_zero_if_null("PTS")).cast("long").alias("pts"),
        F.sum(2 * (_zero_if_null("FGM") - _zero_if_null("FG3M"))).cast("long").alias("from_two"),
        F.sum(3 * _zero_if_null("FG3M")).cast("long").alias("from_three"),
        F.sum(_zero_if_null("FTM")).cast("long").alias("from_ft"),
    )
    return sums.select(
        "*", _share("from_two").alias("share_two"), _share("from_three").alias("share_three"), _share("from_ft").alias("share_ft")
    )


def _zero_if_null(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def _share(name: str) -> Column:
    return F.when(F.col("pts") != 0, F.col(name) / F.col("pts"))


def game_pairing_check(game_log: DataFrame) -> DataFrame:
    """Games that do not have two teams, one win and one loss, a winner with more points, and one home side."""
    rows = latest_team_games(game_log)
    win, loss = F.col("WL") == "W", F.col("WL") == "L"
    per_game = rows.groupBy(*GAME_KEY).agg(
        F.count(F.lit(1)).alias("teams"),
        F.count_if(win).alias("wins"),
        F.count_if(loss).alias("losses"),
        F.max(F.when(win, F.col("PTS"))).alias("_w_pts"),
        F.max(F.when(loss, F.col("PTS"))).alias("_l_pts"),
        F.count_if(is_home(F.col("MATCHUP"))).alias("_homes"),
    )
    issue = (
        F.when(F.col("teams") != 2, F.lit("team_count"))
        .when((F.col("wins") != 1) | (F.col("losses") != 1), F.lit("result"))
        .when(~F.coalesce(F.col("_w_pts") > F.col("_l_pts"), F.lit(False)), F.lit("points"))
        .when(F.col("_homes") != 1, F.lit("home_away"))
    )
    return per_game.select(*GAME_KEY, "teams", "wins", "losses", issue.alias("issue")).where(F.col("issue").isNotNull())


def duplicate_landings(game_log: DataFrame) -> DataFrame:
    """Team-game rows landed more than once, and whether the copies differ outside landed_at."""
    keyed = game_log.where(F.col("GAME_ID").isNotNull() & F.col("TEAM_ID").isNotNull())
    body = F.struct(*[F.col(c) for c in game_log.columns if c != "landed_at"])
    return (
        keyed.groupBy(*TEAM_GAME_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
            F.min(body).alias("_lo"),
            F.max(body).alias("_hi"),
        )
        .where(F.col("copies") > 1)
        .select(*TEAM_GAME_KEY, "copies", "first_landed", "last_landed", (F.col("_lo") != F.col("_hi")).alias("differ"))
    )


def late_landings(game_log: DataFrame, days: int = 30) -> DataFrame:
    """Rows landed more than `days` × 24 hours after their parsed game date."""
    date = parse_iso_timestamp(F.col("GAME_DATE"))
    rows = game_log.select("league_id", "season_type", "GAME_ID", "TEAM_ID", date.alias("game_date"), "landed_at")
    late_seconds = F.expr("timestampdiff(SECOND, game_date, landed_at)")
    return rows.where(F.col("game_date").isNotNull() & (late_seconds > days * 86400)).withColumn(
        "days_late", F.floor(late_seconds / 86400).cast("long")
    )


def season_game_count(game_log: DataFrame) -> DataFrame:
    """Rows and distinct games per (league, segment, season, team), the size each numbering runs to."""
    return (
        game_log.where(F.col("TEAM_ID").isNotNull() & F.col("SEASON_ID").isNotNull())
        .groupBy(*TEAM_SEASON_KEY)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("GAME_ID").alias("games"))
    )



def travel_load(game_log: DataFrame, days: int = 7) -> DataFrame:
    """Schedule load before each dated team game, for fatigue dashboards.

    games_in_7_days counts the team's games of the season dated within the `days` calendar days that end on
    this game's date (this game and any other game that day included). away_streak is the length of the run of
    consecutive away games that this game ends, 0 for a game that is not away. Both windows partition by
    team-season, so they share one shuffle; the range frame needs only a second sort inside each partition."""
    rows = latest_team_games(game_log).withColumn("game_date", parse_iso_timestamp(F.col("GAME_DATE")).cast("date"))
    rows = rows.where(F.col("game_date").isNotNull()).select(
        *TEAM_SEASON_KEY, "GAME_ID", "game_date", is_away(F.col("MATCHUP")).alias("away"),
        F.unix_date("game_date").alias("_day"),
    )
    team_season = Window.partitionBy(*TEAM_SEASON_KEY)
    ordered = team_season.orderBy("game_date", "GAME_ID")
    recent = team_season.orderBy("_day").rangeBetween(-(days - 1), 0)
    numbered = rows.select(
        "*", F.row_number().over(ordered).alias("_n"), F.count(F.lit(1)).over(recent).alias("games_in_7_days")
    )
    last_not_away = F.max(F.when(~F.col("away"), F.col("_n"))).over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return numbered.select(
        *TEAM_SEASON_KEY, "GAME_ID", "game_date", "away", F.col("games_in_7_days").cast("long").alias("games_in_7_days"),
        (F.col("_n") - F.coalesce(last_not_away, F.lit(0))).cast("long").alias("away_streak"),
    )


CLOSE_GAME_MARGIN = 5


def close_game_split(game_log: DataFrame, margin: int = CLOSE_GAME_MARGIN) -> DataFrame:
    """Per team-season: record in games decided by `margin` points or fewer, and in all other games.

    Only games with exactly two rows and both scores count. The close flag is computed per team-game row, so the
    grouping is a plain partial-then-final aggregation on the team-season key."""
    rows = team_games_with_opponents(game_log).where(
        F.col("opp_TEAM_ID").isNotNull() & F.col("PTS").isNotNull() & F.col("opp_PTS").isNotNull()
    )
    close = F.abs(F.col("PTS") - F.col("opp_PTS")) <= margin
    win, loss = F.col("WL") == "W", F.col("WL") == "L"

    def share(wins: Column, losses: Column) -> Column:
        return F.when(wins + losses > 0, wins / (wins + losses))

    counts = rows.groupBy(*TEAM_SEASON_KEY).agg(
        F.count_if(close).alias("close_games"), F.count_if(close & win).alias("close_wins"),
        F.count_if(close & loss).alias("close_losses"), F.count_if(~close).alias("other_games"),
        F.count_if(~close & win).alias("other_wins"), F.count_if(~close & loss).alias("other_losses"),
    )
    return counts.select(
        "*", share(F.col("close_wins"), F.col("close_losses")).alias("close_win_pct"),
        share(F.col("other_wins"), F.col("other_losses")).alias("other_win_pct"),
    )


# DuckDB reference SQL over the landed tables (views named after them), used by the tests.

TEAM_SEASON_RECORDS_SQL = f"""
WITH g AS ({TEAM_GAMES_WITH_OPPONENT})
SELECT league_id, season_type, SEASON_ID, TEAM_ID, count(*) AS games,
       count(*) FILTER (WHERE WL = 'W') AS wins, count(*) FILTER (WHERE WL = 'L') AS losses,
       CASE WHEN count(*) FILTER (WHERE WL IN ('W', 'L')) > 0
            THEN (count(*) FILTER (WHERE WL = 'W'))::DOUBLE / count(*) FILTER (WHERE WL IN ('W', 'L')) END AS win_pct,
       avg(PTS) AS pts_for, avg(opp_PTS) FILTER (WHERE opp_TEAM_ID IS NOT NULL) AS pts_against,
       count(*) FILTER (WHERE WL = 'W' AND home) AS home_wins, count(*) FILTER (WHERE WL = 'W' AND away) AS away_wins
FROM g GROUP BY ALL
"""

HEAD_TO_HEAD_SQL = f"""
WITH tg AS ({LATEST_TEAM_GAMES}),
two AS (SELECT league_id, season_type, GAME_ID FROM tg GROUP BY ALL HAVING count(*) = 2),
p AS (SELECT a.league_id, a.season_type, a.SEASON_ID, a.TEAM_ID AS team_a, b.TEAM_ID AS team_b,
             a.WL AS a_wl, b.WL AS b_wl, coalesce(a.PTS, 0) - coalesce(b.PTS, 0) AS diff
      FROM tg a JOIN two USING (league_id, season_type, GAME_ID)
      JOIN tg b ON a.league_id = b.league_id AND a.season_type = b.season_type AND a.GAME_ID = b.GAME_ID
               AND a.TEAM_ID < b.TEAM_ID)
SELECT league_id, season_type, SEASON_ID, team_a, team_b, count(*) AS games,
       count(*) FILTER (WHERE a_wl = 'W') AS a_wins, count(*) FILTER (WHERE b_wl = 'W') AS b_wins,
       sum(diff)::BIGINT AS margin
FROM p GROUP BY ALL
"""

REST_DAYS_SQL = f"""
WITH tg AS (SELECT *, CAST({iso_timestamp('GAME_DATE')} AS DATE) AS gd FROM ({LATEST_TEAM_GAMES}))
SELECT league_id, season_type, SEASON_ID, TEAM_ID, GAME_ID, gd AS game_date,
       (gd - lag(gd) OVER w - 1)::BIGINT AS rest_days, (gd - lag(gd) OVER w - 1) = 0 AS back_to_back
FROM tg WHERE gd IS NOT NULL
WINDOW w AS (PARTITION BY league_id, season_type, SEASON_ID, TEAM_ID ORDER BY gd, GAME_ID)
"""

ROLLING_TEAM_FORM_SQL = f"""
WITH tg AS (SELECT *, {iso_timestamp('GAME_DATE')} AS d FROM ({LATEST_TEAM_GAMES}))
SELECT league_id, season_type, SEASON_ID, TEAM_ID, GAME_ID, count(*) OVER w AS games_in_frame,
       avg(PTS) OVER w AS avg_pts, avg(PLUS_MINUS) OVER w AS avg_margin,
       sum(CASE WHEN WL = 'W' THEN 1 ELSE 0 END) OVER w::BIGINT AS wins_last10
FROM tg
WINDOW w AS (PARTITION BY league_id, season_type, SEASON_ID, TEAM_ID ORDER BY d ASC NULLS LAST, GAME_ID
             ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

STRENGTH_OF_SCHEDULE_SQL = f"""
WITH g AS ({TEAM_GAMES_WITH_OPPONENT}),
r AS ({TEAM_SEASON_RECORDS_SQL})
SELECT g.league_id, g.season_type, g.SEASON_ID, g.TEAM_ID,
       count(g.opp_TEAM_ID) AS opp_games, avg(r.win_pct) FILTER (WHERE g.opp_TEAM_ID IS NOT NULL) AS sos
FROM g LEFT JOIN r ON r.league_id = g.league_id AND r.season_type = g.season_type AND r.SEASON_ID = g.SEASON_ID
                  AND r.TEAM_ID = g.opp_TEAM_ID
GROUP BY ALL
"""

SCORING_BREAKDOWN_SQL = f"""
WITH s AS (SELECT league_id, season_type, SEASON_ID, TEAM_ID, sum(coalesce(PTS, 0))::BIGINT AS pts,
                  sum(2 * (coalesce(FGM, 0) - coalesce(FG3M, 0)))::BIGINT AS from_two,
                  sum(3 * coalesce(FG3M, 0))::BIGINT AS from_three, sum(coalesce(FTM, 0))::BIGINT AS from_ft
           FROM ({LATEST_TEAM_GAMES}) GROUP BY ALL)
SELECT *, CASE WHEN pts <> 0 THEN from_two / pts END AS share_two,
       CASE WHEN pts <> 0 THEN from_three / pts END AS share_three,
       CASE WHEN pts <> 0 THEN from_ft / pts END AS share_ft
FROM s
"""

GAME_PAIRING_CHECK_SQL = f"""
WITH s AS (SELECT league_id, season_type, GAME_ID, count(*) AS teams,
                  count(*) FILTER (WHERE WL = 'W') AS wins, count(*) FILTER (WHERE WL = 'L') AS losses,
                  max(PTS) FILTER (WHERE WL = 'W') AS wp, max(PTS) FILTER (WHERE WL = 'L') AS lp,
                  count(*) FILTER (WHERE contains(MATCHUP, ' vs. ')) AS homes
           FROM ({LATEST_TEAM_GAMES}) GROUP BY ALL),
i AS (SELECT *, CASE WHEN teams <> 2 THEN 'team_count' WHEN wins <> 1 OR losses <> 1 THEN 'result'
                     WHEN NOT coalesce(wp > lp, false) THEN 'points' WHEN homes <> 1 THEN 'home_away' END AS issue
      FROM s)
SELECT league_id, season_type, GAME_ID, teams, wins, losses, issue FROM i WHERE issue IS NOT NULL
"""

DUPLICATE_LANDINGS_SQL = f"""
SELECT league_id, season_type, GAME_ID, TEAM_ID, count(*) AS copies, min(landed_at) AS first_landed,
       max(landed_at) AS last_landed,
       count(DISTINCT row({", ".join(c for c in GAME_LOG_COLUMNS if c != "landed_at")})) > 1 AS differ
FROM game_log WHERE GAME_ID IS NOT NULL AND TEAM_ID IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

LATE_LANDINGS_SQL = f"""
WITH r AS (SELECT league_id, season_type, GAME_ID, TEAM_ID, {iso_timestamp('GAME_DATE')} AS game_date, landed_at
           FROM game_log)
SELECT *, floor(date_diff('second', game_date, landed_at) / 86400)::BIGINT AS days_late
FROM r WHERE game_date IS NOT NULL AND date_diff('second', game_date, landed_at) > 30 * 86400
"""

SEASON_GAME_COUNT_SQL = """
SELECT league_id, season_type, SEASON_ID, TEAM_ID, count(*) AS "rows", count(DISTINCT GAME_ID) AS games
FROM game_log WHERE TEAM_ID IS NOT NULL AND SEASON_ID IS NOT NULL GROUP BY ALL
"""

STANDINGS_SQL = f"""
WITH r AS (SELECT * FROM ({TEAM_SEASON_RECORDS_SQL}) WHERE season_type = 'Regular Season'),
j AS (SELECT r.*, t.conference, t.abbreviation FROM r JOIN teams t ON t.team_id = r.TEAM_ID),
k AS (SELECT *, rank() OVER (PARTITION BY league_id, SEASON_ID, conference ORDER BY win_pct DESC NULLS LAST) AS rnk FROM j),
l AS (SELECT league_id, SEASON_ID, conference, arg_min(wins, (-wins, losses)) AS lw, arg_min(losses, (-wins, losses)) AS ll
      FROM k WHERE rnk = 1 GROUP BY ALL)
SELECT k.league_id, k.SEASON_ID, k.conference, k.TEAM_ID, k.abbreviation, k.wins, k.losses, k.win_pct,
       k.rnk::BIGINT AS rank, ((l.lw - k.wins) + (k.losses - l.ll)) / 2.0 AS games_behind
FROM k JOIN l USING (league_id, SEASON_ID, conference)
"""

TRAVEL_LOAD_SQL = f"""
WITH tg AS (SELECT league_id, season_type, SEASON_ID, TEAM_ID, GAME_ID, CAST({iso_timestamp('GAME_DATE')} AS DATE) AS gd,
                   coalesce(contains(MATCHUP, ' @ '), false) AS away
            FROM ({LATEST_TEAM_GAMES})),
n AS (SELECT *, row_number() OVER w AS n,
             count(*) OVER (PARTITION BY league_id, season_type, SEASON_ID, TEAM_ID ORDER BY (gd - DATE '1970-01-01')
                            RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS c7
      FROM tg WHERE gd IS NOT NULL
      WINDOW w AS (PARTITION BY league_id, season_type, SEASON_ID, TEAM_ID ORDER BY gd, GAME_ID))
SELECT league_id, season_type, SEASON_ID, TEAM_ID, GAME_ID, gd AS game_date, away, c7::BIGINT AS games_in_7_days,
       (n - coalesce(max(CASE WHEN NOT away THEN n END) OVER (PARTITION BY league_id, season_type, SEASON_ID, TEAM_ID
                         ORDER BY gd, GAME_ID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0))::BIGINT AS away_streak
FROM n
"""

CLOSE_GAME_SPLIT_SQL = f"""
WITH g AS (SELECT *, abs(PTS - opp_PTS) <= 5 AS close FROM ({TEAM_GAMES_WITH_OPPONENT})
           WHERE opp_TEAM_ID IS NOT NULL AND PTS IS NOT NULL AND opp_PTS IS NOT NULL),
c AS (SELECT league_id, season_type, SEASON_ID, TEAM_ID,
             count(*) FILTER (WHERE close) AS close_games, count(*) FILTER (WHERE close AND WL = 'W') AS close_wins,
             count(*) FILTER (WHERE close AND WL = 'L') AS close_losses, count(*) FILTER (WHERE NOT close) AS other_games,
             count(*) FILTER (WHERE NOT close AND WL = 'W') AS other_wins,
             count(*) FILTER (WHERE NOT close AND WL = 'L') AS other_losses
      FROM g GROUP BY ALL)
SELECT *, CASE WHEN close_wins + close_losses > 0 THEN close_wins::DOUBLE / (close_wins + close_losses) END AS close_win_pct,
       CASE WHEN other_wins + other_losses > 0 THEN other_wins::DOUBLE / (other_wins + other_losses) END AS other_win_pct
FROM c
"""
