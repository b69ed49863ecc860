"""Landed box-score responses.

Each landed response is an envelope (request_id, scope columns, mode, fetched_at) around a JSON text payload
`{"player": [...], "team": [...]}`. The payload stays text in the landing zone; it is parsed here with Spark's
JSON functions, so a truncated or malformed payload never stops a scan and still names its game through
request_id.

A response is classified for one grain (player or team):
  corrupt  the payload is not a JSON object, or a row of that grain has a null gameId
  empty    it is an object but the grain's array is missing, null or empty
  usable   otherwise
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MODES = ("trad", "adv")
GRAINS = ("player", "team")

CORRUPT = "corrupt"
EMPTY = "empty"
USABLE = "usable"
MISSING = "missing"

_COUNTS = (
    "fieldGoalsMade", "fieldGoalsAttempted", "threePointersMade", "threePointersAttempted", "freeThrowsMade",
    "freeThrowsAttempted", "reboundsOffensive", "reboundsDefensive", "assists", "steals", "blocks", "turnovers",
    "foulsPersonal", "reboundsTotal", "points", "plusMinusPoints",
)
_SHOOTING_PCTS = ("fieldGoalsPercentage", "threePointersPercentage", "freeThrowsPercentage")


def _fields(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in spec])


_S, _L, _D = T.StringType(), T.LongType(), T.DoubleType()

# Row layouts of the four tables a response carries, in the order the source sends their fields.
ROW_SCHEMAS: dict[tuple[str, str], T.StructType] = {
    ("trad", "player"): _fields(
        [("gameId", _S), ("teamId", _L), ("teamTricode", _S), ("personId", _L), ("firstName", _S),
         ("familyName", _S), ("position", _S), ("comment", _S), ("minutes", _S)]
        + [(c, _L) for c in _COUNTS] + [(c, _D) for c in _SHOOTING_PCTS]
    ),
    ("trad", "team"): _fields(
        [("gameId", _S), ("teamId", _L), ("teamCity", _S), ("teamName", _S), ("teamTricode", _S), ("minutes", _S)]
        + [(c, _L) for c in _COUNTS] + [(c, _D) for c in _SHOOTING_PCTS]
    ),
    ("adv", "player"): _fields(
        [("gameId", _S), ("teamId", _L), ("teamTricode", _S), ("personId", _L), ("firstName", _S),
         ("familyName", _S), ("minutes", _S)]
        + [(c, _D) for c in ("offensiveRating", "defensiveRating", "assistPercentage", "reboundPercentage",
                             "effectiveFieldGoalPercentage", "trueShootingPercentage", "usagePercentage", "pace",
                             "PIE")]
    ),
    ("adv", "team"): _fields(
        [("gameId", _S), ("teamId", _L), ("teamCity", _S), ("teamName", _S), ("teamTricode", _S), ("minutes", _S),
         ("offensiveRating", _D), ("defensiveRating", _D), ("netRating", _D), ("pace", _D), ("possessions", _L),
         ("effectiveFieldGoalPercentage", _D), ("trueShootingPercentage", _D)]
    ),
}

#: Fields of any layout that hold whole numbers. Responses may write them with a fraction of zero, as in 12.0.
WHOLE_NUMBERS = frozenset(f.name for schema in ROW_SCHEMAS.values() for f in schema.fields if isinstance(f.dataType, T.LongType))

SCOPE_COLUMNS = ("league_id", "season", "season_type")

ENVELOPE_SCHEMA = T.StructType(
    [T.StructField("request_id", _S), T.StructField("league_id", _S), T.StructField("season", _S),
     T.StructField("season_type", _S), T.StructField("mode", _S), T.StructField("fetched_at", T.TimestampNTZType()),
     T.StructField("payload", _S)]
)


def check_dataset(mode: str, grain: str) -> None:
    if mode not in MODES or grain not in GRAINS:
        raise ValueError(f"unknown dataset mode={mode!r} grain={grain!r}")


def payload_schema(mode: str) -> T.StructType:
    """Both tables of a response of one mode, as it is read: whole numbers are doubles until `explode_grain`."""
    def as_sent(schema: T.StructType) -> T.StructType:
        return _fields([(f.name, _D if f.name in WHOLE_NUMBERS else f.dataType) for f in schema.fields])

    return T.StructType([T.StructField(grain, T.ArrayType(as_sent(ROW_SCHEMAS[(mode, grain)]))) for grain in GRAINS])


def payload_is_object(payload: Column) -> Column:
    """True when the text is one complete JSON object; false for truncated text, arrays, scalars, null, and text
    with anything after the object, which would make it a list of one that doesn't parse."""
    alone = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(payload).isNotNull() & alone, F.lit(False))


def parse_payload(payload: Column, mode: str) -> Column:
    """Typed struct of both tables; null when the text is not a JSON object. Absent fields are null."""
    return F.when(payload_is_object(payload), F.from_json(payload, payload_schema(mode)))


def grain_outcome(parsed: Column, grain: str) -> Column:
    """'corrupt', 'empty' or 'usable' for one grain of a parsed response (null parsed means corrupt)."""
    rows = parsed[grain]
    return (
        F.when(parsed.isNull(), F.lit(CORRUPT))
        .when(F.exists(F.coalesce(rows, F.array()), lambda r: r["gameId"].isNull()), F.lit(CORRUPT))
        .when(F.coalesce(F.size(rows), F.lit(0)) <= 0, F.lit(EMPTY))
        .otherwise(F.lit(USABLE))
    )


def response_outcome(parsed: Column) -> Column:
    """Outcome of a whole response: corrupt if not an object or any player or team row lacks gameId; empty if
    both tables are missing or empty; usable otherwise."""
    players, teams = F.coalesce(parsed["player"], F.array()), F.coalesce(parsed["team"], F.array())
    null_key = F.exists(players, lambda r: r["gameId"].isNull()) | F.exists(teams, lambda r: r["gameId"].isNull())
    return (
        F.when(parsed.isNull() | null_key, F.lit(CORRUPT))
        .when((F.size(players) == 0) & (F.size(teams) == 0), F.lit(EMPTY))
        .otherwise(F.lit(USABLE))
    )


def with_parsed(responses: DataFrame, mode: str, grain: str) -> DataFrame:
    """Add `parsed` (typed payload) and `outcome` (for the grain) to landed responses of one mode."""
    check_dataset(mode, grain)
    parsed = responses.withColumn("parsed", parse_payload(F.col("payload"), mode))
    return parsed.withColumn("outcome", grain_outcome(F.col("parsed"), grain))


def explode_grain(parsed_responses: DataFrame, grain: str, keep: tuple[str, ...]) -> DataFrame:
    """One row per element of the grain's array: the `keep` envelope columns, then the element's fields.

    Whole numbers become bigint however they were written; a number with a fraction where none belongs is null."""
    rows = parsed_responses.select(*keep, F.inline(F.col("parsed")[grain]))
    whole = lambda c: F.when(F.col(c) == F.floor(c), F.col(c).try_cast("long")).alias(c)
    return rows.select(*[whole(c) if c in WHOLE_NUMBERS and c not in keep else F.col(c) for c in rows.columns])
