"""Column order, unions, deduplication and BI cleaning."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.dates import soft_parse_dates
from courtline.functions.keys import STORE_KEY

# The columns a dashboard reads first, in this order.
LEAD_COLUMNS = ("SEASON_ID", "TEAM_ID", "TEAM_ABBREVIATION", "TEAM_NAME", "GAME_ID", "GAME_DATE", "MATCHUP", "WL", "PTS")


def lead_columns(df: DataFrame, lead: Sequence[str] = LEAD_COLUMNS) -> DataFrame:
    """Move the lead columns that are present to the front (exact names); drop nothing."""
    present = [c for c in lead if c in df.columns]
    return df.select(*present, *[c for c in df.columns if c not in present])


def union_by_name(frames: Sequence[DataFrame], empty: DataFrame) -> DataFrame:
    """UNION ALL by column name in the first frame's order; a missing column is null. No frames give `empty`."""
    if not frames:
        return empty
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _widen(left: T.DataType, right: T.DataType) -> T.DataType | None:
    if left == right:
        return None
    if isinstance(left, T.StringType) or isinstance(right, T.StringType):
        return T.StringType()
    return None


def append_with_drift(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored rows then new rows, matched by name: stored columns first, new-only columns after them.

    Where one side holds text and the other a number, both become text first, so that a union never casts
    ids or clock times to numbers."""
    left_types = {f.name: f.dataType for f in stored.schema.fields}
    right_types = {f.name: f.dataType for f in new.schema.fields}
    for name in set(left_types) & set(right_types):
        wide = _widen(left_types[name], right_types[name])
        if wide is not None:
            stored = stored.withColumn(name, F.col(name).cast(wide))
            new = new.withColumn(name, F.col(name).cast(wide))
    return stored.unionByName(new, allowMissingColumns=True)


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column, nulls equal; rows sharing only a key stay."""
    return df.dropDuplicates()


def clean_for_bi(df: DataFrame, key: str = STORE_KEY) -> DataFrame:
    """Game key as text, date-named text columns typed when every value parses, then exact dedup.

    Dates are typed before deduplication, so two spellings of one instant collapse."""
    if key in df.columns:
        df = df.withColumn(key, F.col(key).cast("string"))
    return soft_parse_dates(df).dropDuplicates()
