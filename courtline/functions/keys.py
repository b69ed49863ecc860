"""Game-key handling: the store's key is 'gameId' as text; landed tables may spell it differently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STORE_KEY = "gameId"
KEY_ALIASES = ("GAME_ID", "game_id", "Game_ID")


def key_column_name(columns: list[str], key: str = STORE_KEY, aliases: tuple[str, ...] = KEY_ALIASES) -> str | None:
    """The column that holds the game key: the key itself, else the first alias present (exact names)."""
    if key in columns:
        return key
    return next((a for a in aliases if a in columns), None)


def normalize_key(df: DataFrame, key: str = STORE_KEY, aliases: tuple[str, ...] = KEY_ALIASES) -> DataFrame:
    """Rename the first present alias to the key, in place, and hold it as text (no trim, no padding).

    Names are matched exactly and renamed positionally with toDF, so 'game_id' is never caught by a
    case-insensitive rename of 'GAME_ID'. A table without any key column is an error."""
    source = key_column_name(df.columns, key, aliases)
    if source is None:
        raise ValueError(f"no game key column: expected one of {(key, *aliases)}, found {df.columns}")
    renamed = df.toDF(*[key if c == source else c for c in df.columns]) if source != key else df
    return renamed.withColumn(key, F.col(key).cast("string"))
