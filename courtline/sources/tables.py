"""Landed tables live as Parquet datasets named '{name}.parquet' under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

GAME_LOG = "game_log"
BOX_PAYLOADS = "box_payloads"
TEAMS = "teams"
PLAYERS = "players"
LOAD_REQUESTS = "load_requests"
STORE_TABLES = ("player_box_trad", "player_box_adv", "team_box_trad", "team_box_adv")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table; Spark prunes columns and pushes filters into the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def store_table_name(mode: str, grain: str) -> str:
    """Stored box-score table for a mode ('trad'/'adv') and grain ('player'/'team')."""
    if mode not in ("trad", "adv") or grain not in ("player", "team"):
        raise ValueError(f"unknown dataset mode={mode!r} grain={grain!r}")
    return f"{grain}_box_{mode}"
