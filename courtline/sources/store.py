"""Box-score stores: insert-only Parquet tables keyed by game.

A game is stored whole or not at all: new rows are partitioned by season and gameId before they are written, so each
game's rows land in one file of one append, and a season has few files. One stored row marks its game as loaded; a stored game is never
loaded again, so corrections to it are reported (see quality.unloaded_corrections), not applied.

The files lie in folders by league, season and segment, so a job on one season lists and reads that season alone.

The store's schema may widen over time (a field the source adds later): it is read with mergeSchema, and the
scope columns are always text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.keys import STORE_KEY
from courtline.functions.payloads import SCOPE_COLUMNS
from courtline.sources.folders import folder_exists, replace_folder

#: Files of a season that one append writes, at most.
SEASON_FILES = 2
EMPTY_STORE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in (*SCOPE_COLUMNS, STORE_KEY)])


def _no_data(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None)
    name = cond() if callable(cond) else None
    return name in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA") or "Path does not exist" in str(err)


def read_or_empty(spark: SparkSession, path: str, empty_schema: T.StructType = EMPTY_STORE_SCHEMA) -> DataFrame:
    """Read a Parquet store; a store that does not exist yet (or holds no data files) reads as no rows with the
    scope columns and gameId, all text. Any other error is raised."""
    try:
        df = spark.read.option("mergeSchema", "true").parquet(path)
    except AnalysisException as err:
        if _no_data(err):
            return spark.createDataFrame([], empty_schema)
        raise
    return df


@dataclass(frozen=True)
class Scope:
    """Some seasons of one league and segment."""

    league: str
    seasons: tuple[str, ...]
    segment: str

    def holds(self) -> Column:
        """True for rows in the scope."""
        return (F.col("league_id") == self.league) & F.col("season").isin(list(self.seasons)) & (F.col("season_type") == self.segment)


@dataclass(frozen=True)
class BoxStore:
    """One stored box-score table (one mode and grain) at a Parquet location, filled by `append` alone."""

    path: str

    def read(self, spark: SparkSession, scope: Scope | None = None) -> DataFrame:
        """The stored rows, or those of a scope. Nothing of other scopes is opened, not even to find the columns."""
        folders = [self.path]
        if scope is not None:
            every = [f"{self.path}/league_id={scope.league}/season={s}/season_type={scope.segment}" for s in scope.seasons]
            folders = [f for f in every if folder_exists(spark, f)]
        reader = spark.read.option("basePath", self.path)
        try:
            if not folders:
                return spark.createDataFrame([], EMPTY_STORE_SCHEMA)
            found = reader.option("mergeSchema", "true").parquet(*folders)
        except AnalysisException as err:
            if _no_data(err):
                return spark.createDataFrame([], EMPTY_STORE_SCHEMA)
            raise
        # Folder names are inferred as numbers where they look like them: league 00 would be 0.
        text = {c: T.StringType() for c in SCOPE_COLUMNS}
        schema = T.StructType([T.StructField(f.name, text.get(f.name, f.dataType)) for f in found.schema.fields])
        return ordered_like(reader.schema(schema).parquet(*folders), list(SCOPE_COLUMNS))

    def stored_ids(self, spark: SparkSession, scope: Scope | None = None) -> DataFrame:
        """Distinct stored game ids as text: the store's only state that decides what is pending."""
        return self.read(spark, scope).select(F.col(STORE_KEY).cast("string").alias(STORE_KEY)).distinct()

    def append(self, rows: DataFrame) -> None:
        """Append rows, each game's rows together in one file."""
        self._write(rows, self.path)

    def replace(self, rows: DataFrame) -> None:
        """Put `rows`, which may come from the store, in the place of all that it holds once they are complete."""
        replace_folder(rows.sparkSession, self.path, lambda path: self._write(rows, path))

    def _write(self, rows: DataFrame, path: str) -> None:
        part = F.pmod(F.xxhash64(F.col(STORE_KEY).cast("string")), F.lit(SEASON_FILES))
        rows.repartition(*SCOPE_COLUMNS, part).write.mode("append").partitionBy(*SCOPE_COLUMNS).parquet(path)


def ordered_like(df: DataFrame, order: list[str]) -> DataFrame:
    """Select the columns of `order` that are present, then any others in their current order."""
    present = [c for c in order if c in df.columns]
    return df.select(*present, *[c for c in df.columns if c not in present])
