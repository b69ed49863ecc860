"""CSV exports for BI tools and CSV datasets written by other tools.

Exports are folders of part files with a header, written unpartitioned so that the header survives even with no
rows. Values round-trip exactly: quotes are doubled (not backslash-escaped), leading and trailing spaces are
kept, null is an empty field while empty text is written as a quoted empty string, and timestamps use one
fixed format."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from courtline.functions.keys import KEY_ALIASES, STORE_KEY, key_column_name
from courtline.sources.folders import replace_folder

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


# Reading: an unquoted empty field is null, a quoted empty field ("") is empty text. The parser reports the
# former as the null marker, which no real value equals.
# A quoted value may hold line breaks.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "multiLine": "true"}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Replace the CSV dataset at `path` with `df`, which may read from it.

    The new files are written beside the old ones and take their place when all are complete, so a write that fails
    leaves the old dataset as it was. See `replace_folder` for what becomes of the old one then."""
    out = df.coalesce(1) if single_file else df
    replace_folder(df.sparkSession, path, out.write.options(**CSV_OPTIONS).csv)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with its known schema; the header must name the same columns."""
    return spark.read.options(**READ_OPTIONS).option("enforceSchema", "false").schema(schema).csv(path)


def read_keyed_csv(
    spark: SparkSession, path: str, key: str = STORE_KEY, aliases: tuple[str, ...] = KEY_ALIASES,
    known_types: T.StructType | None = None,
) -> DataFrame:
    """Read a CSV with header whose game key may be named by an alias, keeping the key as text.

    Types are inferred once; the key column (resolved by exact name before typing, so zeros are never lost)
    is forced to text and the file is read again with the patched schema. Columns named in `known_types` (the
    dataset's own schema, when known) take those types instead of inferred ones, so text such as league '00'
    keeps its zeros. A missing file reads as no rows with the single column gameId. A file without any key
    column is an error."""
    try:
        inferred = spark.read.options(**READ_OPTIONS).options(inferSchema="true", preferDate="false").csv(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], T.StructType([T.StructField(key, T.StringType())]))
        raise
    source = key_column_name(inferred.columns, key, aliases)
    if source is None:
        raise ValueError(f"no game key column in {path}: expected one of {(key, *aliases)}")
    known = {f.name: f.dataType for f in known_types.fields} if known_types is not None else {}
    patched = T.StructType(
        [T.StructField(f.name, known.get(key if f.name == source else f.name) or _stored_type(f, source))
         for f in inferred.schema.fields]
    )
    typed = spark.read.options(**READ_OPTIONS).schema(patched).csv(path)
    return typed.toDF(*[key if c == source else c for c in typed.columns])


def _stored_type(field: T.StructField, key_source: str) -> T.DataType:
    """The key is text; whole numbers are read as bigint, as stores hold them; other inferred types stay."""
    if field.name == key_source:
        return T.StringType()
    if isinstance(field.dataType, (T.IntegerType, T.ShortType, T.ByteType)):
        return T.LongType()
    return field.dataType
