"""Date handling for landed text dates.

Only ISO spellings are accepted: 'YYYY-MM-DD', or 'YYYY-MM-DD HH:MM:SS' with a space or a 'T', after trimming
spaces. Anything else ('TBD', 'MM/DD/YYYY', a bare year, an impossible day) is not a date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
DATE_NAME_SUFFIXES = ("date", "timestamp")


def parse_iso_timestamp(value: Column) -> Column:
    """Value-by-value parse to timestamp_ntz; a value that is not an ISO instant becomes null."""
    trimmed = F.trim(value)
    return F.when(trimmed.rlike(ISO_DATE_PATTERN), trimmed.try_cast("timestamp_ntz")).otherwise(
        F.lit(None).cast("timestamp_ntz")
    )


def date_named_text_columns(df: DataFrame) -> list[str]:
    """Text columns whose lower-cased name ends in 'date' or 'timestamp'."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and f.name.lower().endswith(DATE_NAME_SUFFIXES)
    ]


def soft_parse_dates(df: DataFrame) -> DataFrame:
    """Convert each date-named text column to timestamp_ntz only if every non-blank value parses.

    The verdict for all candidate columns comes from one aggregation pass (a single row reaches the driver);
    the conversion itself stays lazy. One bad value leaves its whole column as text."""
    candidates = date_named_text_columns(df)
    if not candidates:
        return df
    verdict = df.agg(
        *[
            F.count_if(
                F.col(c).isNotNull() & (F.trim(F.col(c)) != "") & parse_iso_timestamp(F.col(c)).isNull()
            ).alias(c)
            for c in candidates
        ]
    ).first()
    convert = {c for c in candidates if verdict[c] == 0}
    return df.select(
        *[parse_iso_timestamp(F.col(c)).alias(c) if c in convert else F.col(c) for c in df.columns]
    )
