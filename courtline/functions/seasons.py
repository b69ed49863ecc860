"""Season specs: 'YYYY-YY' names one season as written; 'YYYY-ZZZZ' names every season whose start year lies
between the two years, both included, each labelled 'y-' plus (y + 1) mod 100 as two digits."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Four ASCII digits, a hyphen, then two or four ASCII digits, with nothing before or after (not even a newline).
SEASON_SPEC_PATTERN = r"\A([0-9]{4})-([0-9]{2}|[0-9]{4})\z"


def season_spec_is_valid(spec: Column) -> Column:
    """True when the spec column is a well-formed spec; false for null or malformed text."""
    return F.coalesce(spec.rlike(SEASON_SPEC_PATTERN), F.lit(False))


def season_labels(spec: Column) -> Column:
    """array<string> of the season labels a spec asks for; null when the spec is invalid.

    A reversed four-digit range gives an empty array (sequence() would count down)."""
    start = F.regexp_extract(spec, SEASON_SPEC_PATTERN, 1).cast("int")
    end_text = F.regexp_extract(spec, SEASON_SPEC_PATTERN, 2)
    end = end_text.cast("int")
    years = F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<int>"))
    ranged = F.transform(years, lambda y: F.format_string("%d-%02d", y, (y + 1) % 100))
    return (
        F.when(~season_spec_is_valid(spec), F.lit(None).cast("array<string>"))
        .when(F.length(end_text) == 2, F.array(spec))
        .otherwise(ranged)
    )


def expand_season_spec(spec: str) -> list[str]:
    """The season labels of a spec given as a job parameter; an invalid spec is an error."""
    labels = SparkSession.active().sql("SELECT 1").select(season_labels(F.lit(spec).cast("string"))).first()[0]
    if labels is None:
        raise ValueError(f"invalid season spec {spec!r}: expected 'YYYY-YY' or 'YYYY-ZZZZ'")
    return labels
