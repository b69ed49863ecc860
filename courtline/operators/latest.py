"""Reduce repeated landings to one row per key.

The winner per key is the row with the greatest ordering column; ties go to the greatest whole row, columns
compared in table order with null the smallest value. max() over a struct does exactly that comparison and,
unlike a window, aggregates partially on the map side, so keys landed many times shrink before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()) -> DataFrame:
    """One row per key: greatest (order_by..., whole row). Columns and their order are kept."""
    cols = df.columns
    best = F.max(
        F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)], F.struct(*cols).alias("_row"))
    ).alias("_best")
    # Key columns come from the grouping itself, not from the struct, so the result stays known to be
    # partitioned by the key and later steps on the same key (or a superset) need no new shuffle.
    return df.groupBy(*keys).agg(best).select(
        *[F.col(c) if c in keys else F.col("_best._row")[c].alias(c) for c in cols]
    )
