"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import math

import pandas as pd


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 6))
    if hasattr(v, "isoformat"):
        return (1, pd.Timestamp(v).isoformat())
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return (1, tuple(_norm(x) for x in v.tolist()))
    return (1, v)


def rows_of(records, columns):
    return sorted(tuple(_norm(r[c]) for c in columns) for r in records)


def assert_same_rows(spark_df, duck_rel_df: pd.DataFrame, tol: float = 1e-6):
    columns = spark_df.columns
    assert list(duck_rel_df.columns) == columns, (list(duck_rel_df.columns), columns)
    left = rows_of([r.asDict() for r in spark_df.collect()], columns)
    right = rows_of(duck_rel_df.astype(object).where(duck_rel_df.notna(), None).to_dict("records"), columns)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if isinstance(x[1], float) and isinstance(y[1], float):
                assert abs(x[1] - y[1]) <= tol * max(1.0, abs(y[1])), (a, b)
            else:
                assert x == y, (a, b)
