"""Compare a Spark result with a DuckDB result row by row, after normalising value types."""

import datetime as dt
import math
from decimal import Decimal

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def mismatches(spark_df, duck_df: pd.DataFrame, limit: int = 5):
    """Differences between the two results as a list of messages (empty when they agree)."""
    columns = spark_df.columns
    missing = [c for c in columns if c not in duck_df.columns]
    if missing:
        return [f"columns missing from the reference: {missing}"]
    ours = sorted(rows_of([r.asDict() for r in spark_df.collect()], columns), key=_key)
    theirs = sorted(rows_of(duck_df.to_dict("records"), columns), key=_key)
    if len(ours) != len(theirs):
        return [f"row counts differ: {len(ours)} vs {len(theirs)}"]
    problems = []
    for a, b in zip(ours, theirs):
        for c, x, y in zip(columns, a, b):
            if x == y:
                continue
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and abs(x - y) <= 1e-9 * max(1, abs(x)):
                continue
            problems.append(f"{c}: {x!r} vs {y!r} in {a}")
            if len(problems) >= limit:
                return problems
    return problems
