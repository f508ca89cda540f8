"""Order-insensitive comparison of Spark results with reference rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["contest_lines", "election_meta", "result_pages", "meta_patches", "boundary_features",
          "boundary_vintages", "turnout_shapes"]


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    """Run reference SQL with each input table registered as a view."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if hasattr(value, "tolist") and not isinstance(value, str):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    return value


def normalized(rows, columns) -> list:
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))


def assert_same_rows(spark_df, reference: pd.DataFrame, columns=None):
    columns = columns or spark_df.columns
    assert list(spark_df.columns) == list(reference.columns), (spark_df.columns, list(reference.columns))
    got = normalized([r.asDict() for r in spark_df.collect()], columns)
    want = normalized(reference.to_dict("records"), columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, f"{len(mismatches)} rows differ, e.g. {mismatches[:3]}"
