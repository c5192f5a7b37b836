"""Comparing a Spark result with a DuckDB result over the same tables."""

import datetime as dt
import math

import duckdb

TABLES = ["abstract_lines", "split_manifest", "model_predictions", "training_log", "model_terms",
          "model_weights", "reported_scores"]


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _coarse(v):
    if isinstance(v, float):
        return round(v, 4)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(spark_df, folder: str, sql: str):
    """(equal, detail): multiset equality, doubles equal within 1e-9."""
    got_cols = spark_df.columns

    def key(r):
        return repr(_coarse(r))

    got = sorted((tuple(_norm(r[c]) for c in got_cols) for r in spark_df.collect()), key=key)
    cols, rows = duck_rows(folder, sql)
    index = [cols.index(c) for c in got_cols]
    exp = sorted((tuple(_norm(r[i]) for i in index) for r in rows), key=key)
    if len(got) == len(exp) and all(_close(a, b) for a, b in zip(got, exp)):
        return True, ""
    bad = [(a, b) for a, b in zip(got, exp) if not _close(a, b)][:3]
    return False, f"{len(got)} vs {len(exp)} rows; first differences {bad}"
