"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables.

Rows are compared as multisets, whole numbers apart from floating-point ones.  Doubles are compared after rounding to a
relative precision, because the engines may sum in different orders.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

TABLES = (
    "roster", "attributes", "measurements", "daily_files", "daily_rows", "relations", "relation_dates", "type_styles", "documents",
)


def data_root(scale: str) -> str:
    """The folder holding the tables of one scale (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _norm_json(v):
    if v is None:
        return None
    return _norm(json.loads(v, parse_int=float))


def normalise(rows, json_columns=(), columns=None):
    out = []
    for r in rows:
        vals = []
        for i, v in enumerate(r):
            name = columns[i] if columns else None
            vals.append(_norm_json(v) if name in json_columns else _norm(v))
        out.append(tuple(vals))
    return sorted(out, key=lambda t: json.dumps(t, default=str))


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df, root: str, sql: str, json_columns=()):
    """Assert that the DataFrame and the SQL return the same columns and rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(root, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    a = normalise(s_rows, json_columns, s_cols)
    b = normalise(d_rows, json_columns, d_cols)
    # As text, whole numbers and floating-point numbers differ, so a wrong column type fails.
    a, b = [repr(x) for x in a], [repr(x) for x in b]
    if a != b:
        sa, sb = set(a), set(b)
        only_s = [x for x in a if x not in sb][:5]
        only_d = [x for x in b if x not in sa][:5]
        raise AssertionError(
            f"rows differ: spark {len(a)} vs sql {len(b)}; only in spark {only_s}; only in sql {only_d}"
        )
