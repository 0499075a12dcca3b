"""Compare a Spark DataFrame with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = [
    "interval_lines",
    "meter_readings",
    "daily_summary",
    "summary_lines",
    "customer_roster",
    "daily_weather",
    "meter_allowlist",
]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("num", float(v)) if v == v.to_integral_value() and abs(v) > 10**15 else ("num", round(float(v), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", float(f"{v:.9g}"))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", round(float(v), 6))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("date", v)
    return ("v", v)


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(df, root: str, sql: str) -> tuple[bool, str]:
    """True when the DataFrame and the SQL return the same multiset of rows (by column order of the DataFrame)."""
    cols, drows = duckdb_rows(root, sql)
    spark_cols = df.columns
    missing = [c for c in spark_cols if c not in cols]
    if missing:
        return False, f"reference lacks columns {missing}"
    idx = [cols.index(c) for c in spark_cols]
    d = normalized([tuple(r[i] for i in idx) for r in drows])
    s = normalized([tuple(r) for r in df.collect()])
    if d == s:
        return True, f"{sum(s.values())} rows match"
    only_s = list((s - d).items())[:3]
    only_d = list((d - s).items())[:3]
    return False, f"spark {sum(s.values())} rows, sql {sum(d.values())}; only spark {only_s}; only sql {only_d}"
