"""Run DuckDB SQL over the landed tables and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("product_events", "app_users", "organizations", "crm_accounts", "crm_renewals", "support_tickets")


def duckdb_rows(location: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(location, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def compare(spark_df, location: str, sql: str, ignore=("_loaded_at",)) -> None:
    cols = [c for c in spark_df.columns if c not in ignore]
    got = normalize(tuple(r) for r in spark_df.select(*cols).collect())
    sql_cols, sql_rows = duckdb_rows(location, sql)
    keep = [i for i, c in enumerate(sql_cols) if c not in ignore]
    assert [sql_cols[i] for i in keep] == cols, (cols, sql_cols)
    want = normalize(tuple(r[i] for i in keep) for r in sql_rows)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                             f"missing {missing}; unexpected {extra}")
