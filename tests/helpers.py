"""Comparing a Spark result with a DuckDB statement over the same feeds."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

FEED_NAMES = ["team_feed", "player_feed", "scoreboard_feed", "schedule_feed", "boxscore_feed",
              "scaler_params", "network_params"]


def duckdb_rows(feed_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{feed_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, feed_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(feed_dir, sql)
    got = spark_df.select(*cols).collect()
    got_n, exp_n = normalized(got), normalized(expected)
    assert len(got_n) == len(exp_n), f"{len(got_n)} rows, expected {len(exp_n)}"
    for a, b in zip(got_n, exp_n):
        assert a == b, f"row differs:\n spark  {a}\n duckdb {b}"
