"""Compare a Spark result with the same query stated in DuckDB SQL."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

VIEWS = ("artists", "genres", "users", "albums", "songs", "song_genres", "ratings",
         "single_feed", "album_feed", "user_feed", "rating_feed")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for v in VIEWS:
        path = os.path.join(folder, f"{v}.parquet")
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows(values) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in values]
    return sorted(out, key=repr)


def same_rows(spark_df, con, sql: str) -> tuple[bool, str]:
    got = rows(spark_df.collect())
    rel = con.sql(sql)
    want = rows(rel.fetchall())
    if spark_df.columns != list(rel.columns):
        return False, f"columns {spark_df.columns} != {rel.columns}"
    if got == want:
        return True, ""
    g, w = set(got), set(want)
    return False, (f"{len(got)} vs {len(want)} rows; only spark: {sorted(g - w, key=repr)[:5]}; "
                   f"only sql: {sorted(w - g, key=repr)[:5]}")
