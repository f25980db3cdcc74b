"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("rated_loads", "open_loads", "load_template", "submitted_rates", "scenario_specs", "scenario_rates")


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _plain(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def assert_matches(df, root, sql, digits=6, rel=1e-9):
    cols, drows = duck(root, sql)
    drows = [tuple(_plain(v) for v in r) for r in drows]
    srows = [tuple(_plain(v) for v in r) for r in df.select(*cols).collect()]
    assert len(srows) == len(drows), (len(srows), len(drows))

    def key(r):
        return tuple(
            (0, "") if x is None else (1, f"{x:.4f}") if isinstance(x, float) else (1, str(x)) for x in r
        )

    sa = sorted(srows, key=key)
    da = sorted(drows, key=key)
    for s, d in zip(sa, da):
        for c, x, y in zip(cols, s, d):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, s, d)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=10 ** -digits), (c, s, d)
            else:
                assert x == y, (c, s, d)
