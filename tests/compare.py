"""Compare a Spark result with a DuckDB statement over the same tables."""

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["universe", "price_bars", "news_fetches", "tick_messages", "sentiment_lexicon",
          "headline_labels", "model_forecasts", "prediction_store", "lookup_requests",
          "wire_headlines"]


def duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x))
                 for x in row)


def close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def diff(spark_df, data_dir, sql, tol=1e-9, limit=5):
    """Rows that differ, as a list of (spark_row, duck_row); [] when equal."""
    cols, drows = duck(data_dir, sql)
    scols = spark_df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in scols], (cols, scols)
    srows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    drows = [tuple(_norm(v) for v in r) for r in drows]
    if len(srows) != len(drows):
        return [("row count", len(srows), len(drows))]
    srows.sort(key=_key)
    drows.sort(key=_key)
    bad = [(s, d) for s, d in zip(srows, drows)
           if not all(close(a, b, tol) for a, b in zip(s, d))]
    return bad[:limit]
