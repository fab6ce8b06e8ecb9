"""Comparing Spark results with DuckDB results of reference SQL over the same Parquet tables."""

import datetime
import decimal
import json
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con


def _json_number(text):
    d = decimal.Decimal(text)
    return int(d) if d == d.to_integral_value() else d.normalize(decimal.Context(prec=60))


def norm(v):
    """A comparable form: JSON text by value, floats rounded, timestamps naive UTC."""
    if isinstance(v, str) and v[:1] in "{[":
        try:
            return json.dumps(json.loads(v, parse_float=_json_number), sort_keys=True, default=str)
        except ValueError:
            return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize(decimal.Context(prec=60))
    if isinstance(v, datetime.datetime):
        return v if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows(records) -> list:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def assert_same(spark_df, con, sql: str):
    got = rows(spark_df.collect())
    want = rows(con.execute(sql).fetchall())
    assert len(got) == len(want), (len(got), len(want))
    missing = [r for r in want if r not in set(got)][:3]
    extra = [r for r in got if r not in set(want)][:3]
    assert got == want, {"columns": spark_df.columns, "missing": missing, "extra": extra}
