"""Spark results against the reference SQL run by DuckDB on the same tables."""

import math
import os

import duckdb
import pytest

from binsight.oracle import reference_sql
from binsight.plans import fill, fleet

TABLES = ("sensor_messages", "containers", "route_results")


def _duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    df = con.execute(sql).df()
    return df


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "isoformat"):
        return str(v)[:10]
    try:
        return round(float(v), 6)
    except (TypeError, ValueError):
        return str(v)


def _rows(records, key_cols, cols):
    out = {}
    for r in records:
        out[tuple(_norm(r[k]) for k in key_cols)] = tuple(_norm(r[c]) for c in cols)
    return out


@pytest.mark.parametrize("name,job,keys", [
    ("container_day_stats", fill.container_day_stats, ["date", "container_id"]),
    ("circuit_list_stats", fleet.circuit_list_stats, ["circuit_id"]),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, job, keys, folder):
    tables_dir = os.path.join(data_root, folder)
    if not os.path.isdir(tables_dir):
        pytest.skip("table folder absent")
    got = job(spark, tables_dir)
    cols = got.columns
    spark_rows = [r.asDict() for r in got.collect()]
    duck = _duck(tables_dir, reference_sql(name))
    duck_rows = duck.to_dict("records")
    assert len(spark_rows) == len(duck_rows)
    a = _rows(spark_rows, keys, cols)
    b = _rows(duck_rows, keys, cols)
    assert a.keys() == b.keys()
    bad = [k for k in a if a[k] != b[k]]
    assert not bad, (bad[:3], [a[k] for k in bad[:3]], [b[k] for k in bad[:3]])
