"""Reference SQL shipped beside the operators, for checking results with an
independent engine (DuckDB) over the same Parquet tables."""

from __future__ import annotations

import os

_HERE = os.path.join(os.path.dirname(__file__), "operators")

# Query name -> SQL file beside the operator that computes it.
REFERENCE_SQL = {
    "container_day_stats": "container_day_stats.sql",
    "circuit_list_stats": "circuit_list_stats.sql",
}


def reference_sql(name: str) -> str:
    with open(os.path.join(_HERE, REFERENCE_SQL[name]), encoding="utf-8") as fh:
        return fh.read()
