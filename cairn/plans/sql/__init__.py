"""DuckDB SQL stating what each query returns, one ``<query>.sql`` file per
query, for comparing the Spark jobs with an independent engine. The SQL runs
over the input tables registered as views under their own names."""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def oracle_sql(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def oracle_queries() -> dict[str, str]:
    return {fn[:-4]: oracle_sql(fn[:-4]) for fn in sorted(os.listdir(_HERE)) if fn.endswith(".sql")}
