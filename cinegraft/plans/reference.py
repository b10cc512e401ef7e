"""DuckDB SQL stating what some jobs return, kept beside the jobs as ``<job>.sql``.

The SQL reads the input tables as views named after them.  It is used to test
the Spark jobs, never to run them.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql() -> dict[str, str]:
    """``{job name: SQL}`` for every job that has reference SQL."""
    out = {}
    for f in sorted(os.listdir(_HERE)):
        if f.endswith(".sql"):
            with open(os.path.join(_HERE, f), encoding="utf-8") as fh:
                out[f[:-4]] = fh.read()
    return out
