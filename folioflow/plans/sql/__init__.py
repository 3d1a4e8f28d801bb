"""Reference SQL (DuckDB dialect) stating what a named job returns, one file per job.

Each file reads the app tables as views under their table names. The test
suite runs them in DuckDB and compares their rows with the Spark job's.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def load_sql() -> dict[str, str]:
    out = {}
    for f in sorted(os.listdir(_HERE)):
        if f.endswith(".sql"):
            with open(os.path.join(_HERE, f)) as fh:
                out[f[:-4]] = fh.read()
    return out
