"""Reference SQL of the queries that plain SQL can state, for checking the jobs.

Each ``<query>.sql`` file beside a job's module is DuckDB SQL over the input
tables registered as views under their own names. The tests run it next to
the Spark job and compare the results row for row.
"""

from __future__ import annotations

import os

PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))


def oracle_queries() -> dict[str, str]:
    """Reference SQL by query name, from every .sql file in the package."""
    out = {}
    for folder, _dirs, files in os.walk(PACKAGE_DIR):
        for name in sorted(files):
            if name.endswith(".sql"):
                with open(os.path.join(folder, name), encoding="utf-8") as fh:
                    out[name[:-4]] = fh.read()
    return out
