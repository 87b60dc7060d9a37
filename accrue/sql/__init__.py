"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file reads the landed tables as views named after them.
The test suite runs these files in DuckDB over the same Parquet tables and
compares the results with the Spark jobs. Rounding uses whole-number
arithmetic so that both engines round the exact value half to even.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Every reference SQL file in this folder, keyed by query name."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
