"""SQL statements (DuckDB dialect) that state what a job returns.

Each ``sql/<job>.sql`` file computes the same rows as the job of that name
over the tables registered as views under their own names.  The statements
are brute force on purpose (they score every pair) and serve as tests only.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def oracle(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def all_oracles() -> dict[str, str]:
    names = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
    return {n: oracle(n) for n in names}
