"""Reference SQL statements shipped beside the operators.

Some jobs come with an independent statement of their result in plain SQL
(DuckDB dialect, tables as views under their own names). The test suite runs
these over the same tables and compares them with the Spark result.
"""

from __future__ import annotations

import os

_ROOT = os.path.dirname(os.path.abspath(__file__))


def _index() -> dict[str, str]:
    found = {}
    for folder, _, files in os.walk(_ROOT):
        for f in files:
            if f.endswith(".sql"):
                found[f[:-4]] = os.path.join(folder, f)
    return found


def names() -> list[str]:
    return sorted(_index())


def load(name: str) -> str:
    with open(_index()[name], encoding="utf-8") as fh:
        return fh.read()
