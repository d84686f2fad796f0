"""SQL statements of job results, used to test the jobs against an independent engine.

Each ``sql/<job>.sql`` file states, over the raw input tables registered as
views under their own names, what one job returns.  They are written for
DuckDB and are not used by the jobs themselves.
"""

from __future__ import annotations

import os

_DIR = os.path.join(os.path.dirname(__file__), "sql")


def _load() -> dict[str, str]:
    out = {}
    if os.path.isdir(_DIR):
        for name in sorted(os.listdir(_DIR)):
            if name.endswith(".sql"):
                with open(os.path.join(_DIR, name), encoding="utf-8") as fh:
                    out[name[:-4]] = fh.read()
    return out


RESULT_SQL = _load()
