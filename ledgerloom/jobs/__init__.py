"""Jobs over a folder of managed tables, each a function of (spark, folder).

Some jobs have a reference SQL text beside their code (``<job>.sql``), an
independent statement of what the job returns, used by the tests.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    """Text of the reference SQL ``<name>.sql`` kept beside the job code."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as handle:
        return handle.read()
