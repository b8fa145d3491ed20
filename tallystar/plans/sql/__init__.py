"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file is a plain SELECT over the landed input tables
registered as views under their own names.  Files whose first line is
``-- with: warehouse_facts`` build on the common table expressions of
``warehouse_facts.sql`` (dimensions and facts derived exactly as the Spark
jobs do); ``parsed_messages.sql`` likewise parses the broker messages.
Money is averaged and divided in integer kopecks so the SQL rounds exactly
like the jobs.
"""

from __future__ import annotations

import re
from importlib import resources

_PREFIX = "-- with: "
_SHARED = ("warehouse_facts", "parsed_messages")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] not in _SHARED)


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text("utf-8")


def _strip_with(text: str) -> str:
    text = text.strip()
    return text[4:].strip() if text.upper().startswith("WITH") else text


def reference_sql(name: str) -> str:
    """The full SQL text of one query's reference.

    A first line ``-- with: a, b`` prepends the common table expressions of
    the shared files ``a.sql`` and ``b.sql``; ``{name}`` stands for another query's text.
    """
    text = re.sub(r"\{([a-z]\w*)\}", lambda other: reference_sql(other[1]), _read(name))
    if not text.startswith(_PREFIX):
        return text
    first, _, body = text.partition("\n")
    shared = [n.strip() for n in first[len(_PREFIX):].split(",") if n.strip()]
    ctes = ",\n".join(_strip_with(_read(n)) for n in shared)
    body = body.strip()
    if body.upper().startswith("WITH"):
        return f"WITH {ctes},\n{_strip_with(body)}"
    return f"WITH {ctes}\n{body}"
