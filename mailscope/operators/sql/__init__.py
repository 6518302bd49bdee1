"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file computes the same result as the job of that name,
over tables registered as views under their own names (``mail_store``,
``mail_files``, ...). They share no expressions with the Spark code, which is
what makes them useful as an independent check. A line ``-- include: X``
inlines the common views of ``X.sql``.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"^--\s*include:\s*(\w+)\s*$")


def reference_sql(name: str) -> str:
    """The full SQL text for ``name``, with includes expanded."""
    text = (resources.files(__package__) / f"{name}.sql").read_text()
    out = []
    for line in text.splitlines():
        m = _INCLUDE.match(line)
        out.append(reference_sql(m.group(1)) if m else line)
    return "\n".join(out)


def reference_names() -> list[str]:
    """Names that have reference SQL (shared view files excluded)."""
    names = []
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql") and not entry.name.endswith("_views.sql"):
            names.append(entry.name[: -len(".sql")])
    return sorted(names)
