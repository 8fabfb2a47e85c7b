"""DuckDB SQL stating what some jobs return, over the raw tables registered as views.

Each ``<job>.sql`` file here is an independent statement of one job's result,
used by the tests to check the Spark plan.  Those in ``star`` read silver and
gold tables, which the statements of the jobs that make them define.
"""

from __future__ import annotations

import re
from importlib import resources


def _statements(folder) -> dict[str, str]:
    return {entry.name[: -len(".sql")]: entry.read_text() for entry in folder.iterdir() if entry.name.endswith(".sql")}


def load_oracles() -> dict[str, str]:
    """Job name -> SQL text over the raw tables, for every ``.sql`` file in this package."""
    here = resources.files(__name__)
    found = _statements(here)
    tables = {name: text for name, text in found.items() if re.match("silver_|dim_|fact_", name)}
    for name, text in _statements(here / "star").items():
        used = ",\n".join(f"{t} AS (\n{sql.rstrip()}\n)" for t, sql in tables.items() if re.search(rf"\b{t}\b", text))
        found[name] = f"WITH {used}\nSELECT * FROM (\n{text.rstrip()}\n)"
    return found
