"""Load the queries' SQL specifications from each package's ``sql`` folder.

A specification is a reference implementation of a query in plain DuckDB SQL, not designed to scale,
that tests compare with the Spark job. It reads the tables of a data folder by name, and may declare
dependencies on other specifications in ``-- uses:`` lines.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path

PACKAGE_ROOT = Path(__file__).parent


def load_spec(name: str, roots: Sequence[Path] = (PACKAGE_ROOT,)) -> str:
    """Return a specification as one SQL statement, with its dependencies included as CTEs."""
    spec_paths = {
        path.stem: path for root in roots for path in root.glob("*/sql/*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(spec_name: str) -> None:
        sql = spec_paths[spec_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                if dependency not in ctes:
                    add_cte(dependency)
        ctes[spec_name] = f"{spec_name} AS MATERIALIZED (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
