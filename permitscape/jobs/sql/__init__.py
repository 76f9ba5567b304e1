"""Reference DuckDB SQL for each job. The tests compare job output against these queries.

Each file is one query over the raw tables, named for what it computes. A first line such as
``-- uses: clean_permits`` declares the other queries that it depends on and reads as tables.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def build_query(name: str) -> str:
    """Build a self-contained query with its dependencies inlined as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _parts(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _parts(name: str) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    uses_match = re.match(r"-- uses: (.*)", sql)
    ctes = {}
    for dependency in uses_match.group(1).split(", ") if uses_match else ():
        ctes |= _parts(dependency)
    return ctes | {name: sql}
