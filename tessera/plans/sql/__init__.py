"""Reference SQL (DuckDB dialect) stating what a query returns.

Each ``<name>.sql`` file computes the same rows as the job of that name in
:mod:`tessera.jobs`, over the raw source tables registered as views under
their own names. Tests compare the two. Steps that several queries begin or
end with are in ``shared/`` and stand as ``{name}`` in their texts.
"""

from __future__ import annotations

from importlib import resources

# Queries that return the rows of another one, some by way of a file.
SAME_ROWS = {
    "export_identifier_csv": "identifier_snapshot",
    "export_panel_csv": "clean_panel",
    "lag_fundamentals": "clean_panel",
}

def names() -> list[str]:
    """Names of the queries that have reference SQL."""
    own = (p.name for p in resources.files(__name__).iterdir())
    return sorted([*SAME_ROWS, *(n.removesuffix(".sql") for n in own if n.endswith(".sql"))])


def reference_sql(name: str) -> str:
    """The reference SQL text for query ``name``."""
    folder = resources.files(__name__)
    text = folder.joinpath(f"{SAME_ROWS.get(name, name)}.sql").read_text()
    for part in folder.joinpath("shared").iterdir():
        text = text.replace(f"{{{part.name.removesuffix('.sql')}}}", part.read_text())
    return text
