"""Reference SQL, one ``<query>.sql`` file per query beside the operator
modules. Each statement states what the query returns in plain DuckDB SQL
over the raw tables (registered as views under their own names), with the
default parameters; the tests compare the Spark jobs against it."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every query with a reference statement."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
