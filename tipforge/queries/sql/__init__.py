"""DuckDB reference statements that define the expected query results, one file per result.

They favor readability over performance, and the tests compare the Spark jobs against them.
A statement can reference tables in the data directory and other statements by name.
"""

import re
from importlib import resources


def build_statement(name: str) -> str:
    """Build the SQL for the named statement, with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def has_statement(name: str) -> bool:
    return (resources.files(__name__) / f"{name}.sql").is_file()


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    sql = (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    for source in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if source not in ctes and has_statement(source):
            _collect_dependencies(source, ctes)
    ctes[name] = sql
