"""Helpers for rendering identifiers and values as Spark SQL.

Projections in this library often have 40 columns. A SQL string costs one JVM call per column, while
``Column`` operators cost dozens, an overhead that exceeds the runtime of many small jobs.
"""

import datetime
import hashlib
import math
import re
from collections.abc import Iterable, Mapping, Sequence

_SAFE_LITERAL_PATTERN = re.compile(r"[\w .,:/>()\[\]{}^+*?|-]*", re.ASCII)
_SAFE_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]{0,63}")


def quoted(name: str) -> str:
    """Backtick-quote a column name so that it can contain dots, spaces or keywords."""
    return "`" + name.replace("`", "``") + "`"


def literal(value) -> str:
    """Render a Python value as a SQL literal, hex-encoding unsafe strings to prevent injection."""
    if value is None:
        return "NULL"
    if isinstance(value, bool | int):
        return str(value)
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, datetime.datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
    if _SAFE_LITERAL_PATTERN.fullmatch(value):
        return f"'{value}'"
    return f"string(X'{value.encode().hex()}')"


def literals(values: Iterable) -> str:
    return ", ".join(map(literal, values))


def typed_array_sql(elements: Iterable[str], element_type: str = "double") -> str:
    """Build SQL for an array that has the given element type even when it is empty."""
    return f"CAST(array({', '.join(elements)}) AS array<{element_type}>)"


def balanced_sum_sql(terms: Sequence[str]) -> str:
    """Build a sum as a balanced tree, so thousands of terms don't overflow the analyser's stack."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({balanced_sum_sql(terms[:middle])} + {balanced_sum_sql(terms[middle:])})"


def to_ddl(fields: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in fields.items()
    )


def sanitize_name(text: str) -> str:
    """Convert text to a safe column or directory name.

    Distinct inputs produce distinct names, even if they differ only in case.
    """
    if _SAFE_NAME_PATTERN.fullmatch(text):
        return text
    slug = re.sub(r"[^a-z0-9]+", "_", text.lower()).strip("_")[:48] or "name"
    return f"{slug}_{hashlib.sha256(text.encode()).hexdigest()[:12]}"
