"""DuckDB SQL stating what each query returns, one ``<query>.sql`` file per query.

The SQL runs over the input tables registered as views under their names. It
is a second, independent statement of each query's rules, used by the tests to
check the Spark jobs. Shared steps live in files starting with '_' and are
included as ``{{name}}``, which becomes a common table expression;
``{{@name_key:column}}`` expands to the name-key expression of a column.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{([a-z_]+)\}\}")
_NAME_KEY = re.compile(r"\{\{@name_key:([a-z_.]+)\}\}")

# The name key of a column in DuckDB, each step applied to the one before.
NAME_KEY_STEPS = (
    "translate({c}, '.''-', '')",  # punctuation goes
    "lower(strip_accents({c}))",
    "regexp_replace({c}, '\\s+(jr|sr|ii|iii|iv|v)$', '')",  # so do generational suffixes
    "regexp_replace({c}, '\\s[a-z]\\s', ' ', 'g')",  # and middle initials
)


def name_key_sql(column: str) -> str:
    for step in NAME_KEY_STEPS:
        column = step.format(c=column)
    return column


def _raw(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")
    return _NAME_KEY.sub(lambda m: name_key_sql(m.group(1)), text)


def _deps(name: str, seen: list[str]) -> None:
    for dep in _INCLUDE.findall(_raw(name)):
        if dep not in seen:
            _deps(dep, seen)
            seen.append(dep)


@lru_cache(maxsize=None)
def statement(name: str) -> str:
    """A self-contained SELECT for ``name``: its includes become CTEs in dependency order."""
    order: list[str] = []
    _deps(name, order)
    body = _INCLUDE.sub(lambda m: m.group(1), _raw(name))
    if not order:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_INCLUDE.sub(lambda m: m.group(1), _raw(d))}\n)" for d in order)
    if re.match(r"(?is)^\s*with\s", body):
        return f"WITH {ctes},\n{re.sub(r'(?is)^\s*with\s', '', body, count=1)}"
    return f"WITH {ctes}\n{body}"


def oracle_queries() -> dict[str, str]:
    """Every query that has a ``.sql`` file here (files starting with '_' are shared steps only)."""
    return {p.stem: statement(p.stem) for p in sorted(_HERE.glob("*.sql")) if not p.stem.startswith("_")}
