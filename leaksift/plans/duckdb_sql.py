"""What each ready-made job returns, stated a second time in plain DuckDB SQL.

The statements in ``sql/`` are named after the jobs and read views named after the tables. They take
the obvious route where the jobs take the scalable one, and the tests require both to agree.
``$name(argument)`` in a statement stands for ``sql/shared/name.sql``, with the argument for ``$1``.
"""

import re
from dataclasses import asdict
from pathlib import Path

from leaksift.rules import BUILTIN, PROVIDERS

_SQL_DIR = Path(__file__).parent / "sql"
_SHIPPED_PACKS = {"builtin_rules": BUILTIN, "provider_rules": PROVIDERS}
_MACRO_PATTERN = re.compile(r"\$([a-z_]+)\(([^()]*)\)")


def load_statements() -> dict[str, str]:
    """One self-contained statement per job that has an exact result."""
    return {
        path.stem: expand_macros(path.read_text())
        for path in sorted(_SQL_DIR.glob("*.sql"))
    }


def expand_macros(sql: str) -> str:
    """A statement with its shared parts written out."""
    return _MACRO_PATTERN.sub(lambda use: f"({_render_macro(*use.groups())})", sql)


def _render_macro(name: str, argument: str) -> str:
    if pack := _SHIPPED_PACKS.get(name):
        rows = ",\n".join(
            f"({', '.join(map(_sql_literal, asdict(rule).values()))})" for rule in pack
        )
        return f"FROM (VALUES {rows}) AS rules({', '.join(asdict(pack.rules[0]))})"
    return expand_macros(
        (_SQL_DIR / "shared" / f"{name}.sql").read_text().replace("$1", argument)
    )


def _sql_literal(value: object) -> str:
    if isinstance(value, tuple):
        return "[" + ", ".join(map(_sql_literal, value)) + "]"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return "NULL" if value is None else str(value)
