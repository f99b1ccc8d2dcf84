"""Loads the DuckDB SQL equivalent of a query, for testing it against a second engine.

A ``.sql`` file declares its dependencies in a ``-- uses:`` line. A file that starts with
``-- A template`` is instead called like a function, with its arguments in ``{0}`` and ``{1}``.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_TEMPLATE_CALL_PATTERN = re.compile(r"\b(\w+)\(([^()]+)\)")


def build_equivalent_sql(name: str) -> str:
    """Return ``<name>.sql`` as one statement over a dataset's tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_files()[cte]})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return _TEMPLATE_CALL_PATTERN.sub(
        _expand_template, f"WITH {ctes}\nSELECT * FROM {name}"
    )


@cache
def _files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_DIRECTIVE_PATTERN.findall(_files()[name])
        for dep in line.split(", ")
    ]
    return [
        *(resolved for dep in direct_deps for resolved in _resolve_dependencies(dep)),
        name,
    ]


def _expand_template(call: re.Match) -> str:
    header, _, body = _files().get(call[1], "").partition("\n")
    if not header.startswith("-- A template"):
        return call[0]
    for index, argument in enumerate(call[2].split(", ")):
        body = body.replace(f"{{{index}}}", argument)
    return f"({_TEMPLATE_CALL_PATTERN.sub(_expand_template, body)})"
