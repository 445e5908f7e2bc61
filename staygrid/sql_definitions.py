"""Reference SQL definitions of the queries, in DuckDB's dialect, used by the tests to compute expected results.

Each definition is in the ``sql`` folder next to the query's code and specifies the result, ignoring performance.
A ``{name}`` placeholder expands to the definition of that name or, if there is none, to the table or column name.
``{name input=other}`` expands to that definition with ``other`` substituted for ``input``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Set
from functools import cache
from pathlib import Path

_PLACEHOLDER = re.compile(r"\{([a-z_]+)((?:\s+[a-z_]+=[a-z_]+)*)\}")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def defined_names() -> Set[str]:
    return _files().keys()


def statement(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Render a definition as one SQL statement over the raw tables. ``overrides`` maps placeholder names to SQL."""
    overrides = overrides or {}

    def resolve_reference(reference: str, scope: Mapping[str, str]) -> str:
        if reference in scope:
            return scope[reference]
        return (
            f"(\n{statement(reference, scope)})" if reference in _files() else reference
        )

    def expand_placeholder(match: re.Match) -> str:
        bindings = (binding.split("=") for binding in match[2].split())
        return resolve_reference(
            match[1],
            {
                **overrides,
                **{old: resolve_reference(new, overrides) for old, new in bindings},
            },
        )

    return _PLACEHOLDER.sub(
        expand_placeholder, _files()[name].read_text(encoding="utf-8")
    )
