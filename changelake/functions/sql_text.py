"""Helpers for building SQL expression strings.

Expressions generated from an entity's fields are written as SQL and passed to Spark in a single call.
Building them from ``Column`` objects would take several Py4J calls per operator.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping


def quote(text: str) -> str:
    """Quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_all(values: Iterable[str]) -> str:
    return ", ".join(map(quote, values))


def identifier(name: str) -> str:
    """Quote a column or field name with backticks so it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def constant(value: Mapping | list, sql_type: str) -> str:
    """Convert nested Python data to a SQL constant of the given type."""
    return f"from_json({quote(json.dumps(value))}, {quote(sql_type)})"


def exclude_known(array_expr: str, known: Iterable[str]) -> str:
    """Remove ``known`` values from a string array. Uses a map lookup, which is much faster than IN inside a lambda."""
    return f"filter({array_expr}, it -> {constant(dict.fromkeys(known, True), 'map<string,boolean>')}[it] IS NULL)"


def case_when(expr: str, branches: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a CASE expression that selects the branch whose string key equals ``expr``."""
    when_clauses = " ".join(
        f"WHEN {quote(key)} THEN {branch}" for key, branch in branches.items()
    )
    return f"CASE {expr} {when_clauses} ELSE {otherwise} END"


def named_struct(fields: Mapping[str, str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"{quote(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``. The value is evaluated once, however often it is referenced.

    Spark skips code generation for lambdas. Moving a rule's rare cases into one keeps the generated code for
    dozens of JSON fields small enough for the JVM to compile.
    """
    return f"transform(array({value}), {name} -> {body})[0]"
