"""Reference SQL for the expected output of some jobs, written against views named after the input tables.

The statements use the DuckDB dialect. They serve as specifications and test oracles; no job executes them.
"""

from __future__ import annotations

from importlib.resources import files


def load_statements() -> dict[str, str]:
    """Load the SQL statements, keyed by job name."""
    file_names = sorted(
        file.name for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return {
        name.removesuffix(".sql"): (files(__name__) / name).read_text(encoding="utf-8")
        for name in file_names
    }
