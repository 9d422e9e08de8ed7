"""Reference implementations of the queries in DuckDB SQL, over views of the input tables.

The statements favour simplicity over scalability, which makes them an independent check.
``{{name}}`` includes another statement as a subquery.
"""

import re
from importlib import resources


def expand_includes(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )


def load_statement(name: str) -> str:
    """Load the named SQL file and expand its includes."""
    return expand_includes(
        resources.files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
    )


def has_statement(name: str) -> bool:
    """Return whether the named query has a reference SQL file."""
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()
