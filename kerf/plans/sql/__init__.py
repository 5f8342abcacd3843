"""Reference DuckDB SQL for the queries, written for readability and used to validate the Spark plans.

The statements expect the input tables to be registered as views. In a template, `${name}` expands
to the query in `name.sql` or to a threshold value. `${name: part=other}` expands to that query with
its `part` placeholder overridden by another query or value.
"""

import re
from importlib.resources import files

THRESHOLDS = {"max_gap_s": "3", "max_axis_speed": "50", "min_run_s": "10"}
INCLUDE = re.compile(r"\$\{(\w+)(?:: (\w+)=(\w+))?\}")


def statement(name: str, **overrides: str) -> str:
    """Return the fully expanded SQL for the named query."""
    return expand_template(
        files(__package__).joinpath(f"{name}.sql").read_text("utf-8"), **overrides
    )


def expand_template(template: str, **overrides: str) -> str:
    """Recursively expand the query and threshold placeholders in a SQL template."""

    def expand_placeholder(match: re.Match) -> str:
        target, override_key, override_value = match.groups()
        target = {**THRESHOLDS, **overrides}.get(target, target)
        if target.isdigit():
            return target
        # A replacement query may reference the original, so drop its override to avoid infinite recursion.
        nested_overrides = {
            key: value for key, value in overrides.items() if value != target
        }
        if override_key:
            nested_overrides[override_key] = override_value
        return f"(\n{statement(target, **nested_overrides)})"

    return INCLUDE.sub(expand_placeholder, template)
