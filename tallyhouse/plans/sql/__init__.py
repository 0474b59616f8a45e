"""DuckDB SQL reference implementations of the exact queries, written against the input tables.

The statements favor obvious correctness over performance: they replay the ledger row by row and
use pairwise row comparisons freely. In the SQL templates, `$name` refers to the shared step `steps/name.sql`,
and `$name(a, b)` refers to that step with `$input` bound to `a` and `$second_input` bound to `b`.
"""

import re
from importlib import resources

_SQL_FILES = resources.files(__name__)
_INNERMOST_STEP_PATTERN = re.compile(r"\$(\w++)(?:\(([\w, ]+)\)|(?!\())")


def list_statement_names() -> list[str]:
    """Return the sorted names of queries that have a reference SQL statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_FILES.iterdir()
        if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a query's full SQL statement, including the steps it depends on as CTEs."""
    steps, body = resolve_steps_and_body(name)
    ctes = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in steps.items()
    )
    return f"WITH {ctes}\n{body}" if steps else body


def resolve_steps_and_body(name: str) -> tuple[dict[str, str], str]:
    """Return a query's steps, keyed by alias in dependency order, and the body that references them."""
    steps = {}

    def expand_step_refs(sql: str) -> str:
        while _INNERMOST_STEP_PATTERN.search(sql):
            sql = _INNERMOST_STEP_PATTERN.sub(register_step, sql)
        return sql

    def register_step(match: re.Match) -> str:
        inputs = re.findall(r"\w+", match[2] or "")
        alias = "_of_".join([f"{match[1]}_step", *inputs])
        if alias not in steps:
            sql = (_SQL_FILES / "steps" / f"{match[1]}.sql").read_text()
            for placeholder, input_name in zip(("$input", "$second_input"), inputs):
                sql = sql.replace(placeholder, input_name)
            steps[alias] = expand_step_refs(sql)
        return alias

    return steps, expand_step_refs((_SQL_FILES / f"{name}.sql").read_text())
