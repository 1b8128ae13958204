"""Reference SQL (DuckDB dialect) stating the expected result of the jobs.

Each ``sql/<job>.sql`` file is a query over the input tables, registered as views
under their names.  Shared steps (typed trades, silver trades, the scope, silver
holdings, company-day sentiment, task states) live in their own files; a statement
that names another file gets it prefixed as a common table expression.  These
statements are independent restatements used to test the Spark jobs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Shared steps, not jobs of their own.
SHARED = ["typed_trades", "silver_trades", "scope", "silver_holdings", "company_days", "task_states",
          "suite_results", "resolved_positions", "stock_positions"]


@cache
def _names() -> tuple[str, ...]:
    return tuple(sorted(p.stem for p in SQL_DIR.glob("*.sql")))


@cache
def _body(name: str) -> str:
    lines = (SQL_DIR / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.lstrip().startswith("--")).strip()


def _references(name: str) -> list[str]:
    words = set(re.findall(r"[A-Za-z_][A-Za-z0-9_]*", _body(name)))
    return [n for n in _names() if n in words and n != name]


def statement(name: str) -> str:
    """The full DuckDB statement for one job, with the steps it uses prefixed."""
    order: list[str] = []
    active: set[str] = set()

    def visit(n: str) -> None:
        active.add(n)
        for dep in _references(n):
            if dep not in order and dep not in active:
                visit(dep)
        active.discard(n)
        order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_body(n)}\n)" for n in order if n != name]
    if not ctes:
        return _body(name)
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{_body(name)}\n)"


def job_names() -> list[str]:
    return [n for n in _names() if n not in SHARED]


def reference_sql() -> dict[str, str]:
    return {n: statement(n) for n in job_names()}
