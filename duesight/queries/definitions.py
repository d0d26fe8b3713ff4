"""Reference SQL definitions of the queries, in the DuckDB dialect.

They favour ease of verification over performance and share no logic with the Spark jobs. Each file
lists its dependencies in a ``-- uses:`` header and may override the period with ``-- period:``.
"""

from __future__ import annotations

from importlib.resources import files

from duesight.functions.text import WHITE_SPACE
from duesight.operators.timeline import day_column
from duesight.queries.inputs import DEFAULT_REQUEST
from duesight.request import Period


def load_query_sql(name: str) -> str:
    """Load a query's reference SQL as a self-contained statement over the source tables."""
    return render_sql(_read(name))


def render_sql(sql: str) -> str:
    """Prepend the dependencies of ``sql`` as CTEs and substitute the placeholders."""
    ctes: dict[str, str] = {}
    _collect_ctes(sql, ctes)
    if ctes:
        clauses = ",\n".join(f"{name} AS (\n{body}\n)" for name, body in ctes.items())
        sql = f"WITH {clauses}\nSELECT * FROM (\n{sql}\n)"
    period = (
        Period.of(*dates)
        if (dates := _parse_header(sql, "period"))
        else DEFAULT_REQUEST.period
    )
    lines = (line for line in sql.splitlines() if not line.startswith("--"))
    return "\n".join(lines).format(
        start=f"DATE '{period.start}'",
        end=f"DATE '{period.end}'",
        days=", ".join(f"'{day_column(day)}'" for day in period.days),
        space=f"concat({', '.join(f'chr({ord(char)})' for char in WHITE_SPACE)})",
    )


def _read(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _parse_header(sql: str, field: str) -> list[str]:
    lines = (line for line in sql.splitlines() if line.startswith(f"-- {field}:"))
    return [token for line in lines for token in line.split()[2:]]


def _collect_ctes(sql: str, ctes: dict[str, str]) -> None:
    for name in _parse_header(sql, "uses"):
        if name in ctes:
            continue
        body = _read(name)
        if _parse_header(body, "period"):
            ctes[name] = render_sql(body)
        else:
            _collect_ctes(body, ctes)
            ctes[name] = body
