"""Reference SQL implementations of the queries.

Each package stores them in its ``sql`` folder, written in DuckDB's dialect against the source tables. They share
no code with the Spark jobs, so tests can use them to cross-check results. A first line of the form
``-- uses: a, b`` declares other statements that the file references as tables.
"""

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_DIRECTIVE = "-- uses:"


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_SQL_FILES)


def load_statement(name: str) -> str:
    """Load the named SQL statement with its dependencies inlined."""
    return with_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def with_dependencies(sql: str) -> str:
    """Prepend the statements that ``sql`` depends on as common table expressions."""
    first_line, _, body = sql.partition("\n")
    if not first_line.startswith(_USES_DIRECTIVE):
        return sql
    dependencies = [
        name.strip() for name in first_line.removeprefix(_USES_DIRECTIVE).split(",")
    ]
    ctes = ",\n".join(f"{name} AS (\n{load_statement(name)})" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"
