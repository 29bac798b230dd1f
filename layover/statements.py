"""Reference implementations of the exact analyses in plain DuckDB SQL.

``NAME.sql`` is stored next to the code for analysis ``NAME``. The statements favour readability
over scalability and share no code with the Spark plans, so the tests cross-check the two.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_CTE_FILES = ("datasets.sql", "sources/archives.sql")


def list_statement_names() -> list[str]:
    """Return the sorted names of the analyses that have a SQL statement."""
    cte_paths = {_PACKAGE_DIR / file for file in _CTE_FILES}
    return sorted(
        path.stem for path in _PACKAGE_DIR.rglob("*.sql") if path not in cte_paths
    )


def load_statement(name: str) -> str:
    """Load the complete SQL for an analysis, which queries views named after the input tables."""
    (path,) = _PACKAGE_DIR.rglob(f"{name}.sql")
    return with_ctes(path.read_text(encoding="utf-8"))


def with_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as ``reports`` and ``road_rows``, to a query."""
    ctes = ",\n".join(
        (_PACKAGE_DIR / file).read_text(encoding="utf-8") for file in _CTE_FILES
    )
    return f"WITH\n{ctes}SELECT * FROM (\n{query})"
