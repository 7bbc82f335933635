"""DuckDB reference implementations of the queries, used to verify the Spark code independently.

Each file is one statement over views named after the input tables. A ``-- uses: a, b`` line
declares the other files it depends on. ``$fields`` expands to the 20 listing fields in order, and
``$fills`` to the expressions that fill missing values during cleaning.
"""

import re
from importlib.resources import files

from doorstep.schema import FIELD_NAMES

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)

_FILLS = """
    coalesce(fireplace, false)::INT AS fireplace,
    coalesce(garden, false)::INT AS garden,
    coalesce(terrace, false)::INT AS terrace,
    coalesce(furnished, false)::INT AS furnished,
    coalesce(swimmingpool, false)::INT AS swimmingpool,
    coalesce(frontages, 0) AS frontages,
    coalesce(garden_surface, 0) AS garden_surface,
    coalesce(terrace_surface, 0) AS terrace_surface,
    coalesce(cadastral_income, 0) AS cadastral_income,
    coalesce(plot_surface, 0) AS plot_surface,
    coalesce(kitchen, 'NO_INFO') AS kitchen,
    coalesce(state_of_building, 'NO_INFO') AS state_of_building
"""


def has_sql(query_name: str) -> bool:
    """Return whether the query has reference SQL. Approximate and model queries do not."""
    return files(__name__).joinpath(f"{query_name}.sql").is_file()


def duckdb_sql(query_name: str) -> str:
    """Build a self-contained statement for the query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _collect_sql_steps(query_name).items()
    )
    statement = f"WITH {ctes}\nSELECT * FROM {query_name}"
    return statement.replace("$fields", ", ".join(FIELD_NAMES)).replace(
        "$fills", _FILLS
    )


def _collect_sql_steps(query_name: str) -> dict[str, str]:
    """Return the SQL of a query and its transitive dependencies, in dependency order."""
    sql = files(__name__).joinpath(f"{query_name}.sql").read_text(encoding="utf-8")
    steps: dict[str, str] = {}
    for dependencies in _USES.findall(sql):
        for dependency in dependencies.split(", "):
            steps |= _collect_sql_steps(dependency)
    return steps | {query_name: sql}
