"""Reference DuckDB SQL for the jobs. The tests compare each job's output with its reference query.

Each file holds one query, which may reference the input tables and other files by name. A first line of the form
``-- NAME = FILE`` binds the placeholder table ``NAME``, used by the query's dependencies, to ``FILE``.
"""

import re
from importlib.resources import files


def load_query(name: str) -> str:
    """Return the query in ``<name>.sql`` as a self-contained statement."""
    return with_dependencies(f"SELECT * FROM {name}")


def with_dependencies(query: str) -> str:
    """Prepend the SQL files that ``query`` depends on, directly or transitively, as CTEs."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str, current_name: str) -> None:
        if binding := re.match(r"-- (\w+) = (\w+)\n", sql):
            collect_ctes(f"FROM {binding[2]}", current_name)
            ctes[binding[1]] = f"FROM {binding[2]}\n"
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            sql_file = files(__name__) / f"{name}.sql"
            if name != current_name and name not in ctes and sql_file.is_file():
                body = sql_file.read_text(encoding="utf-8")
                collect_ctes(body, name)
                ctes[name] = body

    collect_ctes(query, "")
    cte_sql = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {cte_sql}\n{query}" if ctes else query
