"""Reference SQL implementations of the queries, in DuckDB's dialect, for use in tests.

Each package keeps them in its ``sql`` folder, one ``SELECT`` per file. They favour clarity over
scale. A file may reference another by name; :func:`build_standalone_sql` includes those as CTEs.
"""

import re
from pathlib import Path

_RELATION = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def find_sql_files(*extra_folders: Path) -> dict[str, Path]:
    """Map query names to SQL files, searching the library and ``extra_folders`` recursively."""
    roots = (Path(__file__).parent, *extra_folders)
    return {path.stem: path for root in roots for path in sorted(root.rglob("*.sql"))}


def build_standalone_sql(name: str, *extra_folders: Path) -> str:
    """Build a self-contained query over the raw tables, with its dependencies as CTEs."""
    files = find_sql_files(*extra_folders)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8").strip()
        for relation in _RELATION.findall(sql):
            if relation in files and relation not in ctes:
                add_cte(relation)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
