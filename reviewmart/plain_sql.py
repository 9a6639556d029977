"""Reference implementations of the queries in plain DuckDB SQL.

The statements live in ``sql`` folders next to the Spark code and are not written to scale: they use global
windows, row-level joins and all-pairs comparisons. The tests compare each query with its reference statement.

A file declares its dependencies in lines of the form ``-- uses: a, b``. With ``a as t``,
subsequent files read the result of ``a`` in place of the input table ``t``.
"""

import re
from pathlib import Path

STATEMENTS = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_statement(name: str) -> str:
    """Return the named statement with its dependencies inlined as CTEs, ready to run on views of the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        statement_name, _, alias = reference.partition(" as ")
        sql = STATEMENTS[statement_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(alias or statement_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
