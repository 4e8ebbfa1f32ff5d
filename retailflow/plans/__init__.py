"""Builders of the retail data products and the queries over them."""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"@([a-z0-9_]+)@")


def reference_sql(name: str) -> str:
    """SQL text (DuckDB dialect) stating what the job ``name`` returns.

    The statements read the input tables as views under their own names and are
    used by the test suite as an independent computation of each result. A token
    ``@other@`` stands for the statement of ``other`` as a parenthesized subquery.
    """
    text = resources.files("retailflow.plans").joinpath("sql", f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + reference_sql(m.group(1)) + ")", text).strip()


def reference_sql_names() -> list[str]:
    folder = resources.files("retailflow.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
