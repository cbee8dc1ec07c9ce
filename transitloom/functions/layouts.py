"""Schema metadata lookups for rows that have a ``table_name`` column."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from transitloom.model import TABLES, Table


def column_names_by_table(get_column_names: Callable[[Table], Sequence[str]]) -> Column:
    """Return an array of column names, looked up by the row's ``table_name``."""
    cases = " ".join(
        f"WHEN '{name}' THEN array({', '.join(map(repr, get_column_names(table)))})"
        for name, table in TABLES.items()
    )
    return expr(f"CASE table_name {cases} END")
