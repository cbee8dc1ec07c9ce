"""Reference SQL that specifies each job's output, run in DuckDB over a landing folder's tables.

A job's specification is the ``<job>.sql`` file next to its module. It is written for clarity rather
than scale and shares no cleaning logic with the job, so tests can use it as an independent oracle.
Queries may use the views ``clean_<table>`` and ``keyed_<table>``, and those in
``timetable/views.sql``.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

from transitloom.functions.values import NULL_TOKENS
from transitloom.model import LOOKUPS, TABLES, Kind, Table

_IS_NULL_TOKEN = "{0} IN (" + ", ".join(f"'{token}'" for token in NULL_TOKENS) + ")"
_IS_NUMBER = (
    "regexp_full_match({0}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')"
)
_CLEANED_VALUE = {
    Kind.TEXT: f"CASE WHEN NOT {_IS_NULL_TOKEN} THEN {{0}} END",
    Kind.REAL: f"""
        CASE WHEN {_IS_NUMBER} AND isfinite(try_cast({{0}} AS DOUBLE))
             THEN try_cast({{0}} AS DOUBLE) END""",
    Kind.INTEGER: f"""
        CASE WHEN {_IS_NUMBER} AND try_cast({{0}} AS DOUBLE) % 1 = 0
             THEN try_cast(trim({{0}}) AS BIGINT) END""",
    Kind.CLOCK: f"""
        CASE WHEN {_IS_NULL_TOKEN} THEN NULL
             WHEN len(string_split({{0}}, ':')) != 3 THEN {{0}}
             WHEN regexp_matches({{0}}, '^ *[+-]?[0-9]+ *:')
             THEN printf('%02d', trim(split_part({{0}}, ':', 1))::BIGINT)
                  || substr({{0}}, strpos({{0}}, ':')) END""",
}

_VIEW_PATTERN = re.compile(r"^CREATE VIEW (\w+) AS\n(.*?);$", re.MULTILINE | re.DOTALL)
_USES_HEADERS_MARKER = "-- Uses the headers to repair mislabelled columns."


def has_specification(job: Callable) -> bool:
    """Return whether the job has a SQL specification file."""
    return _specification_file(job).is_file()


def load_specification(job: Callable) -> str:
    """Load the job's SQL specification as a self-contained query."""
    return with_views(_specification_file(job).read_text(encoding="utf-8"))


def with_views(query: str) -> str:
    """Make a query self-contained by prepending the views it depends on as CTEs."""
    views = dict(_load_views())
    views["text_stop_times"] = (
        "FROM repaired_stop_times"
        if _USES_HEADERS_MARKER in query
        else "FROM raw_stop_times"
    )
    required_views: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if name in views and name not in required_views:
                resolve_dependencies(views[name])
                required_views[name] = views[name]

    resolve_dependencies(query)
    if not required_views:
        return query
    ctes = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in required_views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _specification_file(job: Callable) -> Traversable:
    return files(job.__module__) / f"{job.__name__}.sql"


@cache
def _load_views() -> dict[str, str]:
    views_file = files("transitloom.timetable") / "views.sql"
    views = dict(_VIEW_PATTERN.findall(views_file.read_text(encoding="utf-8")))
    for name, codes in LOOKUPS.items():
        values_sql = ", ".join(
            f"({code}::BIGINT, '{label}')" for code, label in codes.items()
        )
        views[f"{name}_lookup"] = (
            f"FROM (VALUES {values_sql}) AS codes(code, description)"
        )
    for table in TABLES.values():
        views |= _build_table_views(table)
    views["cells"] = "\nUNION ALL\n".join(f"FROM cells_{name}" for name in TABLES)
    views["table_rows"] = "\nUNION ALL\n".join(
        f"SELECT feed_id, '{name}' AS table_name FROM raw_{name}" for name in TABLES
    )
    tables_sql = ", ".join(
        f"('{t.name}', {t.required}, {t.columns})" for t in TABLES.values()
    )
    views["input_tables"] = (
        f"FROM (VALUES {tables_sql}) AS model(table_name, required, stored)"
    )
    return views


def _build_table_views(table: Table) -> dict[str, str]:
    """Build a table's ``text``, ``clean``, ``keyed`` and ``cells`` (one row per value) views."""
    name = table.name
    key_columns = ", ".join(table.key)
    clean_exprs = {
        field: _CLEANED_VALUE[field.kind].format(field.name) for field in table.fields
    }
    select_list = ",\n".join(
        f"{expr} AS {field.name}" for field, expr in clean_exprs.items()
    )
    cell_queries = (
        f"""SELECT feed_id, '{name}' AS table_name, '{field.name}' AS column_name,
                   '{field.kind.value}' AS kind, {field.mandatory} AS mandatory,
                   {field.name} AS raw_value, ({expr})::VARCHAR AS cleaned_value,
                   {_IS_NULL_TOKEN.format(field.name)} AS is_token,
                   {_IS_NUMBER.format(field.name)} AS is_number
            FROM text_{name}""" for field, expr in clean_exprs.items()
    )
    return {
        f"text_{name}": f"FROM raw_{name}",
        f"clean_{name}": f"SELECT feed_id,\n{select_list}\nFROM text_{name}",
        f"keyed_{name}": f"""
            FROM (SELECT DISTINCT * FROM clean_{name})
            WHERE {" AND ".join(f"{column} IS NOT NULL" for column in table.key)}
            QUALIFY count(*) OVER (PARTITION BY feed_id, {key_columns}) = 1""",
        f"cells_{name}": "\nUNION ALL\n".join(cell_queries),
    }
