"""Parse CSV records into fields and serialise fields as CSV records.

``from_csv`` binds a fixed schema by position, but each feed has its own column order and may add
any number of extra columns. An array of fields can instead be indexed using each file's header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    replace,
    when,
)

# Quoting can only begin at the start of a field. Text after the closing quote stays in the field.
_FIELD_PATTERN = r', *+((?:"(?:[^"]++|"")*+")?+[^,]*+)'
_QUOTED_FIELD_PATTERN = r'(?s)\A"((?:[^"]++|"")*+)"(.*)'


def split_record(col_name: str) -> Column:
    """Split a CSV record into an array of unquoted fields, skipping spaces before each field."""
    unquoted = f"""
        replace(regexp_extract(field, r'{_QUOTED_FIELD_PATTERN}', 1), '""', '"')
        || regexp_extract(field, r'{_QUOTED_FIELD_PATTERN}', 2)
    """
    return expr(f"""
        CASE WHEN contains({col_name}, '"')
             THEN transform(regexp_extract_all(',' || {col_name}, r'{_FIELD_PATTERN}', 1),
                            field -> if(startswith(field, '"'), {unquoted}, field))
             WHEN contains({col_name}, ' ') THEN split(ltrim({col_name}), ', *+')
             ELSE split({col_name}, ',')
        END
    """)


def join_record(*col_names: str) -> Column:
    """Serialise columns as a CSV line, the inverse of ``split_record``. Null becomes empty."""

    def format_field(col_name: str) -> Column:
        text = col(col_name).cast("string")
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        needs_quotes = text.startswith(" ")
        for char in '",\r\n':
            needs_quotes |= text.contains(char)
        return when(needs_quotes, quoted).otherwise(coalesce(text, lit("")))

    return concat(concat_ws(",", *map(format_field, col_names)), lit("\n"))
