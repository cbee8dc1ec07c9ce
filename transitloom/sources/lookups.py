"""The two static lookup tables shared by all feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from transitloom.model import LOOKUPS


def lookup_table(spark: SparkSession, name: str) -> DataFrame:
    """Build a lookup table with its stored schema: ``<name>_id`` and ``description``."""
    values_sql = ", ".join(
        f"({code}L, '{label}')" for code, label in LOOKUPS[name].items()
    )
    return spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS codes({name}_id, description)"
    ).coalesce(1)


def describe_code(name: str) -> Column:
    """Map the codes in column ``name`` to their labels in that lookup, or null if unknown."""
    when_clauses = " ".join(
        f"WHEN {code} THEN '{label}'" for code, label in LOOKUPS[name].items()
    )
    return expr(f"CASE {name} {when_clauses} END")
