"""Profile the effect of cleaning on raw values, so that none is silently changed or lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import StringType, StructField, StructType

from transitloom.functions.values import (
    is_null_token,
    zero_pad_time,
    to_integer,
    to_real,
)
from transitloom.model import TABLES, Field, Kind, Table
from transitloom.operators.cleaning import align_columns, cleaned_value, uses_alias
from transitloom.operators.joins import union_all
from transitloom.policy import ValidationPolicy
from transitloom.sources.opening import RawSource, open_raw
from transitloom.sources.raw import RawFeeds

_COLUMN_KEY = ["feed_id", "table_name", "column_name"]
_NULL, _TOKEN, _UNPARSED, _PADDED = range(4)
_COUNTERS = {
    _NULL: "n_null",
    _TOKEN: "n_tokens",
    _UNPARSED: "n_unparsed",
    _PADDED: "n_padded",
}


def cleaning_profile(spark: SparkSession, source: RawSource) -> DataFrame:
    """Count, per feed and column, the values that are null or rewritten after cleaning.

    ``n_null`` counts values that were already null, ``n_tokens`` null tokens, ``n_unparsed``
    unparseable values, and ``n_padded`` times whose hour was rewritten.
    """
    raw = open_raw(spark, source)
    policy = ValidationPolicy.of(spark)
    return union_all(
        _profile_table(raw.reconciled(table.name), table, policy)
        for table in TABLES.values()
    )


def null_token_usage(spark: SparkSession, source: RawSource) -> DataFrame:
    """Count occurrences of each null token, to spot false positives such as a stop named ``NA``."""
    values = _raw_values(open_raw(spark, source), *Kind)
    return _count_values(
        values.filter(
            is_null_token("raw_value", ValidationPolicy.of(spark).null_tokens)
        )
    )


def integer_rewrites(spark: SparkSession, source: RawSource) -> DataFrame:
    """List raw values in integer columns that are not plain integers, with their cleaned values."""
    return _find_rewritten_values(
        _raw_values(open_raw(spark, source), Kind.INTEGER), to_integer("raw_value")
    )


def clock_rewrites(spark: SparkSession, source: RawSource) -> DataFrame:
    """List the raw times that cleaning changes, with their cleaned values."""
    padded_sql = zero_pad_time("raw_value", ValidationPolicy.of(spark).null_tokens)
    return _find_rewritten_values(
        _raw_values(open_raw(spark, source), Kind.CLOCK), padded_sql
    )


def real_ranges(spark: SparkSession, source: RawSource) -> DataFrame:
    """Report the range of each floating-point column.

    No constraint checks these ranges, so incorrect units show up only here.
    """
    values = _raw_values(open_raw(spark, source), Kind.REAL)
    return (
        values.withColumn("value", expr(to_real("raw_value")))
        .groupBy(*_COLUMN_KEY)
        .agg(
            count("raw_value").alias("n_given"),
            count("value").alias("n_parsed"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def recovered_values(spark: SparkSession, source: RawSource) -> DataFrame:
    """Count the values recovered from mislabelled columns, which would otherwise be lost."""
    raw = open_raw(spark, source)

    def select_recovered_values(table: Table, field: Field) -> DataFrame:
        mislabelled_headers = raw.headers.filter(
            (col("table_name") == table.name) & uses_alias(field)
        )
        df = raw.reconciled(table.name).join(mislabelled_headers, "feed_id", "semi")
        return _unpivot(df, table, [field]).filter("raw_value IS NOT NULL")

    aliased_fields = [
        (table, field)
        for table in TABLES.values()
        for field in table.fields
        if field.alias
    ]
    return _count_values(
        union_all(
            select_recovered_values(table, field) for table, field in aliased_fields
        )
    )


def delivered_text(
    spark: SparkSession, source: RawSource, table: str = "stop_times"
) -> DataFrame:
    """Return a table's raw strings aligned to its stored columns, to compare with stored rows."""
    column_names = TABLES[table].schema.names
    string_schema = StructType(
        [StructField(name, StringType()) for name in column_names]
    )
    return align_columns(open_raw(spark, source).reconciled(table), string_schema)


def _profile_table(df: DataFrame, table: Table, policy: ValidationPolicy) -> DataFrame:
    def build_counts_sql(name: str) -> str:
        count_exprs = (
            f"count_if({name} = {code}) AS {counter}"
            for code, counter in _COUNTERS.items()
        )
        return f"struct('{name}' AS column_name, count(*) AS n_rows, {', '.join(count_exprs)})"

    outcome_exprs = (
        f"{_cleaning_outcome_sql(field, policy)} AS {field.name}"
        for field in table.fields
    )
    return (
        df.selectExpr("feed_id", *outcome_exprs)
        .groupBy("feed_id")
        .agg(
            expr(
                f"array({', '.join(map(build_counts_sql, table.columns))}) AS profiles"
            )
        )
        .selectExpr("feed_id", f"'{table.name}' AS table_name", "inline(profiles)")
    )


def _cleaning_outcome_sql(field: Field, policy: ValidationPolicy) -> str:
    """Build SQL that maps a raw value to its ``_COUNTERS`` code, or null if none applies."""
    cleaned_sql = cleaned_value(field, policy)
    conditions = {
        _NULL: f"{field.name} IS NULL",
        _TOKEN: is_null_token(field.name, policy.null_tokens),
    }
    if field.kind is not Kind.TEXT:
        conditions[_UNPARSED] = f"{cleaned_sql} IS NULL"
    if field.kind is Kind.CLOCK:
        conditions[_PADDED] = f"{cleaned_sql} != {field.name}"
    return f"CASE {' '.join(f'WHEN {condition} THEN {code}' for code, condition in conditions.items())} END"


def _raw_values(raw: RawFeeds, *kinds: Kind) -> DataFrame:
    """Unpivot all columns of the given kinds into one row per raw value."""
    return union_all(
        _unpivot(raw.reconciled(name), table, fields)
        for name, table in TABLES.items()
        if (fields := table.fields_of(*kinds))
    )


def _unpivot(df: DataFrame, table: Table, fields: list[Field]) -> DataFrame:
    values = df.unpivot(
        "feed_id", [field.name for field in fields], "column_name", "raw_value"
    )
    return values.withColumn("table_name", lit(table.name))


def _count_values(values: DataFrame) -> DataFrame:
    return values.groupBy(*_COLUMN_KEY, "raw_value").agg(count("*").alias("n_rows"))


def _find_rewritten_values(values: DataFrame, cleaned_sql: str) -> DataFrame:
    return (
        _count_values(values)
        .selectExpr(
            *_COLUMN_KEY, "raw_value", f"{cleaned_sql} AS cleaned_value", "n_rows"
        )
        .filter("raw_value IS DISTINCT FROM string(cleaned_value)")
    )
