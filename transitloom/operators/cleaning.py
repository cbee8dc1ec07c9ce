"""Convert raw text tables to typed tables. Cleaning preserves every row and needs no shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, lit, struct
from pyspark.sql.types import StructType

from transitloom.functions.fingerprints import row_fingerprint
from transitloom.functions.values import zero_pad_time, to_integer, to_real, to_text
from transitloom.model import Field, Kind, Table
from transitloom.operators.joins import SkewAwareLookup
from transitloom.policy import ValidationPolicy


def align_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, filling missing ones with null and dropping extras.

    Column names are matched case-sensitively, like feed headers.
    """
    if df.schema == schema:
        return df
    existing_columns = set(df.columns)
    return df.select(
        *(
            (df[field.name] if field.name in existing_columns else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def reconcile_aliases(raw_df: DataFrame, table: Table, headers: DataFrame) -> DataFrame:
    """Fill a column from its alias for feeds whose header has the alias but not the correct name.

    The fallback depends on the header, not the values: a feed with both columns keeps its nulls.
    """
    for field in table.fields:
        if field.alias:
            aliased_headers = headers.filter(
                (col("table_name") == table.name) & uses_alias(field)
            )
            alias_flags = aliased_headers.selectExpr("feed_id", "true AS uses_alias")
            raw_df = (
                SkewAwareLookup(alias_flags, "feed_id")
                .join(raw_df, "left")
                .withColumn(
                    field.name, expr(f"if(uses_alias, {field.alias}, {field.name})")
                )
                .drop("uses_alias")
            )
    return raw_df


def uses_alias(field: Field) -> Column:
    """Return whether the ``header`` column contains the field's alias but not its name."""
    has_alias, has_name = (
        array_position("header", name) > 0 for name in (field.alias, field.name)
    )
    return has_alias & ~has_name


def cleaned_value(field: Field, policy: ValidationPolicy) -> str:
    """Return the SQL expression that converts a raw column to its typed value."""
    if field.kind is Kind.INTEGER:
        return to_integer(field.name)
    if field.kind is Kind.REAL:
        return to_real(field.name)
    if field.kind is Kind.CLOCK:
        return zero_pad_time(field.name, policy.null_tokens)
    return to_text(field.name, policy.null_tokens)


def clean_table(
    raw_df: DataFrame, table: Table, policy: ValidationPolicy | None = None
) -> DataFrame:
    """Clean and cast the table's stored columns. Supports batch and streaming DataFrames."""
    policy = policy or ValidationPolicy.of(raw_df.sparkSession)
    select_exprs = (
        f"{cleaned_value(field, policy)} AS {field.name}" for field in table.fields
    )
    return raw_df.selectExpr("feed_id", *select_exprs)


def deduplicate_by_key(
    df: DataFrame,
    table: Table,
    columns: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate identical cleaned rows and drop all rows of keys with conflicting values.

    Args:
        df: All stored columns of the table, plus any derived ones. Keys must be non-null.
        columns: The non-key columns to return. The other stored columns are still checked for
            conflicts, but are shuffled only as an eight-byte fingerprint.
        partition_by: A key prefix that the caller groups by next, so that both steps share one
            shuffle. Its groups must be known to fit in a task. If omitted, duplicates are combined
            map-side before the shuffle, so any number of them is safe.
    """
    key_columns = ["feed_id", *table.key]
    # Packing into one struct keeps the shuffle identical for all consumers, so they can reuse it.
    packed = df.select(
        *key_columns,
        struct(*columns).alias("kept"),
        row_fingerprint(*table.value_columns).alias("fingerprint"),
    )
    if partition_by:
        packed = packed.repartition(*partition_by)
    return (
        packed.groupBy(*key_columns)
        .agg(
            expr("first(kept) AS kept"),
            expr("min(fingerprint) = max(fingerprint) AS agree"),
        )
        .filter("agree")
        .select(*key_columns, "kept.*")
    )
