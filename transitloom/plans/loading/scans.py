"""Inspect feed archives without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from transitloom.model import TABLES
from transitloom.operators.joins import SkewAwareLookup, union_all
from transitloom.sources.archives import open_archives


def feed_archive_scan(spark: SparkSession, source: str) -> DataFrame:
    """List the tables in each archive, with their headers and row counts.

    An archive that is not a valid ZIP file, or has a table with invalid UTF-8 or an unterminated
    quote, yields a single row with the status ``unreadable`` and does not affect other archives.
    """
    member_struct = "struct(table_name, member_name, header, row_count)"
    # A feed has at most eleven archive members, so collect_list is bounded.
    feeds = (
        open_archives(spark, source)
        .members()
        .groupBy("feed_id")
        .agg(
            expr(
                f"if(count(error) = 0, collect_list({member_struct}), NULL) AS members"
            )
        )
    )
    return feeds.selectExpr(
        "feed_id",
        "if(members IS NULL, 'unreadable', 'ok') AS status",
        "inline_outer(members)",
    ).select("feed_id", "table_name", "status", "member_name", "header", "row_count")


def feed_csv_scan(spark: SparkSession, source: str) -> DataFrame:
    """Parse the tables of all readable archives into a common schema, using each file's header.

    ``field_values`` follows the column order of the raw table. Empty and missing fields are null;
    no other conversion is applied.
    """
    raw = open_archives(spark, source).unpack()
    records = union_all(
        raw.table(name).selectExpr(
            "feed_id",
            f"'{name}' AS table_name",
            f"array({', '.join(table.raw_columns)}) AS field_values",
        )
        for name, table in TABLES.items()
    )
    return SkewAwareLookup(raw.failures.select("feed_id"), "feed_id").join(
        records, "anti"
    )
