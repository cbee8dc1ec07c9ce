"""Clean and store individual tables without running integrity checks.

All rows are kept, including duplicates and rows that violate a constraint. Each load overwrites the
table of the same name in the store at ``output``, logs the number of rows written, records that
count with the version, and returns the rows read back from the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from transitloom.model import LOOKUPS, STORED_TABLES, TABLES
from transitloom.operators.joins import union_all
from transitloom.sources.lookups import lookup_table
from transitloom.sources.opening import RawSource, open_raw
from transitloom.sources.warehouse import FEED_STATUS
from transitloom.storage.store import Snapshot, Store, open_output, publish


def load_table(
    spark: SparkSession, source: RawSource, name: str, output: str | None = None
) -> DataFrame:
    """Clean and store the named input table."""
    store = _open_unchecked_store(spark, output, name)
    return publish(store, **{name: open_raw(spark, source).cleaned(name)}).read(name)


def load_agency(
    spark: SparkSession, source: RawSource, output: str | None = None
) -> DataFrame:
    """Clean and store the agencies."""
    return load_table(spark, source, "agency", output)


def load_routes(
    spark: SparkSession, source: RawSource, output: str | None = None
) -> DataFrame:
    """Clean and store the routes, with a numeric route type."""
    return load_table(spark, source, "routes", output)


def load_stops(
    spark: SparkSession, source: RawSource, output: str | None = None
) -> DataFrame:
    """Clean and store the stops. Coordinates are cast to numbers but not range-checked."""
    return load_table(spark, source, "stops", output)


def load_shapes(
    spark: SparkSession, source: RawSource, output: str | None = None
) -> DataFrame:
    """Clean and store the shape points that describe vehicle paths."""
    return load_table(spark, source, "shapes", output)


def load_calendar(
    spark: SparkSession, source: RawSource, output: str | None = None
) -> DataFrame:
    """Clean and store the weekly service patterns. Dates remain strings."""
    return load_table(spark, source, "calendar", output)


def load_calendar_dates(
    spark: SparkSession, source: RawSource, output: str | None = None
) -> DataFrame:
    """Clean and store the dates on which a service is added or removed."""
    return load_table(spark, source, "calendar_dates", output)


def load_trips(
    spark: SparkSession, source: RawSource, output: str | None = None
) -> DataFrame:
    """Clean and store the trips."""
    return load_table(spark, source, "trips", output)


def load_stop_times(
    spark: SparkSession, source: RawSource, output: str | None = None
) -> DataFrame:
    """Clean and store the stop times: zero-pad times, cast codes and fix the drop-off header."""
    return load_table(spark, source, "stop_times", output)


def load_frequencies(
    spark: SparkSession, source: RawSource, output: str | None = None
) -> DataFrame:
    """Clean and store the headway periods, with zero-padded times."""
    return load_table(spark, source, "frequencies", output)


def load_fare_attributes(
    spark: SparkSession, source: RawSource, output: str | None = None
) -> DataFrame:
    """Clean and store the fares, with numeric prices and transfer terms."""
    return load_table(spark, source, "fare_attributes", output)


def load_fare_rules(
    spark: SparkSession, source: RawSource, output: str | None = None
) -> DataFrame:
    """Clean and store the rules that map fares to routes and zones."""
    return load_table(spark, source, "fare_rules", output)


def load_unchecked(
    spark: SparkSession, source: RawSource, output: str | None = None
) -> DataFrame:
    """Store all 13 tables without validation, to debug rejected feeds. Return the row counts."""
    store = _open_unchecked_store(spark, output, "unchecked")
    snapshot = store_unchecked(store, open_raw(spark, source))
    counts = ", ".join(
        f"('{name}', {snapshot.n_rows(name)}L)" for name in sorted(STORED_TABLES)
    )
    return spark.sql(f"SELECT * FROM VALUES {counts} AS written(table_name, row_count)")


def store_unchecked(store: Store, raw: RawFeeds) -> Snapshot:
    """Publish all cleaned tables and both lookup tables."""
    tables = {name: raw.cleaned(name) for name in TABLES}
    return publish(store, **tables, **lookup_tables(store.spark))


def seed_lookups(
    spark: SparkSession, source: RawSource, output: str | None = None
) -> DataFrame:
    """Store both lookup tables and return the number of rows and feeds that use each code."""
    raw = open_raw(spark, source)
    snapshot = publish(open_output(spark, output, "lookups"), **lookup_tables(spark))
    codes = union_all(
        snapshot.read(name).selectExpr(
            f"'{name}' AS lookup_name", f"{name}_id AS code", "description"
        )
        for name in LOOKUPS
    )
    references = union_all(
        raw.cleaned(table.name).selectExpr(
            "feed_id", f"'{field.parent}' AS lookup_name", f"{field.name} AS code"
        )
        for table in TABLES.values()
        for field in table.fields
        if field.parent in LOOKUPS
    )
    usage = references.groupBy("lookup_name", "code").agg(
        count("*").alias("n_rows"), count_distinct("feed_id").alias("n_feeds")
    )
    return codes.join(usage, ["lookup_name", "code"], "left").fillna(
        0, ["n_rows", "n_feeds"]
    )


def lookup_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Return both lookup tables, keyed by name and ready to write."""
    return {name: lookup_table(spark, name) for name in LOOKUPS}


def _open_unchecked_store(
    spark: SparkSession, output: str | None, job_name: str
) -> Store:
    store = open_output(spark, output, job_name)
    if FEED_STATUS in store.snapshot():
        raise ValueError(
            f"{output} holds checked feeds, on whose constraints its readers rely"
        )
    return store
