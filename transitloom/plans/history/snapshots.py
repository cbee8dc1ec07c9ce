"""Track changes across each publisher's snapshots in chronological order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, isnull, lit, max_by, min_by, struct

from transitloom.functions.fingerprints import row_fingerprint
from transitloom.model import TABLES
from transitloom.operators.joins import SkewAwareLookup, union_all
from transitloom.operators.ordering import (
    GroupOrdering,
    next_non_null,
    find_oversized_groups,
    position,
    previous_non_null,
    running_sum,
)
from transitloom.storage.scratch import materialize
from transitloom.storage.store import publish_table
from transitloom.timetable.tables import TimetableSource, Timetable, open_timetable

_COMPARED_TABLES = ["routes", "stops", "trips", "stop_times"]
_CHANGE_TYPES = ("added", "removed", "changed", "unchanged")


def feed_diff(
    spark: SparkSession, source: TimetableSource, output: str | None = None
) -> DataFrame:
    """Count the changes between each snapshot of a publisher and the previous one.

    The keys that were added, removed or changed are published as the table ``changed_keys``.
    Cleaned rows are compared, so formatting differences such as hour padding are ignored.
    """
    timetable = open_timetable(spark, source, use_headers=True)
    snapshots, _ = _snapshot_chain(timetable)
    # Most keys are unchanged and only need counting, so null them out to aggregate them into one row.
    masked_keys = {
        col: expr(f"if(change = 'unchanged', NULL, {col})")
        for col in ("id", "sequence")
    }
    changes = materialize(
        _compare_keys(timetable, snapshots)
        .withColumns(masked_keys)
        .groupBy("feed_id", "table_name", "change", "id", "sequence")
        .count()
    )
    publish_table(
        changes.filter("change != 'unchanged'").drop("count"), "changed_keys", output
    )

    counts = changes.groupBy("feed_id", "table_name").agg(
        *(
            expr(f"sum(count) FILTER (WHERE change = '{change}') AS n_{change}")
            for change in _CHANGE_TYPES
        )
    )
    count_cols = [f"n_{change}" for change in _CHANGE_TYPES]
    return (
        snapshots.filter("previous_feed_id IS NOT NULL")
        .withColumn("table_name", explode(lit(_COMPARED_TABLES)))
        .join(counts, ["feed_id", "table_name"], "left")
        .fillna(0, count_cols)
        .select(
            "publisher_id", "feed_id", "previous_feed_id", "table_name", *count_cols
        )
    )


def stop_history(
    spark: SparkSession, source: TimetableSource, output: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of stop names and locations, and publish it as ``stop_history``.

    A version is valid until ``until_feed_id``, the first snapshot that changes or omits the stop.
    """
    timetable = open_timetable(spark, source)
    snapshots, oversized_publishers = _snapshot_chain(timetable)
    key_cols = ["publisher_id", "stop_id"]
    tracked_cols = ["stop_name", "stop_lat", "stop_lon"]
    stop_states = timetable.keyed("stops", *tracked_cols).withColumn(
        "state", struct(*tracked_cols)
    )

    snapshot_order = GroupOrdering(key_cols, ["snapshot_no"], oversized_publishers)
    with_previous = snapshot_order.scan(
        stop_states.join(snapshots, "feed_id"),
        seen=previous_non_null("struct(snapshot_no, state)"),
    )
    is_same_version = "seen.snapshot_no = snapshot_no - 1 AND seen.state <=> state"
    versions = (
        snapshot_order.scan(
            with_previous, version_no=running_sum(f"if({is_same_version}, 0L, 1L)")
        )
        .groupBy(*key_cols, "version_no")
        .agg(
            min_by("state", "snapshot_no").alias("state"),
            min_by("feed_id", "snapshot_no").alias("from_feed_id"),
            max_by("next_feed_id", "snapshot_no").alias("until_feed_id"),
        )
        .select(*key_cols, "version_no", "state.*", "from_feed_id", "until_feed_id")
        .withColumn("is_current", isnull("until_feed_id"))
    )
    return publish_table(versions, "stop_history", output)


def _snapshot_chain(timetable: Timetable) -> tuple[DataFrame, DataFrame | None]:
    """Add each feed's snapshot number and its previous and next feed IDs.

    Also returns the publishers that have too many snapshots for a single task.
    """
    oversized_publishers = find_oversized_groups(timetable.deliveries, "publisher_id")
    snapshots = GroupOrdering(
        ["publisher_id"], ["snapshot_at", "feed_id"], oversized_publishers
    ).scan(
        timetable.deliveries,
        snapshot_no=position(),
        previous_feed_id=previous_non_null("feed_id"),
        next_feed_id=next_non_null("feed_id"),
    )
    return (
        materialize(snapshots.drop("snapshot_at", "received_at")),
        oversized_publishers,
    )


def _compare_keys(timetable: Timetable, snapshots: DataFrame) -> DataFrame:
    """Classify the ``change`` of every key present in a feed or its predecessor.

    Each row's fingerprint is emitted as the new side of its own feed's diff and the old side of the
    next feed's. One aggregation then resolves duplicate keys and compares both sides, which avoids
    a large join.
    """

    def fingerprint_table(table_name: str) -> DataFrame:
        table = TABLES[table_name]
        id_expr, sequence_expr = (*table.key, "bigint(NULL)")[:2]
        return (
            timetable.cleaned(table_name)
            .filter(" AND ".join(f"{column} IS NOT NULL" for column in table.key))
            .withColumn("fingerprint", row_fingerprint(*table.value_columns))
            .selectExpr(
                "feed_id",
                f"'{table_name}' AS table_name",
                f"{id_expr} AS id",
                f"{sequence_expr} AS sequence",
                "fingerprint",
            )
        )

    def unique_fingerprint_sql(side: str) -> str:
        fingerprint = f"if(side = '{side}', fingerprint, NULL)"
        return f"if(min({fingerprint}) = max({fingerprint}), min({fingerprint}), NULL) AS {side}_row"

    comparable_feeds = snapshots.filter(
        "coalesce(previous_feed_id, next_feed_id) IS NOT NULL"
    )
    change_type = """
        CASE WHEN old_row IS NULL THEN 'added' WHEN new_row IS NULL THEN 'removed'
             WHEN old_row = new_row THEN 'unchanged' ELSE 'changed' END
    """
    return (
        SkewAwareLookup(comparable_feeds, "feed_id")
        .join(union_all(map(fingerprint_table, _COMPARED_TABLES)))
        .selectExpr(
            "stack(2, 'new', if(previous_feed_id IS NULL, NULL, feed_id),"
            "         'old', next_feed_id) AS (side, compared_in)",
            "table_name",
            "id",
            "sequence",
            "fingerprint",
        )
        .filter("compared_in IS NOT NULL")
        .groupBy(F.col("compared_in").alias("feed_id"), "table_name", "id", "sequence")
        .agg(expr(unique_fingerprint_sql("old")), expr(unique_fingerprint_sql("new")))
        .filter("coalesce(old_row, new_row) IS NOT NULL")
        .withColumn("change", expr(change_type))
    )
