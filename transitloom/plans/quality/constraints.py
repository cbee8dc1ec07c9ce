"""Integrity constraints that a feed must satisfy to be published, and the checks that enforce them.

Parquet does not enforce constraints, so each constraint type is a query that returns violations.
Violations are grouped by offending value, with a row count. All tables share one aggregation per
rule type, and duplicates are pre-aggregated before the shuffle, so hot keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, lit, shiftright

from transitloom.functions.layouts import column_names_by_table
from transitloom.functions.values import is_null_token, is_number, to_text
from transitloom.model import LOOKUPS, TABLES, Field, Kind, Table
from transitloom.operators.cleaning import cleaned_value
from transitloom.operators.joins import join_sparse, union_all
from transitloom.plans.quality.inputs import missing_inputs
from transitloom.policy import ValidationPolicy
from transitloom.sources.opening import RawSource, open_raw
from transitloom.sources.raw import RawFeeds
from transitloom.sources.warehouse import VIOLATIONS
from transitloom.storage.scratch import materialize
from transitloom.storage.store import publish_table

UNREADABLE = "unreadable"

_VIOLATION_COLUMNS = [
    "feed_id",
    "table_name",
    "rule",
    "column_names",
    "bad_value",
    "second_value",
    "n_rows",
]
_RULES_BY_COUNTER = {
    "n_not_null": "'not_null'",
    "n_primary_key": "'primary_key'",
    "n_domain": "'domain'",
    "n_foreign_key": "'foreign_key'",
    "n_raw_value": "'clock', 'integral'",
    "n_missing_input": f"'missing_input', '{UNREADABLE}'",
}


class _RowRule(NamedTuple):
    """A rule evaluated on a single raw row. ``is_broken`` and ``bad_value`` are SQL expressions."""

    name: str
    is_broken: str
    bad_value: str


_RuleFactory = Callable[[Field, ValidationPolicy], _RowRule | None]


def check_not_null(spark: SparkSession, source: RawSource) -> DataFrame:
    """Find required columns that are null after cleaning, including unparseable values."""
    return _find_row_violations(open_raw(spark, source), _not_null_rule).drop(
        "bad_value", "second_value"
    )


def check_primary_key(spark: SparkSession, source: RawSource) -> DataFrame:
    """Find duplicate primary keys within each feed, comparing cleaned values.

    Keys that contain a null never count as duplicates. ``second_value`` is the key's second column.
    """
    return _find_duplicate_keys(open_raw(spark, source))


def check_domain(spark: SparkSession, source: RawSource) -> DataFrame:
    """Find weekday flags and trip directions that are neither 0 nor 1. Nulls are allowed."""
    return _find_row_violations(open_raw(spark, source), _domain_rule).drop(
        "second_value"
    )


def check_foreign_keys(spark: SparkSession, source: RawSource) -> DataFrame:
    """Find foreign keys with no match in their parent or lookup table. Nulls are allowed."""
    raw = open_raw(spark, source)
    return (
        _find_foreign_key_violations(raw)
        .unionByName(_find_row_violations(raw, _lookup_code_rule))
        .drop("second_value")
    )


def check_raw_values(spark: SparkSession, source: RawSource) -> DataFrame:
    """Find values that block a load: times with a non-integer hour, fractions in integer fields."""
    return _find_row_violations(open_raw(spark, source), _raw_value_rule).drop(
        "second_value"
    )


def integrity_gate(
    spark: SparkSession, source: RawSource, output: str | None = None
) -> DataFrame:
    """Decide whether each feed can be published. Any violation rejects the whole feed.

    Publishes all violations to the ``violations`` table and returns totals per feed, excluding
    the violations that the policy tolerates.
    """
    raw = open_raw(spark, source)
    violations = publish_table(find_all_violations(raw), VIOLATIONS, output).filter(
        raw.policy.rejects()
    )
    totals = violations.groupBy("feed_id").agg(
        F.sum("n_rows").alias("n_violations"), *map(count_violations, _RULES_BY_COUNTER)
    )
    return (
        raw.deliveries.select("feed_id")
        .join(totals, "feed_id", "left")
        .fillna(0)
        .selectExpr(
            "feed_id",
            "n_violations = 0 AS accepted",
            "n_violations",
            *_RULES_BY_COUNTER,
        )
    )


def count_violations(counter: str) -> Column:
    """Sum the violating rows for ``counter``, a count column in the ``integrity_gate`` result."""
    return F.expr(
        f"sum(n_rows) FILTER (WHERE rule IN ({_RULES_BY_COUNTER[counter]})) AS {counter}"
    )


def find_constraint_violations(raw: RawFeeds) -> DataFrame:
    """Return the violations detectable in cleaned rows, skipping raw value and header checks."""
    row_violations = _find_row_violations(
        raw, _not_null_rule, _domain_rule, _lookup_code_rule
    )
    return union_all(
        [row_violations, _find_duplicate_keys(raw), _find_foreign_key_violations(raw)]
    )


def find_all_violations(raw: RawFeeds) -> DataFrame:
    """Return all violations. For an unreadable feed, only the read failure is reported."""
    violations = union_all(
        [
            _find_row_violations(
                raw, _not_null_rule, _domain_rule, _lookup_code_rule, _raw_value_rule
            ),
            _find_duplicate_keys(raw),
            _find_foreign_key_violations(raw),
            _as_violations(
                missing_inputs(raw),
                rule="'missing_input'",
                column_names="array_join(missing_clocks, ',')",
                bad_value="status",
                n_rows="1L",
            ),
        ]
    )
    if raw.failures is None:
        return violations
    failures = _as_violations(
        raw.failures, rule=f"'{UNREADABLE}'", bad_value="error", n_rows="1L"
    )
    return violations.join(raw.failures, "feed_id", "anti").unionByName(failures)


def _not_null_rule(field: Field, policy: ValidationPolicy) -> _RowRule | None:
    if not field.mandatory:
        return None
    return _RowRule("not_null", f"{cleaned_value(field, policy)} IS NULL", "NULL")


def _domain_rule(field: Field, policy: ValidationPolicy) -> _RowRule | None:
    return _allowed_values_rule("domain", cleaned_value(field, policy), field.allowed)


def _lookup_code_rule(field: Field, policy: ValidationPolicy) -> _RowRule | None:
    return _allowed_values_rule(
        "foreign_key", cleaned_value(field, policy), LOOKUPS.get(field.parent, ())
    )


def _allowed_values_rule(
    name: str, value_sql: str, allowed: Iterable[int]
) -> _RowRule | None:
    codes = ", ".join(map(str, allowed))
    return _RowRule(name, f"{value_sql} NOT IN ({codes})", value_sql) if codes else None


def _raw_value_rule(field: Field, policy: ValidationPolicy) -> _RowRule | None:
    is_cleaned_null = f"{cleaned_value(field, policy)} IS NULL"
    if field.kind is Kind.CLOCK:
        is_blank = is_null_token(field.name, policy.null_tokens)
        return _RowRule("clock", f"{is_cleaned_null} AND NOT {is_blank}", field.name)
    if field.kind is Kind.INTEGER:
        return _RowRule(
            "integral", f"{is_cleaned_null} AND {is_number(field.name)}", field.name
        )
    return None


def _find_row_violations(raw: RawFeeds, *rule_factories: _RuleFactory) -> DataFrame:
    """Evaluate the row-level rules in a single scan per table, skipping tables with no rules."""
    violation_dfs = []
    for table in TABLES.values():
        candidates = (
            (field, factory(field, raw.policy))
            for field in table.fields
            for factory in rule_factories
        )
        rules = [(field, rule) for field, rule in candidates if rule]
        if not rules:
            continue
        violation_structs = ", ".join(f"""CASE WHEN {rule.is_broken} THEN struct(
                '{table.name}' AS table_name, '{rule.name}' AS rule,
                '{field.name}' AS column_names, string({rule.bad_value}) AS bad_value
            ) END""" for field, rule in rules)
        read_table = (
            raw.reconciled if any(field.alias for field, _ in rules) else raw.table
        )
        has_violation = " OR ".join(f"({rule.is_broken})" for _, rule in rules)
        # A filter would be pushed below the join that selects the feeds, and so run on all feeds.
        violations_sql = (
            f"CASE WHEN {has_violation} THEN array({violation_structs}) END AS faults"
        )
        checked_df = read_table(table.name).selectExpr("feed_id", violations_sql)
        violation_dfs.append(checked_df.selectExpr("feed_id", "inline_outer(faults)"))
    return _as_violations(
        _count_rows(union_all(violation_dfs).filter("rule IS NOT NULL"))
    )


def _find_duplicate_keys(raw: RawFeeds) -> DataFrame:
    def select_keys(table: Table) -> DataFrame:
        first_column, second_column = (*table.key, "NULL")[:2]
        return _cleaned_values(raw, table, *table.key).selectExpr(
            "feed_id",
            "table_name",
            f"{first_column} AS bad_value",
            f"string({second_column}) AS second_value",
        )

    sequence_tables = [table for table in TABLES.values() if _has_sequence_key(table)]
    other_keys = union_all(
        select_keys(table) for table in TABLES.values() if not _has_sequence_key(table)
    )
    duplicates = (
        _count_rows(other_keys)
        .unionByName(_count_duplicate_sequence_candidates(raw, sequence_tables))
        .filter("n_rows > 1")
    )
    key_names = array_join(column_names_by_table(lambda table: table.key), ",")
    return _as_violations(
        duplicates.withColumn("column_names", key_names), rule="'primary_key'"
    )


def _has_sequence_key(table: Table) -> bool:
    """Return whether the key is an ID plus a sequence number, as in stop times and shapes."""
    return any(
        field.name in table.key[1:] and field.kind is Kind.INTEGER
        for field in table.fields
    )


def _count_duplicate_sequence_candidates(
    raw: RawFeeds, tables: list[Table]
) -> DataFrame:
    """Count rows per key, only for trips and shapes that contain a duplicate sequence number.

    Nearly all keys are unique, so counting every key would need state as large as the table.
    Instead, each block of 64 consecutive sequence numbers is aggregated into a 64-bit bitmap.
    A block contains a duplicate if and only if it has more rows than set bits.
    """

    def select_keys(table: Table) -> DataFrame:
        cleaned_exprs = {
            field.name: cleaned_value(field, raw.policy) for field in table.fields
        }
        id_sql, sequence_sql = (cleaned_exprs[name] for name in table.key)
        select_exprs = (
            f"'{table.name}' AS table_name",
            f"{id_sql} AS bad_value",
            f"{sequence_sql} AS number",
        )
        return raw.table(table.name).selectExpr("feed_id", *select_exprs)

    keys_df = union_all(map(select_keys, tables))
    entity_key = ["feed_id", "table_name", "bad_value"]
    n_keys = "count(if(bad_value IS NULL, NULL, number))"
    n_distinct = "bit_count(bit_or(shiftleft(1L, int(number & 63))))"
    blocks = keys_df.groupBy(*entity_key, shiftright("number", 6)).agg(
        F.expr(f"{n_keys} > {n_distinct} AS has_repeats")
    )
    candidates = materialize(
        blocks.filter("has_repeats").select(*entity_key).distinct()
    )
    return (
        join_sparse(keys_df, candidates, entity_key, "semi")
        .groupBy(*entity_key, "number")
        .agg(count("number").alias("n_rows"))
        .selectExpr(*entity_key, "string(number) AS second_value", "n_rows")
    )


def _find_foreign_key_violations(raw: RawFeeds) -> DataFrame:
    foreign_keys = {
        table: fields
        for table in TABLES.values()
        if (fields := [field for field in table.fields if field.parent in TABLES])
    }
    references = union_all(
        _count_references(raw, table, fields) for table, fields in foreign_keys.items()
    )
    parents = dict.fromkeys(
        TABLES[field.parent] for fields in foreign_keys.values() for field in fields
    )
    join_key = ["feed_id", "parent", "bad_value"]
    parent_keys = union_all(
        _cleaned_values(raw, parent, *parent.key).toDF(*join_key) for parent in parents
    )
    # Use a left join, because an anti-join would be pushed into every branch of the union.
    joined_df = references.join(
        _count_rows(parent_keys).toDF(*join_key, "n_parents"), join_key, "left"
    )
    return _as_violations(joined_df.filter("n_parents IS NULL"), rule="'foreign_key'")


def _count_references(raw: RawFeeds, table: Table, fields: list[Field]) -> DataFrame:
    """Count the rows (``n_rows``) for each non-null foreign key value in a single table scan.

    Raw values are aggregated first, so that only distinct values are cleaned and labelled.
    """
    stack_args = ", ".join(
        f"{index}, {field.name}" for index, field in enumerate(fields)
    )
    stack_sql = f"stack({len(fields)}, {stack_args}) AS (place, text)"
    counts = _count_rows(raw.table(table.name).selectExpr("feed_id", stack_sql))
    return counts.select(
        "feed_id",
        lit(table.name).alias("table_name"),
        lit([field.name for field in fields])[col("place")].alias("column_names"),
        lit([field.parent for field in fields])[col("place")].alias("parent"),
        # Referencing n_rows stops the optimizer from pushing the null filter below the aggregation.
        F.expr(
            f"if(n_rows > 0, {to_text('text', raw.policy.null_tokens)}, NULL) AS bad_value"
        ),
        "n_rows",
    ).filter("bad_value IS NOT NULL")


def _cleaned_values(raw: RawFeeds, table: Table, *columns: str) -> DataFrame:
    """Select ``feed_id``, ``table_name`` and the cleaned ``columns``, dropping rows with nulls."""
    fields = (field for field in table.fields if field.name in columns)
    cleaned_exprs = (
        f"{cleaned_value(field, raw.policy)} AS {field.name}" for field in fields
    )
    df = raw.table(table.name).selectExpr(
        "feed_id", f"'{table.name}' AS table_name", *cleaned_exprs
    )
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def _as_violations(df: DataFrame, **overrides: str) -> DataFrame:
    """Project to the violations schema, using SQL ``overrides``, then existing columns, then null."""
    existing_columns = set(df.columns)
    exprs = {
        name: name if name in existing_columns else "string(NULL)"
        for name in _VIOLATION_COLUMNS
    } | overrides
    return df.selectExpr(*(f"{expr} AS {name}" for name, expr in exprs.items()))


def _count_rows(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias("n_rows"))
