"""Small test corpora and reference helpers shared across tests."""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Callable, Iterable
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support.comparison import assert_same_rows
from transitloom.specifications import load_specification

_ASCII_LOWERCASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row row_key doc node kept block salt count n_tokens score weight model a.b".split()

EDGE_CASE_TEXTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "one"),
    (9005, "Ünï code 🙂 \x00 ÀB İ"),
    (9006, "a row that is there twice"),
    (9006, "a row that is there twice"),
    (9007, "one id with a first text"),
    (9007, "the same id with quite another"),
    (None, "a text without an id"),
    (-1, "x" * 300_000),
    (9008, " ".join(f"long{i % 50_021}" for i in range(250_000))),
]


def words_of(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE))


def generate_zipf_text(rng: Random, n_words: int, prefix: str = "w") -> str:
    """Generate text with Zipf-like word frequencies, as in natural language."""
    return " ".join(f"{prefix}{int(3_000 ** rng.random())}" for _ in range(n_words))


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, extra string columns and conflicting columns."""
    schema = ", ".join(
        ["doc_id long", *(f"{name} string" for name in ("text", *extra_columns))]
    )
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), schema).coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with internal ones and that operators must ignore."""
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, create_map(lit("extra"), lit(1)))
    )


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each distinct combination of values in the given columns."""
    return Counter(map(tuple, df.select(*columns).collect()))


def assert_matches_reference_sql(
    spark: SparkSession, job: Callable, folder: str
) -> None:
    """Assert that the job returns the same rows as its reference SQL run in DuckDB."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
        )
        expected = pa.table(connection.sql(load_specification(job)))
    assert_same_rows(job(spark, folder).toArrow(), expected)
