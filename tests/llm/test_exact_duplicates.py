"""Test streaming deduplication against an in-memory batch reference."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    count_rows_by,
    documents,
)
from transitloom.llm.corpus import ASCII_WHITESPACE
from transitloom.llm.exact_duplicates import (
    read_dedup_decisions,
    drop_exact_duplicates,
    start_deduplication_stream,
)
from transitloom.llm.queries import exact_duplicate_groups
from transitloom.storage.store import Run, Store

COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def group_duplicates_in_memory(rows: list[tuple]) -> list[list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0] or 0)):
        groups[
            (row[1] or "").translate(dict.fromkeys(map(ord, ASCII_WHITESPACE)))
        ].append(row)
    return list(groups.values())


def expected_decisions(rows: list[tuple]) -> Counter:
    return Counter(
        (doc_id, group[0][0], len(group), rank == 0)
        for group in group_duplicates_in_memory(rows)
        for rank, (doc_id, _) in enumerate(group)
    )


def make_corpus() -> list[tuple]:
    rng = Random(0)
    texts = ["".join(rng.choices("ab \n ", k=rng.randrange(6))) for _ in range(1_500)]
    rows = [*enumerate(texts), *EDGE_CASE_TEXTS]
    return rng.sample(rows, len(rows))


def test_stream_handles_restarts_crashes_and_hash_collisions_without_data_loss(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path / "store"))
    rows = make_corpus()
    input_dir = tmp_path / "in box"
    input_dir.mkdir()

    def ingest_batch(filename: str, batch_rows: list[tuple]):
        pq.write_table(
            pa.table(list(zip(*batch_rows)), ["doc_id", "text"]), input_dir / filename
        )
        # Use a digest with only three values so that most matches are hash collisions.
        query = start_deduplication_stream(
            spark, str(input_dir), store, digest=lambda col: length(col) % 3
        )
        query.awaitTermination()
        return query.lastProgress

    progress = ingest_batch("first.parquet", rows[:500])
    assert any("rocksdb" in name for name in progress.stateOperators[0].customMetrics)
    assert count_rows_by(read_dedup_decisions(store), *COLUMNS) == expected_decisions(
        rows[:500]
    )

    def commit_and_fail(transaction, original_commit=Run.commit, **options):
        original_commit(transaction, **options)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Run, "commit", commit_and_fail)
        ingest_batch("second.parquet", rows[500:1_000])
    ingest_batch("third.parquet", rows[1_000:])
    assert count_rows_by(read_dedup_decisions(store), *COLUMNS) == expected_decisions(
        rows
    )


def test_deduplication_preserves_all_columns(spark):
    docs = documents(spark, make_corpus())
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert count_rows_by(deduplicated_df, "doc_id", "text") == Counter(
        group[0] for group in group_duplicates_in_memory(make_corpus())
    )


def test_sample_groups_match_reference_sql(spark, medium_sample):
    assert_matches_reference_sql(spark, exact_duplicate_groups, medium_sample)
