"""Test the full pipeline on injected junk and duplicates, and individual stages on edge cases."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    count_rows_by,
    documents,
    generate_zipf_text,
)
from transitloom.llm.queries import default_tokenizer_path
from transitloom.llm.tokenizing import decode


def write_corpus(spark, folder, rows: list[tuple], trusted_ids: range) -> str:
    documents(spark, rows, "lang", "source").write.parquet(
        str(folder / "documents.parquet")
    )
    labels_df = spark.createDataFrame(
        [(doc_id, 1) for doc_id in trusted_ids], "doc_id long, quality int"
    )
    labels_df.coalesce(1).write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def test_drops_junk_and_duplicates_and_upsamples_small_source(spark, tmp_path):
    rng = Random(0)
    texts = [generate_zipf_text(rng, 150) for _ in range(120)]
    texts += [
        generate_zipf_text(rng, 150, "junk"),
        texts[100] + "\n",
        texts[101] + " w1 w2",
        None,
    ]
    rows = [
        (i, text, "en", "large" if i < 100 else "small") for i, text in enumerate(texts)
    ]
    encoded_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, range(80))
    )

    doc_counts = count_rows_by(
        decode(encoded_df, default_tokenizer_path()), "doc_id", "text"
    )
    assert all(texts[doc_id] == text for doc_id, text in doc_counts)
    small_source_counts = {
        doc_id: count for (doc_id, _), count in doc_counts.items() if doc_id >= 100
    }
    assert small_source_counts.keys() == {*range(101, 120), 121} and set(
        small_source_counts.values()
    ) <= {2, 3}
    assert 118 <= doc_counts.total() <= 120


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], range(0))
    ).isEmpty()


@pytest.mark.parametrize(
    ("name", "dropped"), [("quality", {9001, 9002, 9003}), ("near_duplicates", set())]
)
def test_filter_stage_deduplicates_identical_rows_and_preserves_schema(
    spark, tmp_path, name, dropped
):
    folder = write_corpus(
        spark, tmp_path, [(*row, None, None) for row in EDGE_CASE_TEXTS], range(0)
    )
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert filtered_df.dtypes == docs.dtypes
    expected = Counter({row for row in EDGE_CASE_TEXTS if row[0] not in dropped})
    assert count_rows_by(filtered_df, "doc_id", "text") == expected
