"""Test the operators' peak memory use and the memory they retain in long-lived workers."""

from __future__ import annotations

import re
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from transitloom.llm.near_duplicates import find_near_duplicates
from transitloom.llm.quality import classify_quality
from transitloom.llm.queries import default_tokenizer_path
from transitloom.llm.tasks import minhash, ngrams, pieces, questions
from transitloom.llm.tasks.arrays import mix64, pack_rows
from transitloom.llm.tasks.memory import release_memory
from transitloom.llm.tokenizing import load_codec


def make_unique_word_texts(n_texts: int) -> list[str]:
    """Generate synthetic texts of 500 words each, with every word unique across all texts."""
    return [
        " ".join(f"w{text_index}x{word_index}" for word_index in range(500))
        for text_index in range(n_texts)
    ]


def get_rss_mb() -> int:
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        // 1024
    )


def megabytes_left_by_encoding() -> int:
    codec = load_codec(default_tokenizer_path())
    batch = pa.record_batch({"doc_id": range(600), "text": make_unique_word_texts(600)})
    baseline_mb = get_rss_mb()
    assert sum(map(len, pieces.encode_texts([batch], codec, n_threads=2))) == 600
    return get_rss_mb() - baseline_mb


def test_worker_releases_memory_after_encoding():
    with ProcessPoolExecutor(1, get_context("spawn")) as executor:
        assert executor.submit(megabytes_left_by_encoding).result() < 50


def megabytes_left_by_weighing() -> tuple[int, int]:
    """Return RSS growth in MB after a shard's weight lookup and after aggregating the responses."""
    keys = mix64(np.arange(500_000, dtype=np.uint64)).reshape(50, -1)
    shard = pa.table(
        {"keys": pack_rows(keys), "weights": pack_rows(np.ones(keys.shape))}
    )
    header = pa.record_batch({"sum_0": [0.5]})
    serialized_header = (
        header.schema.serialize().to_pybytes() + header.serialize().to_pybytes()
    )
    routing_fields = {
        "shard": [0],
        "block": [0],
        "n_parts": [1],
        "header": [serialized_header],
    }
    requests = pa.table(
        routing_fields | {"keys": [np.sort(keys[0, :5]).tobytes()], "rows": [bytes(10)]}
    )
    release_memory()
    baseline_mb = get_rss_mb()

    allocate_and_free_large_batch()
    responses = questions.answer_weights(requests, shard, n_weights=1)
    after_lookup_mb = get_rss_mb()
    allocate_and_free_large_batch()
    assert questions.merge_weights(responses, ["weight"]).to_pydict() == {
        "weight": [5.5]
    }
    return after_lookup_mb - baseline_mb, get_rss_mb() - baseline_mb


def allocate_and_free_large_batch() -> None:
    """Allocate and free a large buffer, after which malloc retains such memory for reuse."""
    np.ones(30_000_000, np.uint8)


def test_worker_releases_memory_after_weight_lookup_and_aggregation():
    with ProcessPoolExecutor(1, get_context("spawn")) as executor:
        assert max(executor.submit(megabytes_left_by_weighing).result()) < 8


def test_uncached_words_are_encoded_in_bounded_batches_with_same_ids():
    batch_sizes = []

    class RecordingEncoder(pieces.CachingWordEncoder):
        def _encode_words(self, words):
            batch_sizes.append(len(words))
            return super()._encode_words(words)

    texts = make_unique_word_texts(50)
    ids, parity = RecordingEncoder(load_codec(default_tokenizer_path())).encode(
        pa.array(texts)
    )
    assert ids.to_pylist() == SentencePieceProcessor(
        model_file=default_tokenizer_path()
    ).encode(texts)
    assert parity.all() and sum(batch_sizes) == 25_000 and max(batch_sizes) <= 10_000


@pytest.mark.parametrize(
    ("operator", "module", "name"),
    [
        (find_near_duplicates, minhash, "sketch_texts"),
        (
            lambda docs: classify_quality(docs, docs.filter("doc_id < 4")),
            questions,
            "ask_weights",
        ),
    ],
    ids=["near_duplicates", "quality"],
)
def test_long_texts_are_sent_to_python_workers_in_small_batches(
    spark, monkeypatch, operator, module, name
):
    original_task = getattr(module, name)

    def check_batch_size(batch):
        if batch.nbytes > 5_000_000:
            raise ValueError(f"A batch has {batch.nbytes} bytes.")
        return batch

    monkeypatch.setattr(
        module,
        name,
        lambda batches, **kwargs: original_task(
            map(check_batch_size, batches), **kwargs
        ),
    )
    text_expr = "repeat(md5(string(id)) || ' ', 3000) AS text"
    ids_df = spark.range(120, numPartitions=1)
    docs = ids_df.selectExpr("id AS doc_id", text_expr, "'en' AS lang", "1 AS quality")
    assert operator(docs).count() == 120
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def get_jvm_direct_memory_mb(spark) -> int:
    """Return the JVM's direct (off-heap) buffer usage in MB."""
    pool = getattr(spark._jvm.org.apache.spark.metrics, "DirectPoolMemory$")
    return getattr(pool, "MODULE$").getMetricValue(None) // 2**20


def test_stage_does_not_retain_text_column_off_heap(spark, tmp_path):
    session = spark.newSession()
    path = str(tmp_path / "documents.parquet")
    # Write 50 MB of synthetic text to a single column chunk.
    text_expr = "repeat(md5(string(id)) || ' ', 100) AS text"
    docs = session.range(15_000, numPartitions=1).selectExpr(
        "id AS doc_id", text_expr, "'a' AS source"
    )
    docs.write.parquet(path, compression="none")
    baseline_mb = get_jvm_direct_memory_mb(session)
    mixed_df = corpus_pipeline.balance_sources(
        session, session.read.parquet(path), str(tmp_path)
    )
    assert mixed_df.count() == 15_000
    assert get_jvm_direct_memory_mb(session) - baseline_mb < 25


def test_standalone_tokenize_stage_uses_small_batches(spark, monkeypatch):
    def check_batch_size(batch):
        if batch.nbytes > 5_000_000:
            raise ValueError(f"A batch has {batch.nbytes} bytes.")
        return batch

    original_task = pieces.encode_texts
    monkeypatch.setattr(
        "transitloom.llm.tokenizing.encode_texts",
        lambda batches, **kwargs: original_task(
            map(check_batch_size, batches), **kwargs
        ),
    )
    session = spark.newSession()
    text_expr = "repeat(md5(string(id)) || ' ', 3000) AS text"
    docs = session.range(70, numPartitions=1).selectExpr("id AS doc_id", text_expr)
    assert (
        corpus_pipeline.tokenize(session, docs, "")
        .filter("parity AND round_trip")
        .count()
        == 70
    )


def test_full_run_leaves_session_config_unchanged(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.columnarReaderBatchSize", 1000)
    docs = session.createDataFrame(
        [], "doc_id long, text string, lang string, source string"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.selectExpr("doc_id", "1 AS quality").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    original_conf = session.conf.getAll
    assert corpus_pipeline.run(session, str(tmp_path)).isEmpty()
    assert session.conf.getAll == original_conf


def test_all_training_ngram_keys_are_emitted_in_small_batches():
    texts = pa.record_batch(
        {"model": np.zeros(400, np.int64), "text": make_unique_word_texts(400)}
    )
    batches = list(ngrams.training_grams([texts], order=3))
    assert sum(map(len, batches)) == 400 * 501
    assert max(batch.nbytes for batch in batches) < 4_000_000


def test_index_entries_are_emitted_in_small_batches_and_equal_keys_still_match():
    config = minhash.MinHashConfig()
    signatures = np.random.default_rng(0).integers(
        0, 2**16, (3000, config.n_symbols), np.uint16
    )
    signatures[[1, 2999]] = signatures[[0, 2]]
    nodes = pa.record_batch(
        {"node": np.arange(3000), "signature": pack_rows(signatures)}
    )
    batches = list(minhash.deal_index_keys([nodes], config, n_shards=1))
    shared_key_counts = minhash.count_shared(pa.Table.from_batches(batches)).to_pydict()
    assert shared_key_counts == {"node": [0, 1, 2, 2999], "count": [config.n_keys] * 4}
    assert max(batch.nbytes for batch in batches) < 4_000_000
