"""Test that source mixtures satisfy their weight and token budget invariants."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    count_rows_by,
    documents,
    generate_zipf_text,
    words_of,
)
from transitloom.llm.mixing import MixtureConfig, mix_sources, compute_source_weights

SOURCE_SIZES = np.array([1_000_000, 90_000, 90_000, 5_000])


def compute_weights(
    spark, config: MixtureConfig
) -> tuple[float, np.ndarray, np.ndarray]:
    sizes_df = spark.sql(
        f"SELECT explode(array({', '.join(f'{size}L' for size in SOURCE_SIZES)})) AS available"
    )
    result = compute_source_weights(sizes_df, config).toArrow().to_pydict()
    exponent = result["exponent"][0]
    weights = np.array(result["weight"])
    assert weights == pytest.approx(
        SOURCE_SIZES**exponent / (SOURCE_SIZES**exponent).sum()
    )
    return exponent, weights, np.array(result["quota"])


def test_exponent_achieves_target_entropy(spark):
    _, weights, quotas = compute_weights(
        spark, MixtureConfig(entropy=0.8, max_epochs=100)
    )
    assert -(weights * np.log(weights)).sum() / np.log(4) == pytest.approx(
        0.8, abs=1e-5
    )
    assert quotas.sum() == pytest.approx(SOURCE_SIZES.sum(), abs=4)


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    _, _, quotas = compute_weights(spark, MixtureConfig(entropy=1, max_epochs=3))
    assert 2.999 < (quotas / SOURCE_SIZES).max() <= 3
    assert quotas.sum() == pytest.approx(SOURCE_SIZES.sum(), abs=4)


def test_preserves_source_proportions_when_entropy_is_met_or_tokens_are_exhausted(
    spark,
):
    assert (
        compute_weights(spark, MixtureConfig(entropy=0.1))[2].tolist()
        == SOURCE_SIZES.tolist()
    )
    assert compute_weights(spark, MixtureConfig(max_epochs=2, budget=10**9))[
        2
    ].tolist() == [*2 * SOURCE_SIZES]


def test_every_source_fills_its_quota_evenly(spark):
    rng = Random(0)
    sources = rng.choices(["hot", "warm", None, "rare"], [30, 8, 4, 1], k=900)
    rows = [
        (doc_id, generate_zipf_text(rng, rng.randint(1, 60)), source)
        for doc_id, source in enumerate(sources)
    ]
    config = MixtureConfig(entropy=0.9, budget=20_000, block_tokens=300)
    docs = documents(spark, rows, "source")
    mixed_df = mix_sources(docs, config)
    assert mixed_df.select("doc.*").dtypes == docs.dtypes

    samples_by_source = defaultdict(list)
    for sample in mixed_df.orderBy("position").collect():
        samples_by_source[sample.doc.source].append(sample)
    assert (
        len(samples_by_source) == 4
        and max(sample.epoch for sample in samples_by_source["rare"]) >= 1
    )
    for source, samples in samples_by_source.items():
        assert (
            -60
            < sum(sample.n_tokens for sample in samples)
            - int(samples[0].weight * 20_000)
            <= 0
        )
        first_half_tokens = sum(
            sample.n_tokens for sample in samples if sample.position < 0.5
        )
        assert first_half_tokens == pytest.approx(samples[0].weight * 10_000, abs=400)
        assert [sample.epoch for sample in samples] == sorted(
            sample.epoch for sample in samples
        )
        doc_counts = Counter(sample.doc.doc_id for sample in samples)
        assert np.ptp([doc_counts[row[0]] for row in rows if row[2] == source]) <= 1

    key_columns = ["doc.doc_id", "epoch", "block"]
    assert count_rows_by(
        mix_sources(docs.repartition(5), config), *key_columns
    ) == count_rows_by(mixed_df, *key_columns)


def test_single_source_keeps_all_rows_except_blank_texts(spark, capsys):
    mixed_df = mix_sources(
        documents(spark, [(*row, None) for row in EDGE_CASE_TEXTS], "source")
    )
    expected = Counter(
        (doc_id, len(words_of(text)))
        for doc_id, text in EDGE_CASE_TEXTS
        if words_of(text)
    )
    assert count_rows_by(mixed_df, "doc.doc_id", "n_tokens") == expected
    mixed_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


@pytest.mark.parametrize("option", [{"entropy": 2}, {"max_epochs": 0}, {"budget": -1}])
def test_rejects_invalid_config(option):
    with pytest.raises(ValueError, match="fraction|positive"):
        MixtureConfig(**option)
