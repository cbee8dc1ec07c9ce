"""Test near-duplicate clustering against brute-force pairwise Jaccard similarity."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    count_rows_by,
    documents,
    generate_zipf_text,
    words_of,
)
from transitloom.llm.near_duplicates import find_near_duplicates
from transitloom.llm.queries import near_duplicate_groups
from transitloom.llm.tasks.minhash import (
    MinHashConfig,
    compute_index_keys,
    build_shingle_sets,
    compute_signatures,
)
from transitloom.session import ROWS_PER_TASK


def cluster_brute_force(rows: list[tuple]) -> Counter:
    word_lists = [words_of(text) for _, text in rows]
    shingle_sets = [
        {(*words[i : i + 5],) for i in range(max(len(words) - 4, bool(words)))}
        for words in word_lists
    ]
    labels = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(left & right)
        if n_shared and 100 * n_shared >= 75 * (len(left) + len(right) - n_shared):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    id_label_pairs = sorted(
        (row[0], label) for row, label in zip(rows, labels) if row[0] is not None
    )
    component_ids = {label: doc_id for doc_id, label in reversed(id_label_pairs)}
    return Counter(
        (
            doc_id,
            len(shingles),
            component_ids.get(label),
            doc_id == component_ids.get(label),
        )
        for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels)
    )


def make_edge_case_corpus() -> list[tuple]:
    rng = Random(0)

    def replace_random_words(text: str, n_edits: int) -> str:
        words = text.split()
        for i in rng.sample(range(len(words)), n_edits):
            words[i] = generate_zipf_text(rng, 1, "edit")
        return " ".join(words)

    template = generate_zipf_text(rng, 120)
    shared_suffix = generate_zipf_text(rng, 90)
    word_sequence = generate_zipf_text(rng, 500).split()
    texts = [replace_random_words(template, rng.randrange(6)) for _ in range(70)]
    texts += [
        f"{generate_zipf_text(rng, rng.randrange(8, 70))} {shared_suffix}"
        for _ in range(70)
    ]
    texts += [
        " ".join(word_sequence[start : start + 74])
        for start in (*range(0, 200, 10), 201, 212)
    ]
    texts += [
        template.upper(),
        template.replace(" ", "\n\t"),
        "ONE",
        "one two",
        "one  TWO",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_TEXTS]


@pytest.mark.parametrize("rows_per_task", [500_000, 400])
def test_connected_components_match_brute_force(spark, rows_per_task):
    session = spark.newSession()
    rows = make_edge_case_corpus()
    session.conf.set(ROWS_PER_TASK, rows_per_task)
    result_df = find_near_duplicates(documents(session, rows))
    assert count_rows_by(
        result_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == cluster_brute_force(rows)


def test_sample_groups_match_reference_sql(spark, medium_sample):
    assert_matches_reference_sql(spark, near_duplicate_groups, medium_sample)


@settings(database=None, deadline=None)
@given(st.integers(1, 16), st.integers(1, 6), st.integers(0, 2), st.integers(0, 2**32))
def test_signatures_within_max_distance_always_share_an_index_key(
    bits, n_chunks, chunk_errors, seed
):
    config = MinHashConfig(bits=bits, n_chunks=n_chunks, chunk_errors=chunk_errors)
    rng = np.random.default_rng(seed)
    signatures = np.tile(
        rng.integers(2**bits, size=config.n_symbols, dtype=np.uint16), (3, 1)
    )
    signatures[1, rng.choice(config.n_symbols, config.max_distance, replace=False)] ^= 1
    signatures[2].reshape(n_chunks, -1)[:, : chunk_errors + 1] ^= 1
    base_keys, near_keys, far_keys = map(
        set, compute_index_keys(signatures, config).tolist()
    )
    assert base_keys & near_keys and not base_keys & far_keys


def test_hamming_distance_at_jaccard_threshold_is_binomially_distributed():
    texts = [
        " ".join(
            f"{pair_index}-{word_index}" for word_index in range(start, start + 74)
        )
        for pair_index in range(1_000)
        for start in (0, 10)
    ]
    signatures = compute_signatures(
        *build_shingle_sets(pa.array(texts), 5), MinHashConfig()
    )
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(200 * 0.25, abs=1)
    assert distances.std() == pytest.approx((200 * 0.25 * 0.75) ** 0.5, rel=0.1)
    assert distances.max() <= MinHashConfig().max_distance
