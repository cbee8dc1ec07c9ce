"""Test Kneser-Ney against a reference implementation and the classifier on held-out labels."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable
from random import Random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    count_rows_by,
    documents,
    generate_zipf_text,
    words_of,
)
from transitloom.llm import kneser_ney
from transitloom.llm.corpus import read_table
from transitloom.llm.quality import classify_quality
from transitloom.session import ROWS_PER_TASK

VOCABULARY_SIZE = 5_000


def grams(text: str | None, order: int) -> list[tuple]:
    tokens = ["<S>"] * (order - 1) + words_of(text) + ["<E>"]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def build_reference_model(counts: Counter) -> Callable[[tuple], float]:
    if () in counts:
        return lambda _: 1 / VOCABULARY_SIZE
    lower_order_model = build_reference_model(Counter(gram[1:] for gram in counts))
    count_of_counts = Counter(counts.values())
    discounts = {0: 0.0}
    for k in (1, 2, 3):
        ratio = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2] or 1)
        estimate = (
            k - (k + 1) * ratio * count_of_counts[k + 1] / count_of_counts[k]
            if count_of_counts[k]
            else 0
        )
        discounts[k] = estimate if 0 < estimate < k else k / 2
    counts_by_context = defaultdict(list)
    for gram, count in counts.items():
        counts_by_context[gram[:-1]].append(count)

    def probability(gram: tuple) -> float:
        if not (context_counts := counts_by_context.get(gram[:-1])):
            return lower_order_model(gram[1:])
        backoff_mass = sum(discounts[min(count, 3)] for count in context_counts)
        discounted_count = counts[gram] - discounts[min(counts[gram], 3)]
        return (discounted_count + backoff_mass * lower_order_model(gram[1:])) / sum(
            context_counts
        )

    return probability


def remove_consecutive_duplicates(text: str) -> str:
    words = text.split()
    return " ".join(
        word for word, previous in zip(words, ["", *words]) if word != previous
    )


@pytest.mark.parametrize("order", [1, 3])
def test_kneser_ney_probabilities_match_reference(spark, order):
    session, rng = spark.newSession(), Random(order)
    session.conf.set(ROWS_PER_TASK, 500)
    training_rows = [
        (0, remove_consecutive_duplicates(generate_zipf_text(rng, 80)))
        for _ in range(60)
    ]
    training_rows += [(1, "tiny model"), (1, None), (1, "Tiny")]
    unseen_texts = [
        remove_consecutive_duplicates(generate_zipf_text(rng, 40)) for _ in range(20)
    ] + [None, "tiny model new"]
    test_rows = [
        (model_id, text)
        for model_id in (0, 1, 2)
        for text in [*unseen_texts, training_rows[0][1]]
    ]

    schema = "model long, text string"
    model = kneser_ney.train(
        session.createDataFrame(training_rows, schema), order, VOCABULARY_SIZE
    )
    test_df = session.createDataFrame(test_rows, schema).selectExpr(
        "*", "text AS original"
    )
    actual = model.score(test_df).collect()
    assert len(actual) == len(test_rows)
    for model_id in (0, 1):
        counts = Counter(
            gram
            for row_model_id, text in training_rows
            if row_model_id == model_id
            for gram in grams(text, order)
        )
        reference = build_reference_model(counts)
        for row in (result for result in actual if result.model == model_id):
            expected = sum(
                math.log10(reference(gram)) for gram in grams(row.original, order)
            )
            assert row.log10_probability == pytest.approx(expected)
        known_words, context = {gram[-1] for gram in counts}, next(iter(counts))[:-1]
        unknown_mass = (VOCABULARY_SIZE - len(known_words)) * reference(
            (*context, "unknown")
        )
        assert sum(
            reference((*context, word)) for word in known_words
        ) + unknown_mass == pytest.approx(1)
    assert {row.log10_probability for row in actual if row.model == 2} == {None}


def test_predicts_held_out_labels(spark, medium_sample):
    docs_df, labels_df = (
        read_table(spark, medium_sample, name) for name in ("documents", "labels")
    )
    predictions_df = classify_quality(docs_df, labels_df.filter("doc_id % 2 = 0"))
    confusion_matrix = count_rows_by(
        predictions_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"),
        "quality",
        "kept",
    )
    assert confusion_matrix[1, True] >= 0.97 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert (
        confusion_matrix[0, False]
        >= 0.9 * (confusion_matrix[0, True] + confusion_matrix[0, False])
        > 0
    )


def test_classifies_edge_case_rows(spark):
    rng = Random(0)
    rows = [
        (doc_id, generate_zipf_text(rng, 200), ["en", None][doc_id % 2])
        for doc_id in range(80)
    ]
    rows += [
        (80, "w1 " * 200, "en"),
        (81, generate_zipf_text(rng, 200, "junk"), None),
        (82, "any", "xx"),
    ]
    rows += [(*row, "xx") for row in EDGE_CASE_TEXTS]
    labels = [(doc_id, 1) for doc_id in range(60)] * 2 + [
        (82, 1),
        (82, 0),
        (None, 1),
        (0, None),
        (999, 1),
    ]
    predictions_df = classify_quality(
        documents(spark, rows, "lang"),
        spark.createDataFrame(labels, "doc_id long, quality int"),
        max_trusted=25,
    )
    expected = Counter(
        (doc_id, doc_id not in {80, 81, 9001, 9002, 9003}) for doc_id, *_ in rows
    )
    assert count_rows_by(predictions_df, "doc_id", "kept") == expected
    assert set(count_rows_by(predictions_df.filter("perplexity IS NULL"), "lang")) == {
        ("xx",)
    }
