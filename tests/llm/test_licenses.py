"""Test license matching on synthetic texts, and banded alignment against full Smith-Waterman."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_zipf_text
from transitloom.llm.__main__ import main
from transitloom.llm.corpus import read_table
from transitloom.llm.license_templates import TEMPLATES
from transitloom.llm.licenses import scan_licenses
from transitloom.llm.tasks.alignment import Template, align, build_index, winnow

WORD_LISTS = st.lists(st.integers(1, 4), min_size=1, max_size=14)


def plain(template: str) -> str:
    return " ".join(template.replace("{{", "").replace("}}", "").split()).rstrip("./")


def scan_license_matches(spark, texts: list[str]) -> list[list]:
    rows = scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    return [row.matches for row in rows]


def test_each_template_matches_its_own_license_with_full_coverage(spark):
    license_texts = [
        (name, plain(text)) for name, texts in TEMPLATES.items() for text in texts
    ]
    results = scan_license_matches(
        spark, [f"Ünï 🙂 “{text}” w1 w2" for _, text in license_texts]
    )
    assert [
        [(match.license, match.start, match.end, match.coverage) for match in matches]
        for matches in results
    ] == [[(name, 7, 7 + len(text), 1.0)] for name, text in license_texts]


def test_edits_reduce_coverage_and_near_misses_do_not_match(spark):
    rng = Random(0)
    words = plain(TEMPLATES["BSD-3-Clause"][0]).split()
    edited_text = "\n# ".join(
        [*words[:30], *generate_zipf_text(rng, 9).split(), *words[30:120], *words[135:]]
    )
    repeated_text = (
        f"All rights reserved. {generate_zipf_text(rng, 100_000)} ALL RIGHTS\nRESERVED"
    )
    near_misses = [
        "Released under the Acme License.",
        "All seats reserved",
        " ".join(words[:20]),
    ]
    (edited_match,), repeated_matches, *near_miss_matches = scan_license_matches(
        spark, [edited_text, repeated_text, *near_misses]
    )
    assert (edited_match.license, edited_match.start, edited_match.end) == (
        "BSD-3-Clause",
        0,
        len(edited_text),
    )
    assert edited_match.coverage == pytest.approx(1 - 15 / (len(words) + 1))
    assert [
        repeated_text[match.start : match.end].lower().split()
        for match in repeated_matches
    ] == [["all", "rights", "reserved"]] * 2
    assert near_miss_matches == [[], [], []]


@pytest.mark.parametrize("rows", [EDGE_CASE_TEXTS, []])
def test_edge_case_rows_have_no_matches(spark, rows):
    results = scan_licenses(documents(spark, rows)).collect()
    assert list(map(tuple, results)) == [(doc_id, [], []) for doc_id, _ in rows]


def test_cli_finds_license_notices_in_sample(spark, medium_sample, tmp_path):
    main(["license_matches", medium_sample, str(tmp_path / "found")])
    matched_df = spark.read.parquet(str(tmp_path / "found")).filter(
        "size(licenses) > 0"
    )
    docs = read_table(spark, medium_sample, "documents")
    expected = docs.filter(
        "text RLIKE '(Released|[Ll]icensed) under|All rights reserved'"
    ).collect()
    assert sorted(row.doc_id for row in matched_df.collect()) == sorted(
        row.doc_id for row in expected
    )
    assert expected


def test_rejects_template_with_too_few_words():
    with pytest.raises(ValueError, match="fewer than 3"):
        build_index({"short": ["two words"]})


@settings(database=None, deadline=None)
@given(WORD_LISTS)
def test_every_window_has_a_fingerprint(hashes):
    fingerprint_positions = winnow(np.array(hashes))
    assert np.diff([-1, *fingerprint_positions, len(hashes)]).max() <= 4


@settings(database=None, deadline=None)
@given(WORD_LISTS, WORD_LISTS)
def test_wide_band_finds_optimal_local_alignment(pattern, text):
    scores = np.zeros((len(pattern) + 1, len(text) + 1), int)
    for row, column in np.ndindex(len(pattern), len(text)):
        diagonal_score = scores[row, column] + (
            2 if pattern[row] == text[column] else -1
        )
        gap_score = max(scores[row, column + 1], scores[row + 1, column]) - 1
        scores[row + 1, column + 1] = max(diagonal_score, gap_score, 0)
    template = Template(
        "any", 0, np.array(pattern, np.uint64), np.zeros(len(pattern), bool)
    )
    alignment = align(template, np.array(text, np.uint64), -len(pattern), len(text))
    assert (alignment.score if alignment else 0) == scores.max()
