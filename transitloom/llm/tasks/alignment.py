"""Match templates against texts using winnowed fingerprints and banded local alignment.

Winnowing is from Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document
Fingerprinting" (2003). Only templates are winnowed, and every shingle of a text is looked up. A
text is therefore a candidate if it shares six consecutive words with a template, or contains the
whole of a shorter template.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast

from transitloom.llm.tasks.arrays import lengths_to_offsets, scale_to_range
from transitloom.llm.tasks.words import (
    Words,
    split_batches,
    shingles,
    split_words,
    text_bytes,
)

_SHINGLE_WORDS = 3
_WINNOW_WINDOW = 4
_PREFILTER_SLOTS = 2**22
# Maximum number of words an alignment may deviate from the diagonals with fingerprint hits.
_BAND_MARGIN = 16
_MATCH, _MISMATCH, _GAP = 2, -1, -1


class Template(NamedTuple):
    """One variant of a license text, as word hashes and a mask of the ``required`` words."""

    license: str
    number: int
    words: np.ndarray
    required: np.ndarray


class TemplateIndex(NamedTuple):
    """Templates and an inverted index of their fingerprints.

    ``places`` maps each fingerprint to its (template index, word position) pairs, and ``sieve`` is
    a prefilter for lookups. Holds only built-in and NumPy values so that it can be broadcast.
    """

    templates: list[tuple]
    places: dict[int, list[tuple[int, int]]]
    sieve: np.ndarray


class Alignment(NamedTuple):
    """A scored alignment of a template to the text words ``first`` to ``last``, inclusive."""

    template: Template
    score: int
    n_matched: int
    first: int
    last: int


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Return the distinct positions of each window's minimum hash, taking the rightmost on ties."""
    windows = sliding_window_view(hashes, min(_WINNOW_WINDOW, len(hashes)))
    from_right = windows[:, ::-1].argmin(axis=1)
    return np.unique(np.arange(len(windows)) + windows.shape[1] - 1 - from_right)


def build_index(license_texts: Mapping[str, Sequence[str]]) -> TemplateIndex:
    """Build a fingerprint index from the template texts of each license."""
    templates, postings = [], defaultdict(list)
    for name, texts in license_texts.items():
        for variant_idx, text in enumerate(texts):
            words = split_words(pa.array([text]), _is_letter_or_digit)
            if len(words.hashes) < _SHINGLE_WORDS:
                raise ValueError(
                    f"A template of {name} has fewer than {_SHINGLE_WORDS} words."
                )
            data, _ = text_bytes(pa.array([text]))
            in_braces = np.cumsum(data == ord("{")) > np.cumsum(data == ord("}")) + 1
            hashes, _ = shingles(words, _SHINGLE_WORDS)
            for position in winnow(hashes).tolist():
                postings[int(hashes[position])].append((len(templates), position))
            templates.append((name, variant_idx, words.hashes, in_braces[words.starts]))
    prefilter = np.zeros(_PREFILTER_SLOTS, bool)
    prefilter[scale_to_range(np.array(list(postings), np.uint64), _PREFILTER_SLOTS)] = (
        True
    )
    return TemplateIndex(templates, dict(postings), prefilter)


def find_matches(
    batches: Iterable[pa.RecordBatch], shared_index: Broadcast, min_coverage: float
) -> Iterator[pa.RecordBatch]:
    """Yield the template ``matches`` of each document, ordered by position in the text."""
    index = TemplateIndex(*shared_index.value)
    field_types = [
        pa.string(),
        pa.int32(),
        pa.int64(),
        pa.int64(),
        pa.int32(),
        pa.float64(),
    ]
    field_names = ["license", "template", "start", "end", "n_matched", "coverage"]
    matches_type = pa.list_(pa.struct(zip(field_names, field_types, strict=True)))
    for block in split_batches(batches):
        words = split_words(block["text"], _is_letter_or_digit)
        matches = [[] for _ in range(len(block))]
        for row, hits in _probe_index(words, index).items():
            text = words.hashes[words.offsets[row] : words.offsets[row + 1]]
            if alignments := _remove_overlaps(
                _align_hits(text, hits, index, min_coverage), len(text)
            ):
                matches[row] = _to_match_rows(
                    alignments, block["text"].slice(row, 1), words, row
                )
        yield block.select(["doc_id"]).append_column(
            "matches", pa.array(matches, matches_type)
        )


def align(
    template: Template, text: np.ndarray, low: int, high: int
) -> Alignment | None:
    """Return the best local alignment within a band, or None if it is empty or lacks a required word.

    Word ``i`` of the template may align with words ``i + low`` to ``i + high`` of the text.
    """
    n_rows = len(template.words)
    width = high - low + 1
    band_words = np.zeros(n_rows + width - 1, np.uint64)
    start = max(low, 0)
    end = min(low + len(band_words), len(text))
    band_words[start - low : end - low] = text[start:end]
    pair_scores = np.where(
        sliding_window_view(band_words, width) == template.words[:, None],
        _MATCH,
        _MISMATCH,
    )
    scores = np.zeros((n_rows + 1, width + 1), np.int64)
    gap_costs = -_GAP * np.arange(width)
    for row in range(n_rows):
        row_scores = np.maximum(
            np.maximum(scores[row, :-1] + pair_scores[row], scores[row, 1:] + _GAP), 0
        )
        scores[row + 1, :-1] = np.maximum.accumulate(row_scores + gap_costs) - gap_costs
    row, column = divmod(int(scores.argmax()), width + 1)
    text_positions = np.full(n_rows, -1)
    while scores[row, column]:
        if (
            scores[row, column]
            == scores[row - 1, column] + pair_scores[row - 1, column]
        ):
            row -= 1
            text_positions[row] = (
                row + low + column if pair_scores[row, column] == _MATCH else -1
            )
        elif scores[row, column] == scores[row - 1, column + 1] + _GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    matched = text_positions[text_positions >= 0].tolist()
    if not matched or (text_positions[template.required] < 0).any():
        return None
    return Alignment(template, int(scores.max()), len(matched), matched[0], matched[-1])


def _probe_index(words: Words, index: TemplateIndex) -> dict[int, dict[int, set[int]]]:
    """Return the hit diagonals (text position minus template position) by text and template."""
    hashes, offsets = shingles(words, _SHINGLE_WORDS)
    candidates = np.flatnonzero(index.sieve[scale_to_range(hashes, _PREFILTER_SLOTS)])
    rows = np.searchsorted(offsets, candidates, "right") - 1
    hits = defaultdict(lambda: defaultdict(set))
    columns = (
        rows.tolist(),
        (candidates - offsets[rows]).tolist(),
        hashes[candidates].tolist(),
    )
    for row, position, fingerprint in zip(*columns, strict=True):
        for template_idx, template_position in index.places.get(fingerprint, ()):
            hits[row][template_idx].add(position - template_position)
    return hits


def _align_hits(
    text: np.ndarray,
    hits: dict[int, set[int]],
    index: TemplateIndex,
    min_coverage: float,
) -> Iterator[Alignment]:
    for template_idx in sorted(hits):
        template = Template(*index.templates[template_idx])
        min_matched = min_coverage * len(template.words)
        for low, high in _group_into_bands(
            sorted(hits[template_idx]), reach=len(template.words) // 2
        ):
            band_words = set(text[max(low, 0) : high + len(template.words)].tolist())
            is_present = np.array(
                [word in band_words for word in template.words.tolist()]
            )
            if is_present.sum() >= min_matched and is_present[template.required].all():
                alignment = align(template, text, low, high)
                if alignment and alignment.n_matched >= min_matched:
                    yield alignment


def _group_into_bands(diagonals: list[int], reach: int) -> Iterator[tuple[int, int]]:
    """Yield padded bands of diagonals too close to come from separate occurrences of a template."""
    margin = min(_BAND_MARGIN, reach)
    first = last = diagonals[0]
    for diagonal in diagonals:
        if diagonal - first > reach:
            yield first - margin, last + margin
            first = diagonal
        last = diagonal
    yield first - margin, last + margin


def _remove_overlaps(alignments: Iterable[Alignment], n_words: int) -> list[Alignment]:
    is_covered, selected = np.zeros(n_words, bool), []
    for alignment in sorted(
        alignments, key=lambda a: (-a.score, len(a.template.words))
    ):
        span = slice(alignment.first, alignment.last + 1)
        if is_covered[span].mean() < 0.5:
            is_covered[span] = True
            selected.append(alignment)
    return sorted(selected, key=lambda a: a.first)


def _to_match_rows(
    alignments: list[Alignment], text: pa.Array, words: Words, row: int
) -> list[tuple]:
    """Convert the alignments of one text to match rows, with spans measured in code points."""
    data, _ = text_bytes(text)
    code_points = lengths_to_offsets(data & 0xC0 != 0x80)
    return [
        (
            alignment.template.license,
            alignment.template.number,
            code_points[
                words.starts[words.offsets[row] + alignment.first] - words.bounds[row]
            ],
            code_points[
                words.ends[words.offsets[row] + alignment.last] - words.bounds[row]
            ],
            alignment.n_matched,
            alignment.n_matched / len(alignment.template.words),
        )
        for alignment in alignments
    ]


def _is_letter_or_digit(data: np.ndarray) -> np.ndarray:
    """Flag bytes of lowercase letters, digits and non-ASCII except U+0080-00BF and U+2000-203F."""
    is_word = (
        ((data >= 0x61) & (data <= 0x7A))
        | ((data >= 0x30) & (data <= 0x39))
        | (data >= 0x80)
    )
    symbols = np.flatnonzero(data[:-1] == 0xC2)
    punctuation = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    is_word[symbols[:, None] + range(2)] = is_word[punctuation[:, None] + range(3)] = (
        False
    )
    return is_word
