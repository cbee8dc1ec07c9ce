"""Detect license texts and notices in documents and report each match's offsets and coverage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array
from pyspark.sql.types import DataType

from transitloom.llm.license_templates import TEMPLATES
from transitloom.llm.tasks.alignment import build_index, find_matches

# Bounds the size of the broadcast index. This is several times the full SPDX license list.
_MAX_TEMPLATE_CHARS = 32 * 2**20
_MATCHES_SCHEMA = """array<struct<
    license: string, template: int, start: long, end: long, n_matched: int, coverage: double>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Return ``doc_id``, the sorted ``licenses`` found, and their ``matches``, for every row.

    Builds an inverted index of the templates' winnowed fingerprints and looks up every word trigram
    of each text. Where hits line up, a banded alignment of template and text is run around them.
    Words consist of letters and digits; case, punctuation, line breaks and comment markers are
    ignored. No shuffle is required.

    Each match contains the ``license``, the index of its ``template``, ``start`` and exclusive
    ``end`` offsets in code points, the number of matched words (``n_matched``), and their
    ``coverage`` of the template. When matches mostly overlap, the best alignment is kept, with ties
    broken by template order. Null or empty texts have no matches. Duplicate rows are preserved, and
    other columns are ignored.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        templates: Template texts for each license, each at least three words long. All words in
            ``{{braces}}`` must match; they distinguish a notice from similar ones.
        min_coverage: Minimum fraction of a template's words that must match.
    """
    if (
        sum(len(text) for texts in templates.values() for text in texts)
        > _MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            "The templates are too large for one index. Scan with a part at a time."
        )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        tuple(build_index(templates))
    )
    schema = docs.select("doc_id").schema.add(
        "matches", DataType.fromDDL(_MATCHES_SCHEMA)
    )
    match_fn = partial(
        find_matches, shared_index=broadcast_index, min_coverage=min_coverage
    )
    licenses = sort_array(array_distinct("matches.license"))
    doc_matches = docs.select("doc_id", "text").mapInArrow(match_fn, schema)
    return doc_matches.select("doc_id", licenses.alias("licenses"), "matches")
