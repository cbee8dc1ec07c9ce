"""Jobs that run each operator on a corpus directory with production parameters.

The directory contains the Parquet tables ``documents``, ``labels``, ``pages`` and ``embeddings``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from transitloom.llm import scoring
from transitloom.llm.corpus import read_table, row_key
from transitloom.llm.credentials import STRONG_RULES, find_secrets
from transitloom.llm.exact_duplicates import find_exact_duplicates
from transitloom.llm.extraction import extract_main_text
from transitloom.llm.licenses import scan_licenses
from transitloom.llm.mixing import mix_sources
from transitloom.llm.near_duplicates import find_near_duplicates
from transitloom.llm.neighbours import nearest_neighbours
from transitloom.llm.quality import classify_quality
from transitloom.llm.tokenizing import encode

_DEFAULT_MODEL_FILE = "piece_bpe_32k.model"


def main_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page, with its length in code points."""
    texts = extract_main_text(read_table(spark, source, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's perplexity and whether it passes the threshold for its language."""
    docs, labels = (read_table(spark, source, name) for name in ("documents", "labels"))
    return classify_quality(docs, labels).drop("row_key")


def similar_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, source, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"))


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the first document in its connected component of near-duplicates."""
    return find_near_duplicates(read_table(spark, source, "documents")).drop("row_key")


def license_matches(spark: SparkSession, source: str) -> DataFrame:
    """Return the licenses detected in each document, with the span and coverage of each match."""
    return scan_licenses(read_table(spark, source, "documents"))


def token_ids(
    spark: SparkSession, source: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, checked by decoding and against the original."""
    return encode(
        read_table(spark, source, "documents"), model_file or default_tokenizer_path()
    )


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per document occurrence in a mixture with as many tokens as the corpus."""
    mixture = mix_sources(
        read_table(spark, source, "documents").select("doc_id", "source", "text")
    )
    return mixture.select("doc.*", *mixture.drop("doc").columns)


def exact_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    # The glob pattern allows the table to be either a single file or a directory.
    groups = find_exact_duplicates(spark, f"{source}/{{documents.parquet}}")
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probability, with a seventh of them held out from training."""
    held_out = expr("crc32(binary(string(doc_id))) % 7 <=> 2 AS held_out")
    docs = read_table(spark, source, "documents").select(
        row_key().alias("key"), held_out, "text"
    )
    model = scoring.train(docs.filter("NOT held_out"))
    scores = (
        model.score(docs.drop("held_out"))
        .groupBy("key")
        .agg(F.min("score").alias("score"))
    )
    scored = model.baseline(docs).join(scores, "key")
    count_exprs = ["n_tokens", "n_known", f"{model.n_tokens}L AS train_tokens"]
    return scored.selectExpr(
        "key.doc_id", "held_out", *count_exprs, "base_score", "score"
    )


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return counts and a hash of each document's strong findings, and the spans of all findings.

    A strong finding spans its whole match, so the span of an assignment starts at the variable name.
    """

    def to_span(finding: Column) -> Column:
        start = (
            when(finding.weak, finding.start)
            .otherwise(finding.match_start)
            .alias("start")
        )
        return struct(
            start, *(finding[name].alias(name) for name in ("rule", "kind", "end"))
        )

    def format_spans(findings: Column) -> Column:
        sorted_spans = sort_array(transform(findings, to_span))
        formatted = transform(
            sorted_spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_findings(kind: str) -> Column:
        return size(F.filter("findings", lambda finding: finding.kind == kind)).cast(
            "long"
        )

    return find_secrets(read_table(spark, source, "documents")).select(
        "doc_id",
        *(count_findings(rule.kind).alias(f"n_{rule.kind}") for rule in STRONG_RULES),
        sha2(
            format_spans(F.filter("findings", lambda finding: ~finding.weak)), 256
        ).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def default_tokenizer_path() -> str:
    """Return the default SentencePiece model path, using the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Set TOKENIZER_DIR to the folder that holds {_DEFAULT_MODEL_FILE}."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL_FILE)
