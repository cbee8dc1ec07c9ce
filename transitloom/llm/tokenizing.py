"""Encode text to SentencePiece token IDs and decode it back, using the ``tokenizers`` library."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size
from pyspark.sql.types import ArrayType, IntegerType

from transitloom.llm.piece_models import NO_DUMMY_PREFIX, SentencePieceModel
from transitloom.llm.tasks.pieces import SPACE_MARKER, Codec, decode_ids, encode_texts


def encode(docs: DataFrame, model_file: str, n_threads: int = 2) -> DataFrame:
    """Return ``doc_id``, ``ids``, ``n_tokens``, ``parity`` and ``round_trip`` for every row.

    Texts are encoded in full, without BOS/EOS tokens and without a shuffle. ``parity`` is true if
    the SentencePiece library produces the same IDs. ``round_trip`` is true if the IDs decode to the
    original text, which fails if the model normalises the text or it contains the marker U+2581.

    Null or empty text produces no IDs. Duplicate rows are preserved and other columns are ignored.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        model_file: Local path to a unigram or BPE model. The model is serialized with the tasks.
        n_threads: Number of threads each task uses to encode a batch.
    """
    schema = docs.select("doc_id").schema.add("ids", ArrayType(IntegerType()))
    schema = schema.add("parity", "boolean").add("round_trip", "boolean")
    encode_fn = partial(encode_texts, codec=load_codec(model_file), n_threads=n_threads)
    encoded = docs.select("doc_id", "text").mapInArrow(encode_fn, schema)
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "ids", n_tokens, "parity", "round_trip")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    Control tokens, null IDs and out-of-vocabulary IDs are skipped. A null list is treated as empty.
    """
    codec = load_codec(model_file)
    valid_ids = F.filter(
        "ids", lambda token_id: token_id.between(0, len(codec.surfaces) - 1)
    )
    schema = encoded.select("doc_id").schema.add("text", "string")
    filtered = encoded.select("doc_id", valid_ids.alias("ids"))
    return filtered.mapInArrow(partial(decode_ids, codec=codec), schema)


def load_codec(model_file: str) -> Codec:
    """Parse a SentencePiece model and rebuild it as a ``Codec`` that can be sent to executors."""
    model_bytes = Path(model_file).read_bytes()
    model = SentencePieceModel.parse(model_bytes)
    separator = model.word_separator()
    strips_prefix = model.adds_prefix or model.squeezes_spaces
    return Codec(
        original=model_bytes + NO_DUMMY_PREFIX if separator else model_bytes,
        rebuilt=model.tokenizer().to_str(),
        surfaces=model.surfaces(),
        has_prefix=np.array(
            [
                strips_prefix and piece.text.startswith(SPACE_MARKER)
                for piece in model.pieces
            ]
        ),
        prefix=" " * model.adds_prefix,
        separator=separator,
    )
