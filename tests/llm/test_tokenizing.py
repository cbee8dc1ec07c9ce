"""Test rebuilt tokenizers for parity with SentencePiece and for encode/decode round trips."""

from __future__ import annotations

import struct
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support.comparison import to_tuples
from transitloom.llm.piece_models import SentencePieceModel
from transitloom.llm.queries import default_tokenizer_path, token_ids
from transitloom.llm.tasks import pieces
from transitloom.llm.tokenizing import decode, encode, load_codec

TEXT_FRAGMENTS = [
    "a",
    "the",
    " ",
    "   ",
    " " * 17,
    "\n",
    "▁",
    "é",
    "🙂",
    "\x01",
    "<s>",
    "<0x41>",
    "12",
    "語",
]


@pytest.fixture(scope="module")
def original() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=default_tokenizer_path())


@pytest.fixture(scope="module")
def rebuilt() -> tuple[pieces.CachingWordEncoder, pieces.Decoder]:
    codec = load_codec(default_tokenizer_path())
    return pieces.CachingWordEncoder(codec), pieces.Decoder(codec)


def encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    def encode_varint(n: int) -> bytes:
        return (
            bytes([n]) if n < 128 else bytes([n % 128 + 128]) + encode_varint(n // 128)
        )

    if isinstance(value, bytes):
        return encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number * 8 + 5) + struct.pack("<f", value)
    return encode_varint(field_number * 8) + encode_varint(value)


def build_unigram_model(byte_fallback: bool, remove_extra_whitespaces: bool) -> bytes:
    """Build a serialized SentencePiece unigram model with random scores."""
    rng = Random(0)
    entries = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)]
    entries += [(f"<0x{byte:02X}>", 0.0, 6) for byte in range(256 * byte_fallback)]
    texts = "▁ a b c ▁a ▁b ab bc ca abc ▁ab ▁abc cab aa ▁ca".split()
    entries += [(text, -rng.uniform(1, 9), 1) for text in texts]
    encoded_entries = (
        encode_protobuf_field(1, entry[0].encode())
        + encode_protobuf_field(2, entry[1])
        + encode_protobuf_field(3, entry[2])
        for entry in entries
    )
    options = encode_protobuf_field(
        2, encode_protobuf_field(35, byte_fallback)
    ) + encode_protobuf_field(3, encode_protobuf_field(4, remove_extra_whitespaces))
    return (
        b"".join(encode_protobuf_field(1, entry) for entry in encoded_entries) + options
    )


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=5
    )
)
def test_per_word_encoding_matches_full_text_encoding(original, rebuilt, texts):
    ids, parity = rebuilt[0].encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(original.encode, texts)) and parity.all()
    assert rebuilt[1].decode(ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_exported_tokenizer_works_standalone(original):
    tokenizer = SentencePieceModel.parse(
        Path(default_tokenizer_path()).read_bytes()
    ).tokenizer()
    text = " Two  spaces,\n<s> and 🙂 ᚠ"
    assert tokenizer.encode(text).ids == original.encode(text)
    assert tokenizer.decode(original.encode(text)) == text


@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize("squeezes_spaces", [True, False])
def test_rebuilt_unigram_model_matches_sentencepiece(
    tmp_path, monkeypatch, byte_fallback, squeezes_spaces
):
    monkeypatch.setattr(pieces, "_WORDS_TO_REMEMBER", 20)
    (tmp_path / "model").write_bytes(
        build_unigram_model(byte_fallback, squeezes_spaces)
    )
    rng = Random(1)
    fragments = [*"abc  é", "ab", "<s>"]
    texts = ["".join(rng.sample(fragments, rng.randrange(9))) for _ in range(400)]
    batches = pa.table({"doc_id": range(len(texts)), "text": texts}).to_batches(50)
    actual = pa.Table.from_batches(
        pieces.encode_texts(batches, load_codec(tmp_path / "model"), 2)
    )
    processor = SentencePieceProcessor(model_file=str(tmp_path / "model"))
    assert actual["ids"].to_pylist() == processor.encode(texts)
    assert all(actual["parity"].to_pylist())
    expected_round_trip = [
        processor.decode(processor.encode(text)) == text for text in texts
    ]
    assert actual["round_trip"].to_pylist() == expected_round_trip


def test_flags_mismatch_with_original_tokenizer():
    codec = load_codec(default_tokenizer_path())
    tampered = codec.rebuilt.replace('["▁","z"],', "")
    encoder = pieces.CachingWordEncoder(codec._replace(rebuilt=tampered))
    assert encoder.encode(pa.array(["a b", "a z", ""]))[1].tolist() == [
        True,
        False,
        True,
    ]


@pytest.mark.parametrize(
    "tail",
    [
        encode_protobuf_field(2, encode_protobuf_field(3, 4)),
        encode_protobuf_field(2, encode_protobuf_field(24, 1)),
        b"\x0f",
        b"\x80",
    ],
)
def test_rejects_unsupported_or_malformed_models(tail):
    with pytest.raises(ValueError, match="supported|model"):
        SentencePieceModel.parse(build_unigram_model(True, True) + tail)


@pytest.mark.parametrize("rows", [EDGE_CASE_TEXTS, []])
def test_edge_case_rows_round_trip(spark, original, rows):
    encoded_df = encode(documents(spark, rows), default_tokenizer_path())
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, ids := original.encode(text), len(ids), True, True)
        for doc_id, text in texts
    ]
    assert to_tuples(encoded_df) == expected
    assert to_tuples(decode(encoded_df, default_tokenizer_path())) == texts


def test_decodes_edge_case_token_ids(spark, original):
    ids = [None, [1, *original.encode("hi"), None, -1, 10**6, 2], [original["<0xC3>"]]]
    ids_df = spark.createDataFrame(list(enumerate(ids)), "doc_id long, ids array<int>")
    assert to_tuples(decode(ids_df, default_tokenizer_path())) == [
        (0, ""),
        (1, "hi"),
        (2, "�"),
    ]


def test_sample_token_ids_match_sentencepiece(spark, original, small_sample):
    docs = pq.read_table(f"{small_sample}/documents.parquet").to_pydict()
    actual = dict(to_tuples(token_ids(spark, small_sample).select("doc_id", "ids")))
    assert actual == dict(zip(docs["doc_id"], original.encode(docs["text"])))
