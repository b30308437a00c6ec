import random
import struct
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import collect_by_id, make_corpus, generate_prose
from tillhouse.llm import max_plus
from tillhouse.llm.piece_codec import Codec
from tillhouse.llm.pieces import decode_pieces, encode_pieces
from tillhouse.llm.queries import get_tokenizer_model_path
from tillhouse.sources.literals import create_literal_df


def make_adversarial_texts() -> list[str]:
    """Build hard-to-chunk texts, such as single-character runs whose last tokens depend on an arbitrarily distant start."""
    rng = random.Random(4)
    repetitive_texts = [
        "a" * 301,
        "=" * 257,
        " " * 100,
        "x" + "ab" * 90,
        "internationalization" * 5,
    ]
    random_texts = [
        "".join(rng.choices("the in  \n\r\t.;1é中🛒\x00<s>", k=size))
        for size in range(0, 120, 7)
    ]
    return [
        *repetitive_texts,
        *random_texts,
        generate_prose(rng, 150, "de"),
        " lead",
        "<0x41> </s>",
        "①",
    ]


def build_unigram_model() -> bytes:
    """Serialize a unigram model with random scores for all 1- to 3-character strings of `a`, `b` and space."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    rng = random.Random(5)
    vocab = [
        "".join(chars) for size in (1, 2, 3) for chars in product("ab▁", repeat=size)
    ]
    pieces = [
        serialize_piece("<unk>", 0, 2),
        *(serialize_piece(f"<0x{value:02X}>", 0, 6) for value in range(256)),
    ]
    pieces += [
        serialize_piece(text, -len(text) - rng.randrange(1024) / 1024, 1)
        for text in vocab
    ]
    unigram_byte_fallback_spec = encode_field(2, b"\x18\x01\x98\x02\x01")
    preserve_whitespace_spec = encode_field(3, b"\x20\x00")
    return b"".join(pieces) + unigram_byte_fallback_spec + preserve_whitespace_spec


@pytest.mark.parametrize("chunk_chars", [1, 7, 64, 32_768])
def test_encoding_matches_sentencepiece_and_round_trips_for_any_chunk_size(
    spark, chunk_chars
):
    texts = make_adversarial_texts()
    path = get_tokenizer_model_path()
    decoded_df = decode_pieces(
        encode_pieces(make_corpus(spark, texts), path, chunk_chars).drop("text"), path
    )
    assert collect_by_id(decoded_df, "token_ids", "text") == list(
        zip(SentencePieceProcessor(path).encode(texts), texts)
    )


@pytest.mark.parametrize("chunk_chars", [5, 32_768])
def test_unigram_encoding_has_maximum_likelihood(spark, tmp_path, chunk_chars):
    (path := tmp_path / "unigram.model").write_bytes(build_unigram_model())
    processor = SentencePieceProcessor(str(path))
    rng = random.Random(6)
    texts = ["".join(rng.choices("aabb é", k=size)) for size in range(1, 200, 9)]
    token_ids = collect_by_id(
        encode_pieces(make_corpus(spark, texts), str(path), chunk_chars), "token_ids"
    )
    assert processor.decode(token_ids) == texts
    for actual, expected in zip(token_ids, processor.encode(texts)):
        assert sum(processor.get_score(actual)) == sum(processor.get_score(expected))


def test_verify_flags_texts_that_fail_round_trip(spark):
    docs = make_corpus(
        spark, [None, "short", "a▁b", "longer than a chunk", "longer▁than a chunk"]
    )
    encoded_df = encode_pieces(docs, get_tokenizer_model_path(), 8, verify=True)
    assert collect_by_id(encoded_df, "round_trip") == [True, True, False, True, False]


@pytest.mark.parametrize("length", [1, 2, 3, 8, 13])
def test_max_plus_scan_finds_max_weight_path(length):
    rng = np.random.default_rng(length)
    sizes = [1, *rng.integers(1, 5, length)]
    matrices = [
        rng.integers(-3, 1, shape).astype(float) for shape in zip(sizes, sizes[1:])
    ]
    states = max_plus.find_best_path(matrices)
    weight = sum(
        matrix[transition]
        for matrix, transition in zip(matrices, zip(states, states[1:]), strict=True)
    )
    assert weight == reduce(max_plus.product, matrices).max()


def test_full_segment_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("tillhouse.llm.piece_codec._KNOWN_SEGMENTS", 10)
    processor = SentencePieceProcessor(get_tokenizer_model_path())
    texts = make_adversarial_texts()
    codec = Codec(processor.serialized_model_proto())
    for _ in range(2):
        assert codec.encode(pa.array(texts))[
            "token_ids"
        ].to_pylist() == processor.encode(texts)


def test_decode_handles_null_special_and_invalid_token_ids(spark):
    processor = SentencePieceProcessor(get_tokenizer_model_path())
    (hello_id,), partial_utf8_id = processor.encode("Hello"), processor.piece_to_id(
        "<0xE2>"
    )
    sequences = [
        None,
        [],
        [processor.bos_id(), hello_id, processor.eos_id()],
        [hello_id, None, 99_999, -1, partial_utf8_id],
    ]
    decoded_df = decode_pieces(
        create_literal_df(
            spark, enumerate(sequences), "doc_id int, token_ids array<int>"
        ),
        get_tokenizer_model_path(),
    )
    assert collect_by_id(decoded_df, "text") == [
        "",
        "",
        "Hello",
        "Hello" + "\ufffd" * 4,
    ]
