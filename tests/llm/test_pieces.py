"""Tests for the transducer's parity with the SentencePiece library and for lossless round trips."""

import random
import struct
from functools import cache

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from reviewmart.llm import piece_transducer, pieces, queries
from reviewmart.llm.piece_model import PieceType, PieceModel
from reviewmart.llm.piece_transducer import PieceTransducer
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df

UNIGRAM, BPE = 1, 2


def encode_bytes_field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited Protocol Buffers field."""
    varint_groups = [
        len(payload) >> shift & 127
        for shift in range(0, len(payload).bit_length() or 1, 7)
    ]
    return (
        bytes(
            [
                field_number << 3 | 2,
                *(group | 128 for group in varint_groups[:-1]),
                varint_groups[-1],
            ]
        )
        + payload
    )


@cache
def compiled_rules(name: str) -> bytes:
    return SentencePieceNormalizer(rule_name=name).serialized_normalizer_spec()


def build_model_file(
    scores: dict,
    algorithm: int,
    remove_extra_whitespaces: bool = False,
    byte_fallback: bool = True,
    rules: str | None = None,
) -> bytes:
    """Serialize a synthetic vocabulary as a SentencePiece model, optionally with a built-in normalisation rule set."""
    byte_pieces = (
        [(f"<0x{byte:02X}>", 0, PieceType.BYTE) for byte in range(256)]
        if byte_fallback
        else []
    )
    entries = [("<unk>", 0, PieceType.UNKNOWN), *byte_pieces]
    entries += [(text, score, PieceType.NORMAL) for text, score in scores.items()]
    piece_fields = [
        encode_bytes_field(
            1,
            encode_bytes_field(1, text.encode())
            + struct.pack("<BfBB", 21, score, 24, piece_type),
        )
        for text, score, piece_type in entries
    ]
    trainer_spec = bytes([24, algorithm, 152, 2, byte_fallback])
    normaliser_spec = bytes([32, remove_extra_whitespaces])
    character_map = compiled_rules(rules) if rules else b""
    return b"".join(
        [
            *piece_fields,
            encode_bytes_field(2, trainer_spec),
            encode_bytes_field(
                3, character_map + normaliser_spec + bytes([24, 1, 40, 1])
            ),
        ]
    )


def small_vocabulary(rng: random.Random) -> dict[str, float]:
    vocabulary = {
        *"abé▁",
        *("".join(rng.sample("abé▁", rng.randint(2, 4))) for _ in range(40)),
    }
    return {text: -rng.randrange(1, 4096) / 256 for text in sorted(vocabulary)}


def assert_matches_sentencepiece(model: bytes, texts: list[str]) -> None:
    transducer = PieceTransducer(PieceModel.parse(model))
    processor = SentencePieceProcessor(model_proto=model)
    token_ids = transducer.encode(
        transducer.normalise(pa.array(texts).cast(pa.binary()))
    )
    assert token_ids.to_pylist() == processor.encode(texts)
    assert transducer.decode(token_ids).cast(pa.string()).to_pylist() == [
        processor.decode(ids) for ids in token_ids.to_pylist()
    ]


@pytest.fixture(params=[255, 0], ids=["side by side", "one by one"])
def both_searches(request, monkeypatch):
    monkeypatch.setattr(piece_transducer, "LOCKSTEP_BYTES", request.param)


@pytest.mark.usefixtures("both_searches")
def test_encoding_matches_sentencepiece_on_random_piece_sequences(model_path):
    rng = random.Random(8)
    processor = SentencePieceProcessor(model_file=model_path)
    fragments = (
        processor.id_to_piece(list(range(259, 32_000)))
        + [" ", "  ", " " * 13, "\n", "\U0001f9ff", "=="] * 900
    )
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(1500)]
    texts += [character * count for character in " a=" for count in range(300)]
    assert_matches_sentencepiece(processor.serialized_model_proto(), texts)


@pytest.mark.usefixtures("both_searches")
@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("squeezes_spaces", [False, True])
@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
def test_encoding_matches_sentencepiece_on_small_unigram_and_bpe_vocabularies(
    algorithm, squeezes_spaces, byte_fallback
):
    rng = random.Random(algorithm)
    scores = small_vocabulary(rng)
    texts = ["".join(rng.choices("aabbé  ж", k=rng.randint(0, 9))) for _ in range(600)]
    assert_matches_sentencepiece(
        build_model_file(scores, algorithm, squeezes_spaces, byte_fallback), texts
    )


@pytest.mark.parametrize("squeezes_spaces", [False, True])
@pytest.mark.parametrize("rules", ["nfkc", "nmt_nfkc", "nmt_nfkc_cf"])
def test_character_map_normalisation_matches_sentencepiece(rules, squeezes_spaces):
    rng = random.Random(5)
    # Characters that normalisation composes, expands, removes or maps to spaces, plus combining marks.
    edge_case_chars = "aeAÉ  ▁\t\n\0\x01\u0301\u0302\u0323\u00a0\u00a8\u200b\u1100\u1161\u11a8ｶﾞﬁ½㌀\ufdfa\U0001d400"
    texts = [
        "".join(rng.choices(edge_case_chars, k=rng.randint(0, 9))) for _ in range(3000)
    ]
    texts += [
        "".join(map(chr, range(start, start + 64))) for start in range(0, 0xD800, 64)
    ]
    model = build_model_file(small_vocabulary(rng), BPE, squeezes_spaces, rules=rules)
    assert_matches_sentencepiece(model, texts)
    assert_matches_sentencepiece(model, ["", "ab"])
    assert PieceTransducer(PieceModel.parse(model)).normalise(
        pa.nulls(1, pa.binary())
    ).to_pylist() == [None]


def test_encodes_corpus_with_default_sentencepiece_settings(spark, tmp_path):
    model = build_model_file(
        small_vocabulary(random.Random(6)),
        UNIGRAM,
        True,
        byte_fallback=False,
        rules="nmt_nfkc",
    )
    (tmp_path / "default.model").write_bytes(model)
    round_trip_by_text = {
        "ab ba": True,
        "ａｂ  e\u0301": False,
        "a жж b": False,
        "": True,
    }
    encoded_df = pieces.encode(
        make_df(spark, enumerate(round_trip_by_text)), str(tmp_path / "default.model")
    )
    processor = SentencePieceProcessor(model_proto=model)
    assert collect_sorted_rows(encoded_df, "doc_id", "token_ids", "round_trip") == [
        (doc_id, processor.encode(text), round_trip_by_text[text])
        for doc_id, text in enumerate(round_trip_by_text)
    ]


def test_rejects_models_with_unsupported_features():
    user_defined_piece = encode_bytes_field(
        1, encode_bytes_field(1, b"<sep>") + bytes([24, PieceType.USER_DEFINED])
    )
    for extra_field, feature in (
        (user_defined_piece, "user-defined"),
        (encode_bytes_field(5, encode_bytes_field(2, b"rules")), "decoded text"),
    ):
        with pytest.raises(ValueError, match=feature):
            PieceModel.parse(build_model_file({"a": -1}, BPE) + extra_field)


def test_encoding_matches_sentencepiece_on_sample_data(
    spark, sample_data, sample_docs, model_path
):
    token_ids = SentencePieceProcessor(model_file=model_path).encode(
        [doc["text"] for doc in sample_docs]
    )
    expected = sorted(
        (doc["doc_id"], ids, len(ids), True) for doc, ids in zip(sample_docs, token_ids)
    )
    assert (
        collect_sorted_rows(queries.encoded_documents(spark, sample_data)) == expected
    )


def test_round_trip_preserves_edge_case_and_long_texts(spark):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "<s> <unk> <0x41>",
                "ab" * 100_000,
                "many words " * 300_000,
            ]
        )
    ] * 2
    encoded_df = pieces.encode(
        make_df(spark, rows).selectExpr("*", "'old' AS token_ids")
    )
    assert collect_sorted_rows(
        pieces.decode(encoded_df.drop("text")), "doc_id", "text", "round_trip"
    ) == [(*row, True) for row in sorted(rows, key=lambda row: row[0])]


def test_inputs_that_cannot_round_trip_have_defined_output(spark):
    assert collect_sorted_rows(
        pieces.encode(make_df(spark, [(1, "a▁b")])), "round_trip"
    ) == [(False,)]
    token_ids_df = make_df(
        spark,
        enumerate([[1, 272, 2], [272, -1, None, 10**12], [272, 258]]),
        "id int, token_ids array<long>",
    )
    assert collect_sorted_rows(pieces.decode(token_ids_df), "id", "text") == [
        (0, "the"),
        (1, "the" + " ⁇ " * 3),
        (2, "the�"),
    ]
