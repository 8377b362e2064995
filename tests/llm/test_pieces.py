import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.corpus import collect_by_id, make_edge_case_rows, table
from triplake.llm import infilling, queries, token_lists
from triplake.llm.bpe import tokenizer_path
from triplake.llm.pieces import (
    LibraryMismatchError,
    PieceModel,
    decode_pieces,
    encode_pieces,
)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "It's 12,345.6 o'clock -- WE'LL see!!  \t\r\n x ",
    "<s> </s><unk> <0x41> ▁marked▁▁ spaces ▁",
    "ΟΔΟΣ İstanbul é ½ 😀👍🏽 中文龘 \x00\x7f\xa0　﻿�",
    "x".join(" " * length for length in range(70)),
    "a" * 9001 + " " + "ab" * 7000 + "=" * 5000,
]


@pytest.fixture(scope="module")
def serialized():
    return tokenizer_path(queries.PIECE_TOKENIZER).read_bytes()


@pytest.fixture(scope="module")
def model(serialized):
    return PieceModel(serialized)


@pytest.fixture(scope="module")
def library(serialized):
    return SentencePieceProcessor(model_proto=serialized)


def merge_by_brute_force(word, library):
    symbols = list(word)
    while True:
        ids = [
            library.piece_to_id((left + right).replace(" ", "▁"))
            for left, right in zip(symbols, symbols[1:])
        ]
        candidates = [
            (-library.get_score(piece_id), i)
            for i, piece_id in enumerate(ids)
            if piece_id != library.unk_id()
        ]
        if not candidates:
            return symbols
        _, i = min(candidates)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]


def test_edge_case_texts_and_unicode_characters_match_sentencepiece(model, library):
    code_points = [
        code_point for code_point in range(0x20000) if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(f"a{chr(code_point)}" for code_point in code_points),
    ]
    ids = model.encode(texts, check_texts=True)
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@settings(max_examples=400, deadline=None)
@given(st.text("ethars .-é\n", max_size=30))
def test_merge_prefers_highest_scoring_then_leftmost_pair(model, library, word):
    assert model.merge(word) == merge_by_brute_force(word, library)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [0, 1, 2, 35, 132, 153, 172, 198, 229, 243, 259, 264, 28705]
            ),
            max_size=6,
        )
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(model, library, id_lists):
    decoded = model.decode(pa.array([[5], *id_lists], pa.list_(pa.int32()))[1:])
    assert decoded.to_pylist() == [
        library.decode(ids) if ids else "" for ids in id_lists
    ]


def test_cache_eviction_does_not_affect_encoding(serialized, library, monkeypatch):
    monkeypatch.setattr(token_lists, "MEMO_BYTES", 1000)
    small_cache_model = PieceModel(serialized)
    for text in EDGE_CASE_TEXTS * 2:
        assert small_cache_model.encode(
            [text, "the end"]
        ).to_pylist() == library.encode([text, "the end"])
    assert len(small_cache_model._memo.known) < 10


def test_incorrect_merge_raises_library_mismatch_error(serialized, monkeypatch):
    monkeypatch.setattr(PieceModel, "merge", lambda _, word: list(word))
    with pytest.raises(LibraryMismatchError, match="' the'"):
        PieceModel(serialized).encode(["the"])


def test_applies_supported_settings_and_rejects_unsupported(serialized):
    # A later field of a protocol buffer overrides an earlier one.
    no_dummy_prefix = serialized + b"\x1a\x02\x18\x00"
    ids = PieceModel(no_dummy_prefix).encode(EDGE_CASE_TEXTS, check_texts=True)
    assert (
        PieceModel(no_dummy_prefix).decode(ids[1:3]).to_pylist() == EDGE_CASE_TEXTS[1:3]
    )
    unigram = b"\x12\x02\x18\x01"
    space_as_suffix = b"\x12\x03\xc0\x01\x01"
    unused_piece = b"\x0a\x07\x0a\x03<u>\x18\x05"
    for setting in (unigram, space_as_suffix, unused_piece):
        with pytest.raises(ValueError, match="supported"):
            PieceModel(serialized + setting)


@pytest.fixture(
    scope="module",
    params=["defined", "across words", "squeezing", "folding", "folding unspaced"],
)
def variant(request, serialized):
    """Return a variant of the public model and its reference SentencePieceProcessor.

    Every variant adds user-defined pieces, and some also override the normalizer settings.
    """
    if request.param == "squeezing":
        serialized += b"\x1a\x02\x20\x01"
    elif request.param.startswith("folding"):
        whitespace_options = dict(
            add_dummy_prefix=request.param == "folding", remove_extra_whitespaces=True
        )
        normalizer = SentencePieceNormalizer(
            rule_name="nmt_nfkc_cf", escape_whitespaces=True, **whitespace_options
        )
        serialized += normalizer.serialized_model_proto()
    pieces = [
        "<P>",
        "<P><S>",
        " <S>",
        "\n\n",
        "é" * 100,
        *["e t"] * (request.param == "across words"),
    ]
    model = PieceModel(serialized).with_pieces(pieces)
    return model, SentencePieceProcessor(model_proto=model._serialized)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"<>et \n\t▁Éﬁ½龘\xa0", "<P>", "<S>", "The", "é" * 60])
        ).map("".join)
    )
)
def test_user_defined_pieces_and_normalizers_match_sentencepiece(variant, texts):
    model, library = variant
    texts = [*texts, *EDGE_CASE_TEXTS[:5]]
    ids = model.encode(texts)
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode(ids).to_pylist() == [
        library.decode(id_list) if id_list else "" for id_list in ids.to_pylist()
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([0, 1, 35, 172, 198, 259, 264, 28705, 32000, 32002]),
            max_size=6,
        )
    )
)
def test_decoding_with_model_variants_matches_sentencepiece(variant, id_lists):
    model, library = variant
    decoded = model.decode(pa.array([[5], *id_lists], pa.list_(pa.int32()))[1:])
    assert decoded.to_pylist() == [
        library.decode(ids) if ids else "" for ids in id_lists
    ]


@pytest.mark.parametrize("pieces", [[""], ["<P>", "<P>"], [" the"], ["<s>"]])
def test_rejects_empty_duplicate_or_existing_pieces(model, pieces):
    with pytest.raises(ValueError, match="new"):
        model.with_pieces(pieces)


def test_infilling_sentinels_encode_as_single_tokens(model, odd):
    extended_model = model.with_pieces(infilling.Sentinels())
    infilled_df = infilling.fill_in_middle(
        odd, infilling.InfillingConfig(percent=100, suffix_first_percent=0)
    )
    psm_df = infilled_df.filter("form = 'psm'").selectExpr("doc_id", "output AS text")
    encoded = encode_pieces(
        psm_df, extended_model, decode=True, check_texts=True
    ).collect()
    assert {
        tuple(token for token in row.token_ids if token >= 32000) for row in encoded
    } == {(32000, 32001, 32002)}
    assert sorted(row.decoded for row in encoded) == sorted(
        row.text for row in psm_df.collect()
    )


def test_round_trips_edge_case_rows_and_handles_empty_input(
    spark, serialized, odd, no_documents
):
    model = PieceModel(serialized)
    decoded = (
        decode_pieces(encode_pieces(odd, model, check_texts=True), model)
        .select("doc_id", "decoded")
        .collect()
    )
    assert sorted(map(tuple, decoded), key=repr) == sorted(
        ((row[0], row[1] or "") for row in make_edge_case_rows()), key=repr
    )
    assert encode_pieces(no_documents, model, decode=True).count() == 0
    invalid_input = [(None, "x"), ([None, -1, 10**6, 264], "y")]
    invalid_input = spark.createDataFrame(
        invalid_input, "token_ids array<int>, decoded string"
    )
    assert [row.decoded for row in decode_pieces(invalid_input, model).collect()] == [
        "",
        "a",
    ]


def test_query_matches_sentencepiece(spark, sample, library):
    result = collect_by_id(queries.sentencepiece_round_trip(spark, str(sample)))
    for doc in table(sample, "documents"):
        ids = library.encode(doc["text"])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), library.decode(ids))
        ]
        assert tuple(result.pop(doc["doc_id"])) == (doc["doc_id"], len(ids), *digests)
    assert not result
