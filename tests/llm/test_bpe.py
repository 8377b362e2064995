import hashlib
import random
import sys
from array import array

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import collect_by_id, make_edge_case_rows, random_text, table
from triplake.llm import queries
from triplake.llm.bpe import (
    StreamEncoder,
    Tokenizer,
    decode_tokens,
    encode_texts,
    tokenizer_path,
)
from triplake.llm.transducer import IncrementalDecoder, MergeTransducer

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
EDGE_CASE_TEXTS = [
    "It's 12,345.6 o'clock -- WE'LL see!!  \t\r\n x",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "ΟΔΟΣ İstanbul ẞ e\u0301 A\u030a \u212b \u1100\u1161 ½ ² ٣ 😀👍🏽 中文",
    "\x00\x1c\x1f\x7f\x85\xa0\u180e\u200b\u2028\u3000\ufeff\ufffd",
    "a" * 9001 + " " + "ab" * 7000 + "!" * 5000,
]
FRAGMENTS = [
    *"aE'! \n1\u0301\u0323\u1100\u1161\u11a8中İΣ",
    "re",
    "ll",
    "  ",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def pair(request):
    path = tokenizer_path(request.param)
    return Tokenizer.from_file(path), tokenizers.Tokenizer.from_file(str(path))


def encode_in_batch(tokenizer, text):
    return tokenizer.encode(["", text, "b <|endoftext|> 中 c"])[1].as_py()


def merge_by_brute_force(tokens, merges):
    for left, right, merged in merges:
        pos = 0
        while pos < len(tokens) - 1:
            if tokens[pos : pos + 2] == [left, right]:
                tokens[pos : pos + 2] = [merged]
            pos += 1
    return tokens


def test_edge_case_texts_and_long_words_match_reference(pair, sample):
    tokenizer, reference = pair
    long_word = "".join(
        filter(
            str.isalpha, "".join(doc["text"] for doc in table(sample, "documents")[:30])
        )
    )
    assert len(long_word) > 10 * tokenizer.transducer.capacity
    for text in [*EDGE_CASE_TEXTS, long_word]:
        ids, decoder = encode_in_batch(tokenizer, text), tokenizer.decoder()
        assert ids == reference.encode(text, add_special_tokens=False).ids
        decoded = "".join(decoder.feed([token]) for token in ids) + decoder.finish()
        assert decoded == reference.decode(ids, skip_special_tokens=False)


@settings(max_examples=500, deadline=None)
@given(st.text("aS'!1é \n\t\xa0\x1c\u2003", max_size=14))
def test_mixed_whitespace_matches_reference(pair, text):
    tokenizer, reference = pair
    assert (
        encode_in_batch(tokenizer, text)
        == reference.encode(text, add_special_tokens=False).ids
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=9).map("".join), max_size=3),
    st.integers(1, 20),
)
def test_encoding_is_independent_of_window_boundaries(pair, texts, window):
    tokenizer, reference = pair
    assert tokenizer.encode(texts, window).to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_stream_encoder_buffer_is_bounded_for_long_texts_and_words(pair):
    tokenizer, reference = pair
    rng = random.Random(1)
    runs = [
        "".join(rng.choices(alphabet, k=30_000))
        for alphabet in ("ethans", "é中e", "'!=", " \n", "12")
    ]
    for text, repeats, chunk_size in (
        ("s".join(runs), 1, 1777),
        (f" {random_text(1, 20_000)}", 40, 100_003),
    ):
        encoder = StreamEncoder(tokenizer)
        ids = []
        full_text = text * repeats
        for start in range(0, len(full_text), chunk_size):
            ids += (
                encoder.feed(full_text[start : start + chunk_size])
                .flatten()
                .to_numpy()
                .tolist()
            )
            assert encoder.held_bytes < tokenizer.transducer.capacity + 64
        assert (
            ids + encoder.finish()
            == reference.encode(text, add_special_tokens=False).ids * repeats
        )
        assert encoder.held_bytes == 0


def test_every_character_matches_reference(pair):
    tokenizer, reference = pair
    code_points = [
        cp
        for cp in range(sys.maxunicode + 1)
        if not 0xD800 <= cp < 0xE000 and cp < 0x33500
    ]
    texts = [f"a{chr(cp)}b {chr(cp)}" for cp in [*range(0x300), *range(0x2000, 0x2070)]]
    for start in range(0, len(code_points), 512):
        texts.append(
            " ".join(f"a{chr(cp)}\u0301b" for cp in code_points[start : start + 512])
        )
    for text in texts:
        assert (
            encode_in_batch(tokenizer, text)
            == reference.encode(text, add_special_tokens=False).ids
        ), ascii(text[:3])


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 25))
def test_lookahead_is_sufficient_for_any_merge_list(seed, max_merges):
    rng = random.Random(seed)
    merges = []
    tokens = [0, 1, 2]
    for merged in range(3, 3 + max_merges):
        pair = rng.choice(tokens[:8]), rng.choice(tokens)
        if pair not in [merge[:2] for merge in merges]:
            merges.append((*pair, merged))
            tokens.append(merged)
    long_word = bytes(rng.choices(range(3), k=400))
    transducer = MergeTransducer(range(3), range(3), merges)
    words = [long_word, *(long_word[size : 2 * size] for size in range(1, 60, 3))]
    encoded = [array("i", packed).tolist() for packed in transducer.encode_words(words)]
    assert encoded == [merge_by_brute_force(list(word), merges) for word in words]


def test_merge_chain_determines_lookahead():
    chain = [(4 - step, 5 - step, 6 + step) for step in range(5)]
    assert MergeTransducer(range(6), range(6), chain).lookahead == 5
    assert MergeTransducer(range(6), range(6), chain[::-1]).lookahead == 1


def test_decoder_buffers_incomplete_utf8_sequence():
    decoder = IncrementalDecoder([b"a\xe2", b"\x82", b"\xac"])
    assert [
        decoder.feed([0]),
        decoder.feed([1]),
        decoder.feed([2]),
        decoder.feed([0]),
    ] == ["a", "", "€", "a"]
    assert decoder.finish() == "\ufffd"


def test_round_trip_handles_edge_case_rows_and_empty_input(spark, odd, no_documents):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    decoded = decode_tokens(encode_texts(odd, tokenizer), tokenizer).collect()
    assert sorted(row.decoded for row in decoded) == sorted(
        row[1] or "" for row in make_edge_case_rows()
    )
    assert decode_tokens(encode_texts(no_documents, tokenizer), tokenizer).count() == 0
    invalid_ids_df = spark.createDataFrame(
        [(None, "x"), ([None, -1, 10**6, 64], "y")],
        "token_ids array<int>, decoded string",
    )
    assert [
        row.decoded for row in decode_tokens(invalid_ids_df, tokenizer).collect()
    ] == ["", "a"]


def test_query_matches_reference(spark, sample):
    reference = tokenizers.Tokenizer.from_file(
        str(tokenizer_path(queries.WORD_TOKENIZER))
    )
    result = collect_by_id(queries.bpe_round_trip(spark, str(sample)))
    for doc in table(sample, "documents"):
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        assert tuple(result[doc["doc_id"]]) == (doc["doc_id"], len(ids), *digests)
