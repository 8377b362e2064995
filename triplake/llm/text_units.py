"""Tokenize text for language model scoring and split its bytes into *units*.

Text is lowercased (ASCII only) and split on ASCII whitespace. The tokens are the words plus an end-of-text token.

A unit contains some bytes plus everything their contexts depend on. Equal units therefore cost the same number
of bits at any position, and the cost of a text is the sum over its units. Bit-level computation runs once per
distinct unit, and a corpus has far fewer distinct units than bytes. There are three unit formats:

- A *head* represents one of the first `HEAD_BYTES` bytes of a token. It stores the 5 preceding bytes, the byte
  itself, the byte predicted by a match, and a tag holding its position in the token.
- A *tail* represents the rest of a token and may be empty. Its contexts do not extend before the start of the
  token, so it is encoded as the token itself.
- A *matched tail* is a tail that a match extends into. It stores the token, the match length (4 bytes), the last
  predicted byte, and a tag.

A *match* predicts the token that followed the most recent occurrence of the previous two tokens in the same text.
It is long if the two tokens before those also match, and it ends at the first mispredicted byte.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from triplake.llm.hashing import ragged_range

WORD_END, TEXT_END = b" ", b"\n"
HISTORY_BYTES, HEAD_BYTES, MATCH_BYTES = 5, 4, 6
# The tag is the last byte of a unit. Bits 2 and 3 encode the match type: 0 for none, 1 for short, 2 for long.
HEAD_TAG, MATCHED_TAIL_TAG = 0x80, 0x40


class Units(NamedTuple):
    """The ``heads`` (as little-endian integers) and ``tails`` of a batch of texts, with each unit's text index."""

    heads: np.ndarray
    head_owners: np.ndarray
    tails: pa.DictionaryArray
    tail_owners: np.ndarray


def token_stream(text: bytes) -> bytes:
    """Serialize a text as a token stream: each word followed by `WORD_END`, then a final `TEXT_END`."""
    return WORD_END.join([*text.lower().split(), TEXT_END])


def find_units(streams: Sequence[bytes]) -> Units:
    """Extract units from complete token streams, treating each stream as left-padded with spaces."""
    padded = np.frombuffer(
        b"".join([WORD_END * HISTORY_BYTES, *streams, bytes(8)]), np.uint8
    )
    data = padded[HISTORY_BYTES:-8]
    offsets = np.append(
        0, np.flatnonzero((data == ord(WORD_END)) | (data == ord(TEXT_END))) + 1
    ).astype(np.int32)
    tokens = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, (offsets, data))]
    )
    starts, sizes = offsets[:-1], np.diff(offsets)
    text_starts = np.cumsum([0, *map(len, streams)])
    text_indices = np.repeat(
        np.arange(len(streams), dtype=np.int32),
        np.diff(np.searchsorted(starts, text_starts)),
    )

    match_types, match_lengths, last_predicted = np.zeros((3, len(tokens)), np.int64)
    dict_encoded = tokens.dictionary_encode()
    codes = dict_encoded.indices.to_numpy().copy()
    matched, match_sources, is_long = _matches(codes, text_indices)
    match_types[matched], match_lengths[matched] = 1 + is_long, np.minimum(
        sizes[matched], sizes[match_sources]
    )
    match_indices, byte_offsets = ragged_range(match_lengths[matched])
    is_mismatch = (
        data[starts[matched][match_indices] + byte_offsets]
        != data[starts[match_sources][match_indices] + byte_offsets]
    )
    np.minimum.at(
        match_lengths,
        matched[match_indices[is_mismatch]],
        byte_offsets[is_mismatch] + 1,
    )
    last_predicted[matched] = data[starts[match_sources] + match_lengths[matched] - 1]

    windows = np.ndarray(len(data), "<i8", padded, strides=(1,))
    heads = []
    head_text_indices = []
    for head_offset in range(HEAD_BYTES):
        token_indices = np.flatnonzero(sizes > head_offset)
        positions = starts[token_indices] + head_offset
        head = windows[positions] & (1 << 48) - 1
        near_start = np.flatnonzero(
            positions - text_starts[text_indices[token_indices]] < HISTORY_BYTES
        )
        padding_mask = (
            1
            << 8
            * (
                HISTORY_BYTES
                - positions[near_start]
                + text_starts[text_indices[token_indices[near_start]]]
            )
        ) - 1
        head[near_start] = head[near_start] & ~padding_mask | windows[0] & padding_mask
        matched_heads = np.flatnonzero(match_lengths[token_indices] > head_offset)
        matched_tokens = token_indices[matched_heads]
        predicted = np.where(
            match_lengths[matched_tokens] == head_offset + 1,
            last_predicted[matched_tokens],
            data[positions[matched_heads]],
        )
        head[matched_heads] |= predicted << 48 | match_types[matched_tokens] << 58
        heads.append(head.view("<u8") | np.uint64((HEAD_TAG | head_offset) << 56))
        head_text_indices.append(text_indices[token_indices])

    matched_tail_indices = np.flatnonzero(match_lengths > HEAD_BYTES)
    match_metadata = (
        match_lengths[matched_tail_indices]
        | last_predicted[matched_tail_indices] << 32
        | (MATCHED_TAIL_TAG | match_types[matched_tail_indices] << 2) << 40
    )
    matched_tails = pc.binary_join_element_wise(
        tokens.take(matched_tail_indices), pack_units(match_metadata, MATCH_BYTES), b""
    )
    codes[matched_tail_indices] = len(dict_encoded.dictionary) + np.arange(
        len(matched_tail_indices)
    )
    tails = pa.DictionaryArray.from_arrays(
        codes, pa.concat_arrays([dict_encoded.dictionary, matched_tails])
    )
    return Units(
        np.concatenate(heads), np.concatenate(head_text_indices), tails, text_indices
    )


def pack_units(values: np.ndarray, byte_width: int = 8) -> pa.BinaryArray:
    """Pack the low ``byte_width`` bytes of each 64-bit integer into a binary array."""
    data = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :byte_width].tobytes()
    offsets = np.arange(len(values) + 1, dtype=np.int32) * byte_width
    return pa.Array.from_buffers(
        pa.binary(), len(values), [None, *map(pa.py_buffer, (offsets, data))]
    )


def is_head() -> Column:
    return F.substring("unit", -1, 1) >= F.lit(bytes([HEAD_TAG]))


def head_byte() -> Column:
    return F.substring("unit", HISTORY_BYTES + 1, 1)


def token_of_unit() -> Column:
    """Extract the token from a tail unit. Heads are returned unchanged, so they never equal a token."""
    is_matched_tail = (
        F.substring("unit", -1, 1) >= F.lit(bytes([MATCHED_TAIL_TAG]))
    ) & ~is_head()
    return F.substring(
        "unit", 1, F.length("unit") - F.when(is_matched_tail, MATCH_BYTES).otherwise(0)
    )


def _matches(
    codes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find tokens whose preceding bigram occurred earlier in the same text.

    Return their indices, the indices of the tokens that last followed each bigram, and whether all four
    preceding tokens match.
    """
    bigram_ids = (
        pa.array(codes[:-2].astype(np.int64) << 32 | codes[1:-1])
        .dictionary_encode()
        .indices.to_numpy()
    )
    # Sorting keys with the position packed into the low bits is several times faster than an argsort.
    sorted_keys = np.sort(
        bigram_ids.astype(np.int64) << 32 | np.arange(2, len(bigram_ids) + 2)
    )
    repeats = np.flatnonzero(sorted_keys[1:] >> 32 == sorted_keys[:-1] >> 32)
    matched = sorted_keys[repeats + 1] & 0xFFFFFFFF
    match_sources = sorted_keys[repeats] & 0xFFFFFFFF
    is_same_text = text_indices[matched] == text_indices[match_sources - 2]
    matched = matched[is_same_text]
    match_sources = match_sources[is_same_text]
    is_long = (match_sources >= 4) & (
        text_indices[matched] == text_indices[match_sources - 4]
    )
    for lag in (3, 4):
        is_long &= codes[matched - lag] == codes[match_sources - lag]
    return matched, match_sources, is_long
