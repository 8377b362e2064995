"""Align the output of two tokenizers, A and B, on the same text by byte offset.

When an A token and a B token end at the same offset, they are *linked* and close a *group*: the A tokens and
B tokens since the previous shared boundary decode to the same bytes. `triplake.llm.pair_index` counts links
across a corpus to map each token in one vocabulary to its counterparts in the other.
"""

from collections.abc import Sequence
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from triplake.llm import tasks, token_lists

# Bit width of a packed token id.
ID_BITS = 20

_CHUNK_BYTES = 2 << 20
_SCHEMA = (
    "a_ids array<int>, b_ids array<int>, a_ends array<int>, b_ends array<int>, notation string, "
    "links array<struct<a_id: int, b_id: int, count: int>>"
)
# Separator after an id in the notation: within a token list, after A's tokens, after a group, after the last group.
_SEPARATORS = (",", "|", ";", "")


class Encoder(Protocol):
    """A tokenizer, such as `bpe.Tokenizer` or `pieces.PieceModel`. ``spellings`` maps each token id to its bytes."""

    spellings: pa.BinaryArray

    def encode(self, texts: Sequence[str]) -> pa.ListArray: ...


class TokenizerConfig(NamedTuple):
    """A tokenizer and whether it adds its own prefix space. If it does not, one is prepended to its input."""

    encoder: Encoder
    adds_space: bool = False


class Aligner:
    """Aligns texts between tokenizers ``a`` and ``b``. Both outputs must decode to the text with a prefix space."""

    def __init__(self, a: TokenizerConfig, b: TokenizerConfig):
        self._sides = a, b
        vocab_size = max(len(config.encoder.spellings) for config in self._sides)
        if vocab_size > 1 << ID_BITS:
            raise ValueError(f"A vocabulary may have at most {1 << ID_BITS} ids")
        self._numerals = pa.array(
            [
                f"{token_id}{sep}"
                for token_id in range(vocab_size)
                for sep in _SEPARATORS
            ]
        )

    def align(self, texts: Sequence[bytes]) -> list[pa.Array]:
        """Compute the `align_tokens` output columns for UTF-8 texts."""
        a, b = self._faithful_tokens(texts)
        # Both outputs decode to the same bytes for every text, so end offsets can be compared across the whole batch.
        a_byte_ends, b_byte_ends = (
            np.cumsum(
                pc.binary_length(config.encoder.spellings)
                .to_numpy()
                .take(ids.values.to_numpy())
            )
            for config, ids in zip(self._sides, (a, b))
        )
        b_index_by_end = np.full(a_byte_ends.max(initial=0) + 1, -1, np.int32)
        b_index_by_end[b_byte_ends] = np.arange(len(b_byte_ends))
        matches = b_index_by_end[a_byte_ends]
        a_link_idx = np.flatnonzero(matches >= 0)
        b_link_idx = matches[a_link_idx]

        offsets = np.searchsorted(a_link_idx, a.offsets.to_numpy())
        text_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))
        a_ends, b_ends = (
            pa.ListArray.from_arrays(
                offsets,
                (link_idx + 1 - ids.offsets.to_numpy()[text_idx]).astype(np.int32),
            )
            for ids, link_idx in ((a, a_link_idx), (b, b_link_idx))
        )
        links = _count_links(
            text_idx,
            a.values.to_numpy()[a_link_idx],
            b.values.to_numpy()[b_link_idx],
            len(texts),
        )
        return [
            a,
            b,
            a_ends,
            b_ends,
            self._notation(a, b, a_link_idx, b_link_idx),
            links,
        ]

    def _faithful_tokens(self, texts: Sequence[bytes]) -> list[pa.ListArray]:
        """Encode each text with both tokenizers. A text gets no ids if it is empty or fails either round trip."""
        strings = [text.decode(errors="replace") for text in texts]
        expected = [b" " + text for text in texts]
        is_valid = np.array(list(map(bool, texts)))
        encoded = []
        for encoder, adds_space in self._sides:
            encoded.append(
                encoder.encode(
                    strings if adds_space else [" " + text for text in strings]
                )
            )
            is_valid &= np.asarray(
                pc.equal(
                    token_lists.spelled(encoded[-1], encoder.spellings),
                    pa.array(expected),
                )
            )
        take_idx = np.where(is_valid, np.arange(len(texts)), len(texts))
        return [
            pa.concat_arrays([ids, pa.array([[]], ids.type)]).take(take_idx)
            for ids in encoded
        ]

    def _notation(
        self,
        a: pa.ListArray,
        b: pa.ListArray,
        a_link_idx: np.ndarray,
        b_link_idx: np.ndarray,
    ) -> pa.Array:
        a_codes, b_codes = (ids.values.to_numpy() * len(_SEPARATORS) for ids in (a, b))
        a_codes[a_link_idx] += 1
        b_codes[b_link_idx] += 2
        group_sizes = np.diff(
            np.column_stack([a_link_idx, b_link_idx]), axis=0, prepend=-1
        )
        is_a = np.repeat(np.tile([True, False], len(group_sizes)), group_sizes.ravel())
        codes = np.empty(len(is_a), np.int32)
        codes[is_a], codes[~is_a] = a_codes, b_codes
        offsets = a.offsets.to_numpy() + b.offsets.to_numpy()
        codes[np.unique(offsets[offsets > 0]) - 1] += 1
        return token_lists.spelled(
            pa.ListArray.from_arrays(offsets, codes), self._numerals
        )


def align_tokens(docs: DataFrame, a: TokenizerConfig, b: TokenizerConfig) -> DataFrame:
    """Return ``doc_id`` and the alignment between two tokenizers for each row's text, with a prefix space added.

    ``a_ids`` and ``b_ids`` hold the token ids. ``a_ends`` and ``b_ends`` hold each group's exclusive end index
    into them, and ``notation`` formats the groups as ``a1,a2|b1;a3|b2,b3``. ``links`` holds each linked
    pair of ``a_id`` and ``b_id`` with its ``count`` in the text.

    A text has no tokens if it is null or empty, or if either tokenizer's output decodes to different bytes.
    Every row is aligned without truncation, including duplicates and rows with a null id. Other columns are
    ignored, and empty input produces an empty result.
    """
    broadcast_aligner = docs.sparkSession.sparkContext.broadcast(Aligner(a, b))
    return tasks.annotate_ids(
        docs, lambda texts: broadcast_aligner.value.align(texts), _SCHEMA, _CHUNK_BYTES
    )


def _count_links(
    text_idx: np.ndarray, a_ids: np.ndarray, b_ids: np.ndarray, n_texts: int
) -> pa.ListArray:
    packed_links, counts = np.unique(
        (text_idx << ID_BITS | a_ids) << ID_BITS | b_ids, return_counts=True
    )
    ids = [packed_links >> shift & (1 << ID_BITS) - 1 for shift in (ID_BITS, 0)]
    fields = [values.astype(np.int32) for values in (*ids, counts)]
    offsets = np.searchsorted(packed_links, np.arange(n_texts + 1) << 2 * ID_BITS)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["a_id", "b_id", "count"])
    )
