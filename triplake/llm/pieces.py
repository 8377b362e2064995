"""SentencePiece encoding and decoding for BPE models, using a priority queue of adjacent symbol pairs.

These models have no merge list, only a score per piece (Kudo and Richardson, 2018). A word is first split
into characters. Each adjacent pair that forms a piece is queued, highest score first, with ties going to
the leftmost pair. Merging a pair enqueues the newly adjacent pairs and invalidates the old ones.
User-defined pieces, such as infilling sentinels, are extracted first by longest match and are never merged.

If no piece has a space after a non-space character, no merge can cross such a boundary. Texts are then split there,
and each distinct word is merged once. In every batch, the merges are verified against the sentencepiece library.
"""

import functools
import heapq
import re
import struct
from array import array
from collections import defaultdict
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from triplake.llm import tasks, token_lists

# The character that represents a space in pieces.
SPACE_MARK = "▁"

# Protobuf field numbers and enum values used in a model file.
_PIECES, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _UNUSED, _BYTE = 1, 2, 3, 4, 5, 6
_MODEL_TYPE, _SPACE_AS_SUFFIX, _UNKNOWN_SURFACE, _MERGE_TYPE = 3, 24, 44, 2
_CHARACTER_MAP, _ADDS_SPACE, _SQUEEZES_SPACES, _MARKS_SPACES = 2, 3, 4, 5
_LITERAL_PIECE_TYPES = (_NORMAL, _USER_DEFINED)
# Appending this field to a serialized model disables the library's text normalization.
_IDENTITY_NORMALIZER_SPEC = bytes(
    [
        _NORMALIZER << 3 | 2,
        6,
        _CHARACTER_MAP << 3 | 2,
        0,
        _ADDS_SPACE << 3,
        0,
        _SQUEEZES_SPACES << 3,
        0,
    ]
)

_CHUNK_BYTES = 2 << 20
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class LibraryMismatchError(RuntimeError):
    """Raised when this encoder's output differs from the sentencepiece library's."""


class PieceModel:
    """Encoder and decoder that matches the sentencepiece library, without BOS/EOS ids or sampling.

    ``spellings`` maps each token id to its bytes. If the model maps characters or collapses whitespace, the
    library normalizes the text before merging. Models with unused pieces, whitespace as a suffix or a
    denormalization map raise ``ValueError``.
    """

    def __init__(self, serialized: bytes):
        self._serialized = serialized
        model = _parse_proto_fields(serialized)
        trainer, normalizer, denormalizer = (
            _parse_proto_settings(*model[field])
            for field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        pieces = list(map(_parse_proto_settings, model[_PIECES]))
        texts = [piece[_TEXT].decode() for piece in pieces]
        kinds = [piece.get(_KIND, _NORMAL) for piece in pieces]
        if trainer.get(_MODEL_TYPE) != _MERGE_TYPE or _UNUSED in kinds:
            raise ValueError(
                "Only merge-type models without unused pieces are supported"
            )
        escapes_spaces = normalizer.get(_MARKS_SPACES, 1) and SPACE_MARK in texts
        if (
            denormalizer.get(_CHARACTER_MAP)
            or trainer.get(_SPACE_AS_SUFFIX)
            or not escapes_spaces
        ):
            raise ValueError(
                "Only models that mark the space before a word and decode without a map are supported"
            )
        self._prefix = " " * normalizer.get(_ADDS_SPACE, 1)
        collapses_spaces = bool(normalizer.get(_SQUEEZES_SPACES, 1))
        self._normalizes = collapses_spaces or bool(normalizer.get(_CHARACTER_MAP))

        self._ids = {}
        self._costs = {}
        self._byte_ids = {}
        token_bytes = []
        for token_id, (text, kind, piece) in enumerate(zip(texts, kinds, pieces)):
            if kind == _BYTE:
                token_bytes.append(bytes.fromhex(text[3:5]))
                self._byte_ids[token_bytes[-1][0]] = token_id
            elif kind in _LITERAL_PIECE_TYPES:
                surface = text.replace(SPACE_MARK, " ")
                token_bytes.append(surface.encode())
                if " " not in text:
                    self._ids[surface] = token_id
                    self._costs[surface] = -struct.unpack(
                        "<f", piece.get(_SCORE, bytes(4))
                    )[0]
            else:
                token_bytes.append(
                    trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
                    if kind == _UNKNOWN
                    else b""
                )
        self._unknown = kinds.index(_UNKNOWN)
        self._is_control = np.equal(kinds, _CONTROL)
        self.spellings = pa.array(token_bytes)
        # The second half of `_surfaces` holds each token's start-of-text form, with the prefix space stripped.
        prefix = b" " if collapses_spaces else self._prefix.encode()
        initial_forms = [
            token.removeprefix(prefix) if kind in _LITERAL_PIECE_TYPES else token
            for token, kind in zip(token_bytes, kinds)
        ]
        self._surfaces = pa.array(token_bytes + initial_forms)
        # When a text begins with these ids, the next token still uses its start-of-text form.
        self._is_silent = self._is_control.copy()
        self._is_silent[texts.index(SPACE_MARK)] = collapses_spaces
        user_pieces = sorted(
            (
                piece
                for piece, token_id in self._ids.items()
                if kinds[token_id] == _USER_DEFINED
            ),
            key=len,
        )
        self._user_defined = (
            re.compile(f"({'|'.join(map(re.escape, reversed(user_pieces)))})")
            if user_pieces
            else None
        )
        self._ends_word = (np.arange(256) != ord(" ")) & all(
            " " not in piece.lstrip(" ") for piece in self._ids
        )
        self._memo = token_lists.EncodingCache()

    @classmethod
    def from_file(cls, path: str | Path) -> "PieceModel":
        """Load a model file on the driver; executors receive the model by broadcast."""
        return cls(Path(path).read_bytes())

    def with_pieces(self, texts: Iterable[str]) -> "PieceModel":
        """Return a model with ``texts`` added as user-defined pieces, so each always encodes to a single token.

        New pieces get the next free ids. Raises ``ValueError`` if a text is empty, duplicated or already a piece.
        """
        escaped = [text.replace(" ", SPACE_MARK).encode() for text in texts]
        vocab = {
            _parse_proto_settings(piece)[_TEXT]
            for piece in _parse_proto_fields(self._serialized)[_PIECES]
        }
        if len(set(escaped) - vocab - {b""}) < len(escaped):
            raise ValueError("Each piece must be new and not empty")
        pieces = (
            _encode_proto_field(
                _PIECES,
                _encode_proto_field(_TEXT, text) + bytes([_KIND << 3, _USER_DEFINED]),
            )
            for text in escaped
        )
        return PieceModel(self._serialized + b"".join(pieces))

    def encode(self, texts: Sequence[str], check_texts: bool = False) -> pa.ListArray:
        """Encode each text as a list of token ids.

        Every merged word is verified against the library. ``check_texts`` also verifies the full texts, which
        is several times slower. A mismatch raises `LibraryMismatchError`.
        """
        normalized = [
            self._normalized(text).replace(SPACE_MARK, " ").encode() for text in texts
        ]
        words = token_lists.split_before_spaces(normalized, self._ends_word)
        ids = token_lists.encode_and_flatten(
            words,
            lambda unique_words: self._memo.recall(unique_words, self._encode_words),
        )
        if check_texts:
            _verify_against_library(self._text_library, list(texts), ids.to_pylist())
        return ids

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to text. Null lists are treated as empty; null and out-of-range ids are skipped.

        Each byte piece that is not part of a valid UTF-8 sequence becomes U+FFFD.
        """
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_valid = (ids >= 0) & (ids < len(self.spellings))
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        ids = ids[is_valid]
        offsets = np.append(0, np.cumsum(is_valid))[np.append(0, np.cumsum(lengths))]

        is_control = self._is_control[ids]
        content_positions = np.append(np.flatnonzero(~self._is_silent[ids]), len(ids))
        content_starts = content_positions[
            np.searchsorted(content_positions, offsets[:-1])
        ]
        ids[np.arange(len(ids)) <= np.repeat(content_starts, np.diff(offsets))] += len(
            self.spellings
        )
        # Control ids produce no text, but the bytes on either side must not combine into one character.
        run_offsets = np.union1d(offsets, np.flatnonzero(is_control))
        runs = token_lists.spelled(
            pa.ListArray.from_arrays(run_offsets, ids), self._surfaces
        )
        texts = pa.array(map(_decode_utf8, runs.to_pylist()), pa.string())
        return pc.binary_join(
            pa.ListArray.from_arrays(np.searchsorted(run_offsets, offsets), texts), ""
        )

    def merge(self, word: str) -> list[str]:
        """Apply BPE merges to a word until none remain and return the resulting symbols."""
        get_cost = self._costs.get
        size = len(word)
        push = heapq.heappush
        pop = heapq.heappop
        heap = [
            (cost, i, i + 2)
            for i in range(size - 1)
            if (cost := get_cost(word[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        # `ends[i]` is the end of the symbol starting at i, and `starts[i]` is the start of the one ending at i.
        # A symbol absorbed by a merge gets the sentinel end `size`, since no pair can end beyond it.
        ends = list(range(1, size + 2))
        starts = list(range(-1, size))
        while heap:
            _, start, end = pop(heap)
            if ends[middle := ends[start]] != end:
                continue
            ends[start], ends[middle], starts[end] = end, size, start
            if start and (cost := get_cost(word[starts[start] : end])) is not None:
                push(heap, (cost, starts[start], end))
            if end < size and (cost := get_cost(word[start : ends[end]])) is not None:
                push(heap, (cost, start, ends[end]))
        symbols, start = [], 0
        while start < size:
            symbols.append(word[start : (start := ends[start])])
        return symbols

    def _normalized(self, text: str) -> str:
        return text and (
            self._text_library.normalize(text)
            if self._normalizes
            else self._prefix + text
        )

    def _merge_around_user_defined(self, word: str) -> list[str]:
        parts = enumerate(self._user_defined.split(word))
        return [
            symbol
            for i, part in parts
            for symbol in ([part] if i % 2 else self.merge(part))
        ]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        merge = self._merge_around_user_defined if self._user_defined else self.merge
        id_lists = [self._symbol_ids(merge(word)) for word in words]
        _verify_against_library(self._word_library, words, id_lists)
        return [array("i", ids).tobytes() for ids in id_lists]

    def _symbol_ids(self, symbols: list[str]) -> list[int]:
        """Map symbols to ids with byte fallback. Without byte pieces, consecutive unknowns become one unknown id."""
        vocab_ids = list(map(self._ids.get, symbols))
        ids = []
        if None not in vocab_ids:
            return vocab_ids
        for symbol, token_id in zip(symbols, vocab_ids):
            if token_id is not None:
                ids.append(token_id)
            elif self._byte_ids:
                ids += map(self._byte_ids.__getitem__, symbol.encode())
            elif ids[-1:] != [self._unknown]:
                ids.append(self._unknown)
        return ids

    @functools.cached_property
    def _text_library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    @functools.cached_property
    def _word_library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(
            model_proto=self._serialized + _IDENTITY_NORMALIZER_SPEC
        )


def encode_pieces(
    docs: DataFrame, model: PieceModel, decode: bool = False, check_texts: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row using `PieceModel.encode`. Null or empty text has no tokens.

    With ``decode``, the same pass adds the round-tripped text as ``decoded``, with U+2581 replaced by a space.
    Pairs with equal scores merge leftmost first. Every row is encoded without truncation, including duplicates
    and rows without an id. Other columns are ignored, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode_batch(texts: list[bytes]) -> list:
        ids = broadcast_model.value.encode(
            [text.decode(errors="replace") for text in texts], check_texts
        )
        return [ids, broadcast_model.value.decode(ids)] if decode else [ids]

    return tasks.annotate_ids(
        docs,
        encode_batch,
        "token_ids array<int>" + ", decoded string" * decode,
        _CHUNK_BYTES,
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` with `PieceModel.decode` into a ``decoded`` column, replacing any existing one."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    df = df.drop("decoded")

    def decode_batches(batches):
        for batch in batches:
            yield [
                *batch.columns,
                broadcast_model.value.decode(batch.column("token_ids")),
            ]

    return tasks.map_batches(
        df, decode_batches, StructType(df.schema.fields[:]).add("decoded", "string")
    )


def _verify_against_library(
    processor: SentencePieceProcessor, texts: list[str], ids: list[list[int]]
) -> None:
    if texts and (expected := processor.encode(texts, num_threads=1)) != ids:
        text = next(
            text
            for text, actual_ids, expected_ids in zip(texts, ids, expected)
            if actual_ids != expected_ids
        )
        raise LibraryMismatchError(
            f"The sentencepiece library has other ids for {text[:80]!r}"
        )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))


def _encode_proto_field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protobuf field (a string or an embedded message)."""
    header = [field_number << 3 | 2]
    size = len(payload)
    while size > 0x7F:
        size, low_bits = divmod(size, 0x80)
        header.append(low_bits | 0x80)
    return bytes([*header, size]) + payload


def _parse_proto_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into a list of values per field: integers for varints, bytes otherwise."""
    fields, offset = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = read_varint() if wire_type == 2 else 4 if wire_type == 5 else 8
            fields[field_number].append(message[offset : (offset := offset + size)])
    return fields


def _parse_proto_settings(*messages: bytes) -> dict[int, int | bytes]:
    """Parse protobuf messages and return the last value of each field, which overrides earlier ones."""
    return {
        field_number: values[-1]
        for field_number, values in _parse_proto_fields(b"".join(messages)).items()
    }
