"""Encode and decode texts with a byte-level BPE vocabulary from a ``tokenizer.json`` file.

Texts are fed to a `StreamEncoder` in bounded-size windows, which may split a text at any position.
"""

import itertools
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from triplake.llm import tasks
from triplake.llm.token_lists import (
    EncodingCache,
    split_before_spaces,
    encode_and_flatten,
    concat_lists,
    pack_ids,
    unpack_ids,
)
from triplake.llm.transducer import IncrementalDecoder, MergeTransducer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Word patterns for a ByteLevel pre-tokenizer that uses its built-in regex, and for one that drops whitespace.
_BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_SPACELESS_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u02ff\u2000-\u2064]")
# Any whitespace run other than a single plain space. Only covers characters that are treated as Latin.
_IRREGULAR_WHITESPACE_PATTERN = re.compile(
    r" [{0} ]+|[{0}][{0} ]*".format(
        r"\t-\r\x85\xa0\u2000-\u200a\u2028\u2029\u202f\u205f"
    )
)
# True for byte values that are never the last byte of a whitespace character.
_IS_VISIBLE_END_BYTE = np.ones(256, bool)
_IS_VISIBLE_END_BYTE[
    [
        chr(code_point).encode()[-1]
        for code_point in range(0x2065)
        if chr(code_point).isspace()
    ]
] = False
# A space after a visible character is a safe split point: no word, special token or composed character crosses it.
_FIRST_CUT = regex.compile("(?<=[!-~]) ")
_LAST_CUT = regex.compile("(?r)(?<=[!-~]) ")
# A character that never composes with the preceding one, unlike combining marks and non-initial Hangul jamo.
_LAST_STARTER_PATTERN = regex.compile(r"(?r)[^\p{M}\u1160-\u11ff]")
# Characters of lookahead needed to determine a word boundary.
_WORD_LOOKAHEAD = 2
# This byte never occurs in UTF-8. In a word list, it prefixes packed token ids that are already encoded.
_ENCODED_MARKER = b"\xff"

WINDOW_CHARS = 2 << 20
_CHARS_PER_STEP = 1 << 14
_CHUNK_BYTES = 4 << 20
_TOKENS_PER_STEP = 1 << 14
_WORD_LIST_TYPE = pa.list_(pa.binary())


def tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename)


class Tokenizer:
    """A BPE tokenizer that matches the ``tokenizers`` library with no special token insertion, truncation or padding.

    Special token text in the input is encoded as that token. If the file specifies no decoder, decoding joins
    the token strings with spaces. Unsupported configurations raise ``ValueError``.
    """

    def __init__(self, description: dict):
        model = description["model"]
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model.get("type") != "BPE" or any(
            model.get(option) for option in unsupported
        ):
            raise ValueError("Only plain byte-level BPE models are supported")
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        byte_chars = _bytes_to_unicode()
        merge_pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._word = _get_word_pattern(description["pre_tokenizer"])
        self._normalizers = _get_stage_steps(description["normalizer"], "normalizers")
        splitter_config = description | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._splitter = tokenizers.Tokenizer.from_str(json.dumps(splitter_config))
        self.transducer = MergeTransducer(
            [vocabulary[char] for char in byte_chars],
            [vocabulary[char + suffix] for char in byte_chars],
            [
                (vocabulary[left], vocabulary[right], vocabulary[left + right])
                for left, right in merge_pairs
            ],
        )

        added_tokens = description["added_tokens"]
        if any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError("Added tokens must match as they are")
        self._added = {token["content"]: token["id"] for token in added_tokens}
        added_patterns = sorted(map(re.escape, self._added), key=len, reverse=True)
        if any(map(_FIRST_CUT.search, self._added)):
            raise ValueError("Added tokens must be single words")
        self._added_pattern = re.compile("|".join(added_patterns) or "(?!)")
        self._unusual = re.compile(
            "|".join([_NON_LATIN_PATTERN.pattern, *added_patterns])
        )

        decoder = (description["decoder"] or {}).get("type")
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"The decoder {decoder} is not supported")
        char_to_byte = {char: byte for byte, char in enumerate(byte_chars)}
        self._separator = b"" if decoder else b" "
        self._spellings = [b""] * (
            max([*vocabulary.values(), *self._added.values()]) + 1
        )
        for token, token_id in (vocabulary | self._added).items():
            is_byte_level = decoder and all(char in char_to_byte for char in token)
            self._spellings[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
        self.spellings = pa.array(self._spellings)
        self._memo = EncodingCache()
        self._normalize("")

    @classmethod
    def from_file(cls, path: str | Path, special_tokens: bool = True) -> "Tokenizer":
        """Load the tokenizer on the driver; executors receive it by broadcast.

        If ``special_tokens`` is false, special token text is encoded as ordinary text.
        """
        description = json.loads(Path(path).read_text(encoding="utf-8"))
        return cls(
            description if special_tokens else description | {"added_tokens": []}
        )

    def encode(
        self, texts: Sequence[str], window_chars: int = WINDOW_CHARS
    ) -> pa.ListArray:
        """Return the token ids of each text, feeding a single encoder ``window_chars`` characters at a time."""
        encoder = StreamEncoder(self)
        encoded = []
        chunks = []
        remaining = window_chars
        bounds = [0]
        for text in texts:
            start, n_chunks = 0, 1
            while len(text) - start > remaining:
                encoded.append(encoder.feed(*chunks, text[start : start + remaining]))
                chunks = []
                start = start + remaining
                remaining = window_chars
                n_chunks = n_chunks + 1
            chunks.append(text[start:])
            remaining -= len(text) - start
            bounds.append(bounds[-1] + n_chunks)
        return concat_lists(
            pa.concat_arrays([*encoded, encoder.feed(*chunks, "")]), bounds
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids. A null list decodes to an empty string; null or unknown ids are skipped."""
        decoder, texts = self.decoder(), []
        for row in id_lists:
            ids = (
                np.zeros(0, int)
                if row.values is None
                else row.values.drop_null().to_numpy()
            )
            ids = ids[(ids >= 0) & (ids < len(self._spellings))]
            chunk_starts = range(0, len(ids), _TOKENS_PER_STEP)
            parts = [
                decoder.feed(ids[start : start + _TOKENS_PER_STEP].tolist())
                for start in chunk_starts
            ]
            texts.append("".join(parts) + decoder.finish())
        return texts

    def decoder(self) -> IncrementalDecoder:
        return IncrementalDecoder(self._spellings, self._separator)

    def _encode_words(self, distinct_words: pa.Array) -> pa.ListArray:
        words = distinct_words.to_numpy(zero_copy_only=False)
        is_encoded = np.asarray(pc.starts_with(distinct_words, _ENCODED_MARKER))
        words[is_encoded] = np.fromiter(
            (ids[len(_ENCODED_MARKER) :] for ids in words[is_encoded]), object
        )
        words[~is_encoded] = np.fromiter(
            self.transducer.encode_words(words[~is_encoded].tolist()), object
        )
        return unpack_ids(words)

    def _word_bounds(self, text: str) -> list[tuple[int, int]]:
        """Return word offsets. Non-Latin text uses ``tokenizers``, whose Unicode version defines what is a letter."""
        if _NON_LATIN_PATTERN.search(text):
            return [
                bounds
                for _, bounds in self._splitter.pre_tokenizer.pre_tokenize_str(text)
            ]
        return [word.span() for word in self._word.finditer(text)]

    def _normalize_any(self, text: str) -> str:
        """Normalize text. Non-Latin text uses ``tokenizers``, whose Unicode version defines how characters compose."""
        if self._normalizers and _NON_LATIN_PATTERN.search(text):
            return self._splitter.normalizer.normalize_str(text)
        return self._normalize(text)

    def _normalize(self, text: str) -> str:
        for step in self._normalizers:
            match step:
                case {"type": "NFC"}:
                    text = unicodedata.normalize("NFC", text)
                case {"type": "Lowercase"}:
                    text = text.lower()
                case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
                    text = _IRREGULAR_WHITESPACE_PATTERN.sub(" ", text)
                case _:
                    raise ValueError(f"The normalizer {step} is not supported")
        return text


class StreamEncoder:
    """Encodes texts from arbitrarily split chunks, emitting each token as soon as later input cannot change it.

    Only the unstable suffix is buffered between chunks: a possible special token prefix, the last character with
    its combining marks, and a part of the incomplete word shorter than the transducer's capacity. Complete
    space-delimited spans within a chunk are deduplicated and encoded as a batch.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._longest_special = max(map(len, tokenizer._added), default=1)
        self._squeezes = any(
            step["type"] == "Replace" for step in tokenizer._normalizers
        )
        # Text awaiting normalization, the incomplete word, and how many bytes of its first character were emitted.
        self._raw, self._open, self._emitted = "", "", 0

    @property
    def held_bytes(self) -> int:
        return len((self._open + self._raw).encode()) - self._emitted

    def feed(self, chunk: str, *next_texts: str) -> pa.ListArray:
        """Return the newly stable token ids for each argument.

        ``chunk`` continues the current text. Each further argument ends the previous text and starts a new one.
        """
        *chunks, last_chunk = chunk, *next_texts
        tail_start = (
            boundary.start() if (boundary := _LAST_CUT.search(last_chunk)) else 0
        )
        chunks.append(last_chunk[:tail_start])
        head_words = []
        if next_texts or boundary:
            head_end = (
                boundary.start()
                if (boundary := _FIRST_CUT.search(chunks[0]))
                else len(chunks[0])
            )
            head_words, chunks[0] = (
                self._read(chunks[0][:head_end], ends=True),
                chunks[0][head_end:],
            )
        spans = split_before_spaces(
            [text.encode() for text in chunks], _IS_VISIBLE_END_BYTE
        )
        span_ids = encode_and_flatten(
            spans,
            lambda distinct_spans: self._tokenizer._memo.recall(
                distinct_spans, self._flush
            ),
        )
        head_and_tail = pa.array(
            [head_words, self._read(last_chunk[tail_start:], ends=False)],
            _WORD_LIST_TYPE,
        )
        head_and_tail = encode_and_flatten(head_and_tail, self._tokenizer._encode_words)
        bounds = [0, *range(2, len(chunks) + 1), len(chunks) + 2]
        return concat_lists(
            pa.concat_arrays([head_and_tail[:1], span_ids, head_and_tail[1:]]), bounds
        )

    def finish(self) -> list[int]:
        """Return the remaining token ids of the current text and reset the encoder."""
        return self.feed("", "")[0].as_py()

    def _flush(self, spans: list[str]) -> list[bytes]:
        tokenizer = self._tokenizer
        slow_path_spans = {
            i: span for i, span in enumerate(spans) if tokenizer._unusual.search(span)
        }
        spans = ["" if i in slow_path_spans else span for i, span in enumerate(spans)]
        if tokenizer._normalizers:
            # The separator is non-Latin, so it cannot occur in these spans, and no normalizer changes it.
            spans = tokenizer._normalize("\uffff".join(spans)).split("\uffff")
        words = list(map(tokenizer._word.findall, spans))
        for i, span in slow_path_spans.items():
            words[i] = self._read(span, ends=True)
        return pack_ids(
            encode_and_flatten(
                pa.array(words, _WORD_LIST_TYPE), tokenizer._encode_words
            )
        )

    def _read(self, text: str, ends: bool) -> list[bytes]:
        """Consume ``text`` and return its complete words and pre-encoded ids. If ``ends`` is true, flush the buffers."""
        words = []
        for offset in range(0, len(text) or 1, _CHARS_PER_STEP):
            is_last = ends and offset + _CHARS_PER_STEP >= len(text)
            raw = self._raw + text[offset : offset + _CHARS_PER_STEP]
            start = 0
            stable_end = (
                len(raw) if is_last else max(len(raw) - self._longest_special + 1, 0)
            )
            for special_match in self._tokenizer._added_pattern.finditer(raw):
                if special_match.start() < stable_end:
                    words += self._split(raw[start : special_match.start()], ends=True)
                    words.append(
                        _pack_encoded_ids([self._tokenizer._added[special_match[0]]])
                    )
                    start = special_match.end()
            starter = (
                None
                if is_last
                else _LAST_STARTER_PATTERN.search(raw, start, max(stable_end, start))
            )
            stop = len(raw) if is_last else starter.start() if starter else start
            words += self._split(raw[start:stop], is_last)
            self._raw = raw[stop:]
        return words

    def _split(self, raw: str, ends: bool) -> list[bytes]:
        normalized = self._tokenizer._normalize_any(raw)
        text = self._open + (
            normalized.removeprefix(" ")
            if self._squeezes and self._open.endswith(" ")
            else normalized
        )
        stable_end = len(text) if ends else len(text) - _WORD_LOOKAHEAD
        words = []
        self._open = ""
        for start, end in self._tokenizer._word_bounds(text):
            if end > stable_end:
                prefix = text[start : max(stable_end, start)].encode()
                tokens, n_bytes = self._tokenizer.transducer.stable(
                    prefix[self._emitted :]
                )
                consumed = prefix[: self._emitted + n_bytes].decode(errors="ignore")
                self._open, self._emitted = text[
                    start + len(consumed) :
                ], self._emitted + n_bytes - len(consumed.encode())
                return [*words, _pack_encoded_ids(tokens)]
            words.append(text[start:end].encode()[self._emitted :])
            self._emitted = 0
        return words


def encode_texts(
    docs_df: DataFrame, tokenizer: Tokenizer, decode: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row. Null or empty text produces no tokens.

    If ``decode`` is true, the same pass adds the decoded text as ``decoded``. Every row is encoded in full,
    including duplicates and rows with a null id. Other columns are ignored. Empty input gives an empty result.
    """
    broadcast_tokenizer = docs_df.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_chunk(texts: list[bytes]) -> list:
        ids = broadcast_tokenizer.value.encode(
            [text.decode(errors="replace") for text in texts]
        )
        return [ids, broadcast_tokenizer.value.decode(ids)] if decode else [ids]

    return tasks.annotate_ids(
        docs_df,
        encode_chunk,
        "token_ids array<int>" + ", decoded string" * decode,
        _CHUNK_BYTES,
    )


def decode_tokens(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace the ``decoded`` column by applying `Tokenizer.decode` to ``token_ids``."""
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)
    df = df.drop("decoded")

    def decode_batches(batches):
        for batch in batches:
            yield [
                *batch.columns,
                broadcast_tokenizer.value.decode(batch.column("token_ids")),
            ]

    return tasks.map_batches(
        df, decode_batches, StructType(df.schema.fields[:]).add("decoded", "string")
    )


def _pack_encoded_ids(ids: Iterable[int]) -> bytes:
    return _ENCODED_MARKER + array("i", ids).tobytes()


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    unused_code_points = itertools.count(0x100)
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return (
        []
        if stage is None
        else stage[steps_key] if stage["type"] == "Sequence" else [stage]
    )


def _get_word_pattern(pre_tokenizer: dict | None) -> regex.Pattern:
    match _get_stage_steps(pre_tokenizer, "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return regex.compile(_BYTE_LEVEL_WORD_PATTERN)
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == _SPACELESS_WORD_PATTERN
        ):
            return regex.compile(pattern)
    raise ValueError("This pre-tokenizer is not supported")
