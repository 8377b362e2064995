"""Helpers for Arrow list arrays of words and token ids, shared by all tokenizers."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate memory limit of a worker's encoding cache, and the overhead per entry excluding its contents.
MEMO_BYTES, _ENTRY_BYTES = 96 << 20, 150


class EncodingCache:
    """Cache of packed token ids for recently encoded words. It is cleared when full."""

    def __init__(self):
        self.known, self._bytes = {}, 0

    def recall(
        self, distinct_words: pa.Array, encode: Callable[[list[str]], list[bytes]]
    ) -> pa.ListArray:
        """Return the token ids of each word, calling ``encode`` to get packed ids for cache misses."""
        if self._bytes > MEMO_BYTES:
            self.known, self._bytes = {}, 0
        words = distinct_words.to_numpy(zero_copy_only=False)
        packed = np.fromiter(map(self.known.get, words), object, len(words))
        is_miss = np.equal(packed, None)
        if uncached_words := words[is_miss].tolist():
            packed[is_miss] = np.fromiter(
                encoded := encode(uncached_words), object, len(uncached_words)
            )
            self.known.update(zip(uncached_words, encoded))
            self._bytes += sum(map(len, uncached_words + encoded)) + _ENTRY_BYTES * len(
                uncached_words
            )
        return unpack_ids(packed)


def split_before_spaces(
    texts: Sequence[bytes], can_split_after: np.ndarray
) -> pa.ListArray:
    """Split each UTF-8 text into strings before every space whose preceding byte is set in ``can_split_after``."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & can_split_after.take(data[:-1])
    is_boundary[text_offsets] = True
    span_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    spans = pa.StringArray.from_buffers(
        len(span_offsets) - 1, pa.py_buffer(span_offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(np.searchsorted(span_offsets, text_offsets), spans)


def encode_and_flatten(
    text_lists: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode the texts in each list and concatenate their token ids. Each distinct text is encoded once."""
    texts = text_lists.values.dictionary_encode()
    return concat_lists(
        encode(texts.dictionary).take(texts.indices), text_lists.offsets
    )


def concat_lists(lists: pa.ListArray, group_offsets) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``group_offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def unpack_ids(packed: Sequence[bytes]) -> pa.ListArray:
    """Deserialize byte strings of packed 32-bit integers into lists of token ids."""
    _, byte_offsets, data = pa.array(packed, pa.binary()).buffers()
    list_offsets = np.frombuffer(byte_offsets, np.int32, len(packed) + 1) // 4
    return pa.ListArray.from_arrays(
        list_offsets, np.frombuffer(data or b"", np.int32, list_offsets[-1])
    )


def pack_ids(id_lists: pa.ListArray) -> list[bytes]:
    """Serialize each list of token ids to bytes. Inverse of `unpack_ids`."""
    buffers = map(
        pa.py_buffer, (id_lists.offsets.to_numpy() * 4, id_lists.values.to_numpy())
    )
    return (
        pa.Array.from_buffers(pa.binary(), len(id_lists), [None, *buffers])
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def spelled(id_lists: pa.ListArray, vocabulary: pa.Array) -> pa.Array:
    """Decode each list of token ids by concatenating their ``vocabulary`` entries."""
    tokens = pa.ListArray.from_arrays(
        id_lists.offsets, vocabulary.take(id_lists.values)
    )
    return pc.binary_join(tokens, pa.scalar("", vocabulary.type))
