"""Byte-pair encoding as a streaming transducer with bounded lookahead, and its incremental decoder.

Future bytes can change earlier tokens only through a chain of merges, each of which extends one
token further left (Berglund and van der Merwe, 2023). The longest chain in a merge list determines
its lookahead. A token that ends at least that far before the last byte read is stable and can be
emitted, so the encoder buffers a fixed number of bytes regardless of word length.
"""

import codecs
import heapq
from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np

_NO_TOKEN = -1
# Words of up to this many bytes fit in the buffer, so they can be encoded whole in vectorized batches.
_SHORT_WORD = 48


class MergeTransducer:
    """BPE encoder defined by ``merges``, a list of (left, right, merged) token ids in priority order.

    ``inner`` maps each byte to its token id, and ``final`` maps it to its end-of-word token id.
    """

    def __init__(
        self,
        inner: Sequence[int],
        final: Sequence[int],
        merges: Sequence[tuple[int, int, int]],
    ):
        self._inner = list(inner)
        self._final = list(final)
        self._ranks = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._merged = [merged for _, _, merged in merges]
        self._sizes = dict.fromkeys([*inner, *final], 1)
        # Per token id, how many bytes before the unread input the token can start and still change.
        lookaheads = dict.fromkeys(self._sizes, 0)
        for left, right, merged in merges:
            if (
                merged in lookaheads
                or left not in lookaheads
                or right not in lookaheads
            ):
                raise ValueError(
                    "Every merge must join two earlier tokens into a new one"
                )
            self._sizes[merged] = self._sizes[left] + self._sizes[right]
            lookaheads[left] = lookaheads[merged] = max(
                lookaheads[left], self._sizes[left] + lookaheads[right]
            )
        self.lookahead = max(lookaheads.values())
        # Extra room for the longest token guarantees that every buffer refill emits at least one token.
        self.capacity = max(2 * self.lookahead + max(self._sizes.values()), _SHORT_WORD)
        self._table = _MergeTable(self._ranks, self._merged)

    def stable(self, prefix: bytes) -> tuple[list[int], int]:
        """Return the tokens of a word's ``prefix`` that no later byte can change, and the number of bytes consumed.

        Fewer than `capacity` bytes remain unconsumed, and at most `capacity` bytes are merged at a time.
        """
        tokens, consumed = [], 0
        while len(prefix) - consumed >= self.capacity:
            limit = consumed + self.capacity - self.lookahead
            for token in self._merge(
                [
                    self._inner[byte]
                    for byte in prefix[consumed : consumed + self.capacity]
                ]
            ):
                if consumed + self._sizes[token] > limit:
                    break
                consumed += self._sizes[token]
                tokens.append(token)
        return tokens, consumed

    def encode(self, word: bytes) -> list[int]:
        """Encode a non-empty word by emitting its stable tokens and then flushing the remaining bytes."""
        tokens, consumed = self.stable(word[:-1])
        return tokens + self._merge(
            [*map(self._inner.__getitem__, word[consumed:-1]), self._final[word[-1]]]
        )

    def encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode a batch of non-empty words, returning each `encode` result as packed 32-bit integers."""
        packed = np.empty(len(words), object)
        indices_by_length = defaultdict(list)
        for index, word in enumerate(words):
            if len(word) <= _SHORT_WORD:
                indices_by_length[len(word)].append(index)
            else:
                packed[index] = np.array(self.encode(word), np.int32).tobytes()

        # Each iteration applies one merge to every word of `length` tokens, moving it to the next shorter batch.
        inner = np.array(self._inner, np.int32)
        final = np.array(self._final, np.int32)
        max_length = max(indices_by_length, default=0)
        indices, (tokens, ranks) = np.zeros(0, int), np.zeros(
            (2, 0, max_length), np.int32
        )
        for length in range(max_length, 0, -1):
            data = np.frombuffer(
                b"".join(map(words.__getitem__, indices_by_length[length])), np.uint8
            ).reshape(-1, length)
            new_tokens = np.column_stack([inner[data[:, :-1]], final[data[:, -1]]])
            indices = np.append(indices, np.array(indices_by_length[length], int))
            tokens = np.vstack([tokens, new_tokens])
            ranks = np.vstack([ranks, self._table.ranks_along(new_tokens)])
            done = ranks.min(axis=1) == self._table.no_rank
            packed[indices[done]] = (
                tokens[done].view(f"V{4 * length}").ravel().astype(object)
            )
            indices, (tokens, ranks) = indices[~done], self._table.merge_best(
                tokens[~done], ranks[~done]
            )
        return packed.tolist()

    def _merge(self, tokens: list[int]) -> list[int]:
        """Apply the lowest-rank merge, leftmost on ties, until no merge applies."""
        get_rank = self._ranks.get
        end = len(tokens)
        push = heapq.heappush
        pop = heapq.heappop
        # The trailing sentinel also serves as the leading one, via index -1.
        tokens.append(_NO_TOKEN)
        heap = [
            (rank, pos)
            for pos in range(end)
            if (rank := get_rank(tokens[pos] << 32 | tokens[pos + 1])) is not None
        ]
        heapq.heapify(heap)
        next_pos = list(range(1, end + 2))
        prev_pos = list(range(-1, end + 1))
        while heap:
            rank, pos = pop(heap)
            right = next_pos[pos]
            if get_rank(tokens[pos] << 32 | tokens[right]) != rank:
                continue
            merged = tokens[pos] = self._merged[rank]
            tokens[right] = _NO_TOKEN
            left, right = prev_pos[pos], next_pos[right]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := get_rank(tokens[left] << 32 | merged)) is not None:
                push(heap, (rank, left))
            if (rank := get_rank(merged << 32 | tokens[right])) is not None:
                push(heap, (rank, pos))
        return [token for token in tokens if token != _NO_TOKEN]


class _MergeTable:
    """Vectorized merge lookup for equal-length token rows. Rank i is that of the token pair (i, i + 1)."""

    def __init__(self, ranks: dict[int, int], merged: list[int]):
        self.no_rank = len(merged)
        entries = sorted([*ranks.items(), (np.iinfo(np.int64).max, self.no_rank)])
        self._pairs, self._ranks = np.array(entries).T.copy()
        self._merged = np.array(merged, np.int32)

    def ranks_along(self, tokens: np.ndarray) -> np.ndarray:
        ranks = np.full_like(tokens, self.no_rank)
        ranks[:, :-1] = self._rank(tokens[:, :-1], tokens[:, 1:])
        return ranks

    def merge_best(
        self, tokens: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply each row's lowest-rank merge, leftmost on ties, and return the updated tokens and ranks."""
        num_rows, length = tokens.shape
        rows = np.arange(num_rows)
        merge_pos = ranks.argmin(axis=1)
        tokens[rows, merge_pos] = self._merged[ranks[rows, merge_pos]]
        keep_mask = np.arange(length) != merge_pos[:, None] + 1
        tokens = tokens[keep_mask].reshape(num_rows, length - 1)
        ranks = ranks[keep_mask].reshape(num_rows, length - 1)
        ranks[rows, merge_pos] = self.no_rank
        for pos in (merge_pos - 1, merge_pos):
            in_bounds = (pos >= 0) & (pos < length - 2)
            row, left = rows[in_bounds], pos[in_bounds]
            ranks[row, left] = self._rank(tokens[row, left], tokens[row, left + 1])
        return tokens, ranks

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self.no_rank
        )


class IncrementalDecoder:
    """Streaming decoder from token ids to text.

    A token may end in the middle of a UTF-8 character. Its trailing bytes are buffered until the
    character is complete, and invalid sequences are replaced with U+FFFD.
    """

    def __init__(self, token_bytes: Sequence[bytes], separator: bytes = b""):
        self._spellings = token_bytes
        self._separator = separator
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")
        self._pending_separator = b""

    def feed(self, token_ids: Iterable[int]) -> str:
        """Decode ``token_ids`` and return the newly completed text."""
        if not (parts := list(map(self._spellings.__getitem__, token_ids))):
            return ""
        data = self._pending_separator + self._separator.join(parts)
        self._pending_separator = self._separator
        return self._characters.decode(data)

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for reuse."""
        self._pending_separator = b""
        return self._characters.decode(b"", final=True)
