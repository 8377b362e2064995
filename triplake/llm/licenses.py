"""License detection: MinHash LSH over sliding windows finds candidate templates, and containment verifies them.

A template matches if a text span at most 25% longer than the template contains at least the ``containment``
fraction of its word shingles, including all its decisive phrases. Windows are sized per template and overlap
so that any such span fits entirely within one window. This gives a lower bound on the Jaccard similarity of
template and window, and the number of bands is derived from that bound and the target ``recall``.
"""

import functools
import math
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from triplake.llm import tasks
from triplake.llm.hashing import GOLDEN_RATIO_64, SpanHasher, Words, find_words, mix64
from triplake.llm.license_templates import COMMON_TEMPLATES, Template

_BAND_ROWS = 2
_FILTER_BITS = 18
_SHINGLES_PER_SLAB = 2048


class Match(NamedTuple):
    """A matched ``license``, its character offsets, and the fraction of template shingles found in that span."""

    license: str
    start: int
    end: int
    containment: float


class _WindowShape(NamedTuple):
    """A sliding window of ``blocks`` blocks of 2 ** ``level`` shingles each, with a stride of one block."""

    level: int
    blocks: int


class _BandTable(NamedTuple):
    """LSH table mapping band keys to the templates of one window shape, with a bitmap to prefilter lookups."""

    bands: int
    templates: dict[int, list[int]]
    filter: np.ndarray


class TemplateIndex:
    """LSH index of license templates that retrieves each match with probability at least ``recall``.

    Words are case-insensitive alphanumeric sequences. A template with fewer than ``shingle_words`` words
    is indexed as a single shorter shingle.
    """

    def __init__(
        self,
        templates: Sequence[Template] = COMMON_TEMPLATES,
        containment: float = 0.8,
        recall: float = 0.999,
        shingle_words: int = 3,
    ):
        too_short = [
            template
            for template in templates
            if len(_words(template.text).hashes) < shingle_words
        ]
        if too_short and shingle_words == 1:
            raise ValueError(f"The template {too_short[0].text!r} has no word")
        self._shorter = (
            TemplateIndex(too_short, containment, recall, shingle_words - 1)
            if too_short
            else None
        )
        self.templates = [
            template for template in templates if template not in too_short
        ]
        self.containment = containment
        self.shingle_words = shingle_words
        self._shingles = []
        self._stretches = []
        self._decisive = []
        ids_by_shape, bands = defaultdict(list), Counter()
        for template_id, template in enumerate(self.templates):
            shingles, *phrases = (
                self._shingled(_words(text))
                for text in (template.text, *template.decisive)
            )
            if not all(
                len(phrase) and np.isin(phrase, shingles).all() for phrase in phrases
            ):
                raise ValueError(
                    f"A decisive phrase needs {shingle_words} words of its template {template.text!r}"
                )
            self._decisive.append(
                {shingle for phrase in phrases for shingle in phrase.tolist()}
            )
            self._shingles.append(np.unique(shingles))
            self._stretches.append(max_span := len(shingles) * 5 // 4)
            level = max(len(shingles) // 2, 1).bit_length() - 1
            shape = _WindowShape(level, math.ceil((max_span - 1) / 2**level) + 1)
            min_overlap = self._needed(template_id)
            min_jaccard = min_overlap / (
                (shape.blocks << level) + len(self._shingles[-1]) - min_overlap
            )
            miss_prob = 1 - min_jaccard**_BAND_ROWS
            bands[shape] = max(
                bands[shape],
                math.ceil(math.log(1 - recall, miss_prob)) if miss_prob else 1,
            )
            ids_by_shape[shape].append(template_id)

        seeds = mix64(
            np.arange(
                1, _BAND_ROWS * max(bands.values(), default=1) + 1, dtype=np.uint64
            )
            * GOLDEN_RATIO_64
        )
        self._multipliers = seeds.astype(np.uint32) | np.uint32(1)
        self._tables = {
            shape: self._band_table(ids_by_shape[shape], bands[shape])
            for shape in sorted(ids_by_shape)
        }

    def scan(self, text: str) -> list[Match]:
        """Return each template's best match, sorted by position. Where matches overlap, keep only the best."""
        selected = []
        for match in sorted(
            self._matches(_words(text)),
            key=lambda m: (-m.containment, m.start - m.end, m),
        ):
            if all(
                match.end <= other.start or other.end <= match.start
                for other in selected
            ):
                selected.append(match)
        return sorted(selected, key=lambda m: m.start)

    def candidates(self, shingles: np.ndarray) -> set[int]:
        """Return the indices of templates that share an LSH band with any window over ``shingles``."""
        candidate_ids = set()
        max_window_size = max(
            (shape.blocks << shape.level for shape in self._tables), default=0
        )
        for start in range(0, len(shingles), _SHINGLES_PER_SLAB):
            blocks = self._permuted(
                shingles[start : start + _SHINGLES_PER_SLAB + max_window_size]
            )
            level = 0
            for shape, table in self._tables.items():
                while level < shape.level:
                    blocks = _sliding_min(blocks, 2, stride=2)
                    level = level + 1
                keys = _band_keys(
                    _sliding_min(blocks[:, : _BAND_ROWS * table.bands], shape.blocks)
                )
                for key in keys[table.filter.take(_filter_slots(keys))].tolist():
                    candidate_ids.update(table.templates.get(key, ()))
        return candidate_ids

    def _matches(self, words: Words) -> Iterator[Match]:
        shingles = self._shingled(words)
        for template_id in self.candidates(shingles):
            yield from self._verify(template_id, shingles, words)
        if self._shorter:
            yield from self._shorter._matches(words)

    def _shingled(self, words: Words) -> np.ndarray:
        return SpanHasher(words.hashes).windows(self.shingle_words)

    def _needed(self, index: int) -> int:
        return max(
            math.ceil(self.containment * len(self._shingles[index]) - 1e-9),
            len(self._decisive[index]),
        )

    def _permuted(self, shingles: np.ndarray) -> np.ndarray:
        """Apply every hash function to each shingle. Multiplying by an odd number permutes the 32-bit integers."""
        return shingles.astype(np.uint32)[:, None] * self._multipliers

    def _band_table(self, template_ids: list[int], n_bands: int) -> _BandTable:
        table = _BandTable(n_bands, {}, np.zeros(1 << _FILTER_BITS, bool))
        for template_id in template_ids:
            keys = _band_keys(
                self._permuted(self._shingles[template_id]).min(axis=0)[
                    : _BAND_ROWS * n_bands
                ]
            )
            table.filter[_filter_slots(keys)] = True
            for key in keys.tolist():
                table.templates.setdefault(key, []).append(template_id)
        return table

    def _verify(
        self, template_id: int, shingles: np.ndarray, words: Words
    ) -> Iterator[Match]:
        """Yield the first span with the highest containment, if it meets the threshold.

        Only spans that contain all the template's decisive shingles are considered.
        """
        expected = self._shingles[template_id]
        positions = np.flatnonzero(
            expected.take(np.searchsorted(expected, shingles), mode="clip") == shingles
        )
        positions, hits = positions.tolist(), shingles[positions].tolist()
        window_counts = Counter()
        left = 0
        best = (0, 0, 0)
        for position, shingle in zip(positions, hits):
            window_counts[shingle] += 1
            while (
                position - positions[left] >= self._stretches[template_id]
                or window_counts[hits[left]] > 1
            ):
                window_counts[hits[left]] -= 1
                if not window_counts[hits[left]]:
                    del window_counts[hits[left]]
                left += 1
            if (
                len(window_counts) > best[0]
                and window_counts.keys() >= self._decisive[template_id]
            ):
                best = (
                    len(window_counts),
                    positions[left],
                    position + self.shingle_words - 1,
                )
        overlap, first_word, last_word = best
        if overlap >= self._needed(template_id):
            start = int(words.starts[first_word])
            end = int(words.ends[last_word])
            yield Match(
                self.templates[template_id].license, start, end, overlap / len(expected)
            )


def find_licenses(docs: DataFrame, index: TemplateIndex | None = None) -> DataFrame:
    """Return ``doc_id`` and a ``matches`` array of `Match` records for each row. Null texts get an empty array.

    ``start`` and ``end`` are zero-based character offsets. ``index`` defaults to the common templates.
    Every row is scanned without truncation, including duplicates and rows with a null id. Other columns
    are ignored, and empty input produces empty output.
    """
    index_bc = docs.sparkSession.sparkContext.broadcast(index or TemplateIndex())

    def scan_batch(texts: list[bytes]) -> list[list]:
        return [
            [
                list(map(tuple, index_bc.value.scan(text.decode(errors="replace"))))
                for text in texts
            ]
        ]

    schema = "matches array<struct<license: string, start: int, end: int, containment: double>>"
    return tasks.annotate_ids(docs, scan_batch, schema)


def _sliding_min(rows: np.ndarray, window_size: int, stride: int = 1) -> np.ndarray:
    """Return column-wise minima over windows starting every ``stride`` rows, including partial trailing windows."""
    minima = rows[::stride].copy()
    for offset in range(1, window_size):
        shifted = rows[offset::stride]
        np.minimum(minima[: len(shifted)], shifted, out=minima[: len(shifted)])
    return minima


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    return signatures.view(np.uint64) * GOLDEN_RATIO_64


def _filter_slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


def _words(text: str) -> Words:
    code_points = _case_fold_table().take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32)
    )
    return find_words(code_points, code_points != 0)


@functools.cache
def _case_fold_table() -> np.ndarray:
    """Build a lookup table mapping alphanumeric code points to lowercase and all others to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalnum() else 0 for char in characters),
        np.uint32,
    )
