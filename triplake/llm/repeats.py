"""Exact substring deduplication using suffix arrays over anchored fragments.

A corpus-wide suffix array does not fit on one machine, so the work is partitioned by content. Every
window of ``min_length`` bytes has an anchor (minimizer): its substring with the smallest hash. Equal
windows have equal anchors, so each anchor gets an independent suffix array over the fragments (runs
of consecutive windows) that share it.

- The first shuffle carries only hashes. Bytes are fetched only for anchors that occur more than once,
  and once per distinct fragment regardless of its number of copies.
- A skewed anchor with too many distinct fragments, e.g. at the edge of a very common passage, is not
  scanned. Its fragments are split recursively with longer anchors. The final anchor is the whole
  window, so every group is bounded and no window is skipped.
- A periodic region repeats the same fragment and is run-length encoded as a single row.

Word-level repeats are found in the same scans and joins. Their windows and anchors are measured in words,
and their suffix arrays are built over fragments in which each word is replaced by its hash.
"""

import functools
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from triplake import storage
from triplake.llm import tasks
from triplake.llm.hashing import SpanHasher, word_hashes
from triplake.llm.suffix_array import Fragment, maximal_repeats
from triplake.operators import joins
from triplake.schemas import quoted

MIN_LENGTH = 400
MAX_FRAGMENTS = 256
# A passage of more than 50 words counts as long, regardless of its byte length.
PASSAGE_WORDS = 51

# Keys are pairs of 64-bit hashes: of a document's id and text, or of a fragment's anchor and bytes.
_SOURCE_KEY = ["source_a", "source_b"]
_FRAGMENT_KEY = ["anchor", "digest"]
_WINDOWS_PER_SLAB = 1 << 16
_WORD_BYTES = 8
_WORD = re.compile(rb"\S+")
# Anchor length at each recursion depth, in 25ths of a window. Short anchors produce few fragments, and
# each later level cuts the part of the window that can vary to about an eighth.
_ANCHOR_SHARES = (8, 23, 25)


class _SearchConfig(NamedTuple):
    """Repeat search settings. Occurrences in a periodic region are merged unless ``every_place`` is set."""

    min_length: int
    max_fragments: int
    min_words: int | None = None
    every_place: bool = False


def repeat_groups(
    docs: DataFrame, min_length: int = MIN_LENGTH, max_fragments: int = MAX_FRAGMENTS
) -> DataFrame:
    """Return ``repeat_id``, ``doc_id``, ``start`` and ``length`` for every occurrence of every maximal repeat.

    Positions are zero-based UTF-8 byte offsets, and rows with the same ``repeat_id`` refer to identical bytes.
    A passage of any length forms one group, unless a long substring of it also occurs elsewhere: that substring
    forms its own group, and the passage may then be reported as the segments on either side of it. Together
    the groups cover exactly the windows of ``min_length`` bytes that occur at least twice.

    Null and empty texts have no repeats. Rows with the same id and text count as repeats of each other, and each
    position in them is reported once; a missing id is returned as null. Other columns are ignored, and empty
    input gives empty output.
    """
    repeats_df = _find_repeats(
        _to_sources(docs), _SearchConfig(min_length, max_fragments, every_place=True)
    )
    repeats_df = storage.spill_to_parquet(repeats_df.drop("of_words").distinct())
    groups_df = joins.join_lookup(
        repeats_df.drop("length"),
        _merge_repeat_chains(repeats_df),
        ["repeat_id"],
        "inner",
    )
    sources_df = docs.select("doc_id", *_source_key()).distinct()
    return groups_df.join(sources_df, _SOURCE_KEY).select(
        "repeat_id", "doc_id", "start", "length"
    )


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_fragments: int = MAX_FRAGMENTS,
    flag_words: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` (``start``, ``end``) and the ``kept`` bytes per row.

    A byte is removed if it lies in a window of ``min_length`` bytes that also occurs at another position in any
    text. All occurrences are removed, including the first. Duplicate rows count as repeats of each other. Null
    text is treated as empty, missing ids have no effect, other columns are ignored, and empty input gives
    empty output.

    ``has_repeated_passage`` is true if anything is removed. It is also true if ``flag_words`` is set and that many
    consecutive words occur elsewhere, even in fewer than ``min_length`` bytes; use `strip_repeats` to remove those.
    """
    repeats_df = _find_repeats(
        _to_sources(docs), _SearchConfig(min_length, max_fragments, flag_words)
    )
    # Word-level repeats only set the flag, so encode them as an empty sentinel span before the text.
    sentinel_cols = {
        "start": F.expr("if(of_words, -1, start)"),
        "length": F.expr("if(of_words, 0, length)"),
    }
    spans_col = tasks.unique_column_name(docs, "spans")
    spans = F.filter(spans_col, lambda span: span["start"] >= 0)
    return _with_spans(docs, spans_col, repeats_df.withColumns(sentinel_cols)).select(
        "doc_id",
        F.length(tasks.text_bytes()).cast("long").alias("n_bytes"),
        spans.alias("spans"),
        F.array_join(_retained_segments(spans), "").cast("binary").alias("kept"),
        (F.size(spans_col) > 0).alias("has_repeated_passage"),
    )


def strip_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_fragments: int = MAX_FRAGMENTS,
    min_words: int | None = None,
) -> DataFrame:
    """Remove repeats from ``text`` and drop the rows that become blank as a result.

    If ``min_words`` is set, runs of that many words that also occur elsewhere are removed too, regardless of
    byte length. Words are split on ASCII whitespace; the type and amount of whitespace are ignored.

    A character split by a span boundary is removed entirely. Rows without repeats are unchanged, even if blank.
    """
    spans_col = tasks.unique_column_name(docs, "spans")
    is_unchanged = F.size(spans_col) == 0
    segments = F.transform(_retained_segments(F.col(spans_col)), F.make_valid_utf8)
    segments = F.transform(
        segments,
        lambda segment: F.regexp_replace(segment, r"\A\uFFFD{1,3}|\uFFFD\z", ""),
    )
    text = F.when(is_unchanged, F.col("text")).otherwise(F.array_join(segments, ""))
    repeats_df = _find_repeats(
        _to_sources(docs), _SearchConfig(min_length, max_fragments, min_words)
    )
    stripped_df = _with_spans(docs, spans_col, repeats_df).withColumn("text", text)
    return stripped_df.filter(is_unchanged | F.col("text").rlike(r"\S")).drop(spans_col)


def _source_key() -> list[Column]:
    return [
        F.xxhash64("doc_id").alias("source_a"),
        F.xxhash64(tasks.text_bytes()).alias("source_b"),
    ]


def _with_spans(docs: DataFrame, spans_col: str, repeats_df: DataFrame) -> DataFrame:
    """Add the column ``spans_col`` to ``docs``, holding each row's merged spans from ``repeats_df``."""
    spans = joins.measure(
        _merged(repeats_df)
        .groupBy(*_SOURCE_KEY)
        .agg(F.array_sort(F.collect_list("span")).alias("spans"))
    )
    keyed_df = docs.select(
        F.struct(*map(quoted, docs.columns)).alias("row"), *_source_key()
    )
    empty_spans = F.array().cast(spans.rows.schema["spans"].dataType)
    return joins.join_lookup(keyed_df, spans, _SOURCE_KEY).select(
        "row.*", F.coalesce("spans", empty_spans).alias(spans_col)
    )


def _merged(repeats_df: DataFrame) -> DataFrame:
    """Merge each run of overlapping or adjacent occurrences into one ``span``."""
    ranges_df = repeats_df.groupBy(*_SOURCE_KEY, "start").agg(
        (F.col("start") + F.max("length")).alias("end")
    )
    return _group_overlapping_ranges(ranges_df, _SOURCE_KEY).agg(
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )


def _merge_repeat_chains(repeats_df: DataFrame) -> DataFrame:
    """Return the first ``repeat_id`` and total ``length`` of each chain of repeats split by fragment boundaries.

    Repeats form a chain if they overlap and have the same shape: the same sources at the same relative offsets.
    """
    origins_df = repeats_df.groupBy("repeat_id").agg(
        F.min(F.struct(*_SOURCE_KEY, "start"))["start"].alias("origin")
    )
    with_origin_df = joins.join_lookup(repeats_df, origins_df, ["repeat_id"])
    shape_hash = F.bit_xor(
        F.xxhash64(*_SOURCE_KEY, F.col("start") - F.col("origin"))
    ).alias("shape")
    ranges_df = with_origin_df.groupBy("repeat_id", "origin", "length").agg(shape_hash)
    ranges_df = ranges_df.selectExpr(
        "repeat_id", "shape", "origin AS start", "origin + length AS end"
    )
    first_id = F.min_by("repeat_id", F.struct("start", "end")).alias("repeat_id")
    chains_df = _group_overlapping_ranges(ranges_df, ["shape"]).agg(
        first_id, (F.max("end") - F.min("start")).alias("length")
    )
    return chains_df.select("repeat_id", "length")


def _group_overlapping_ranges(ranges_df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group the ``start`` to ``end`` ranges of each key into runs of overlapping or adjacent ranges."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = ranges_df.withColumn("opens", F.col("start") > prev_max_end)
    return flagged_df.withColumn(
        "run", F.count_if(F.col("opens")).over(window_spec)
    ).groupBy(*keys, "run")


def _retained_segments(spans: Column) -> Column:
    """Return the bytes outside the spans, as strings that may start or end mid-character."""

    def slice_segments(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    # Bind the text to a lambda variable so it is copied once instead of once per span.
    return F.transform(F.array(tasks.text_bytes()), slice_segments)[0]


def _to_sources(docs: DataFrame) -> DataFrame:
    return docs.select(
        *_source_key(),
        F.lit(1).cast("long").alias("copies"),
        tasks.text_bytes().alias("data"),
    )


def _find_repeats(
    sources_df: DataFrame, search: _SearchConfig, depth: int = 0
) -> DataFrame:
    """Find repeat occurrences in ``sources_df``, where each row holds ``data`` and its number of ``copies``."""
    schema = (
        "source_a long, source_b long, copies long, start int, size int, lead int, times int, stride int, "
        "anchor long, digest long"
    )
    positions_df = storage.spill_to_parquet(
        tasks.map_batches(
            sources_df, functools.partial(_fragment_batches, search, depth), schema
        )
    )
    repeated_anchors_df = (
        positions_df.groupBy("anchor")
        .agg(F.sum("copies").alias("total"))
        .filter("total > 1")
        .drop("total")
    )
    positions_df = joins.join_lookup(
        positions_df, repeated_anchors_df, ["anchor"], "left_semi"
    )
    if depth == len(_ANCHOR_SHARES) - 1:
        # At the final depth, each fragment is a single window and its anchor hashes the whole window.
        return _locate_occurrences(
            positions_df.selectExpr(
                "*", "0 AS offset", "size AS length", "digest AS repeat_id"
            ),
            search,
        )
    positions_df = storage.spill_to_parquet(positions_df)

    # Any occurrence of a fragment can be used to fetch its bytes.
    first_aggs = [
        F.first(name).alias(name) for name in (*_SOURCE_KEY, "start", "size", "lead")
    ]
    fragments = storage.spill_to_parquet(
        positions_df.groupBy(*_FRAGMENT_KEY).agg(
            F.sum("copies").alias("copies"), *first_aggs
        )
    )
    skewed_anchors = (
        fragments.groupBy("anchor")
        .count()
        .filter(F.col("count") > search.max_fragments)
    )
    skewed_anchors = joins.measure(skewed_anchors.select("anchor"))

    non_skewed_df = _with_bytes(
        joins.join_lookup(fragments, skewed_anchors, ["anchor"], "left_anti"),
        sources_df,
    )
    scan = functools.partial(_scan, search)
    repeats_df = tasks.map_groups(
        non_skewed_df,
        ["anchor"],
        scan,
        "anchor long, digest long, offset int, length int, repeat_id long",
    )
    if skewed_anchors.count:
        skewed_df = _with_bytes(
            joins.join_lookup(fragments, skewed_anchors, ["anchor"], "left_semi"),
            sources_df,
        )
        skewed_df = (
            skewed_df.dropDuplicates(_FRAGMENT_KEY)
            .select(*_FRAGMENT_KEY, "copies", "data")
            .toDF(*sources_df.columns)
        )
        repeats_df = repeats_df.union(
            _find_repeats(storage.spill_to_parquet(skewed_df), search, depth + 1).drop(
                "of_words"
            )
        )

    # Nothing downstream reuses this join's partitioning, so Spark can split partitions skewed by a frequent fragment.
    return _locate_occurrences(positions_df.join(repeats_df, _FRAGMENT_KEY), search)


def _locate_occurrences(repeats_df: DataFrame, search: _SearchConfig) -> DataFrame:
    """Convert each repeat's fragment-relative ``offset`` to positions in its source."""
    start = F.col("start") + F.col("offset")
    length = F.col("length")
    last_copy_offset = F.expr("(times - 1) * stride")
    if search.every_place:
        start = F.explode(
            F.sequence(start, start + last_copy_offset, F.greatest("stride", F.lit(1)))
        )
    else:
        length += last_copy_offset
    is_word_level = (F.col("anchor").bitwiseAND(1) == 1).alias("of_words")
    return repeats_df.select(
        *_SOURCE_KEY,
        start.alias("start"),
        length.alias("length"),
        "repeat_id",
        is_word_level,
    )


def _with_bytes(fragments: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Fetch each fragment's ``data`` from its source. Duplicate source rows produce duplicate fragments."""
    fragment_list = F.collect_list(
        F.struct(*_FRAGMENT_KEY, "start", "size", "lead", "copies")
    ).alias("wanted")
    candidates_df = joins.filter_possible_matches(
        sources_df.drop("copies"), fragments, _SOURCE_KEY
    )
    joined_df = candidates_df.join(
        fragments.groupBy(*_SOURCE_KEY).agg(fragment_list), _SOURCE_KEY
    )
    data = F.substring("data", F.col("start") + 1, F.col("size"))
    return joined_df.select("data", F.inline("wanted")).select(
        *_FRAGMENT_KEY, data.alias("data"), "lead", "copies"
    )


def _scan(search: _SearchConfig, key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
    fragments = {digest: Fragment(*fields) for digest, *fields in rows}
    digests = list(fragments)
    scan = _find_word_repeats if key[0] & 1 else _find_byte_repeats
    return (
        (*key, digests[index], *occurrence)
        for index, *occurrence in scan(list(fragments.values()), search)
    )


def _find_byte_repeats(
    fragments: list[Fragment], search: _SearchConfig
) -> Iterator[tuple]:
    for content, occurrences in maximal_repeats(fragments, search.min_length):
        repeat_id = _signed_hash(content)
        yield from (
            (index, offset, len(content), repeat_id) for index, offset in occurrences
        )


def _find_word_repeats(
    fragments: list[Fragment], search: _SearchConfig
) -> Iterator[tuple]:
    """Yield the span covered by word-level repeats in each fragment. All contain its anchor, so it is contiguous."""
    if all(fragment.copies > 1 for fragment in fragments):
        yield from (
            (index, 0, len(fragment.data), 0)
            for index, fragment in enumerate(fragments)
        )
        return
    hashed_fragments = [
        Fragment(word_hashes(data).tobytes(), lead * _WORD_BYTES, copies)
        for data, lead, copies in fragments
    ]
    word_spans = {}
    for content, occurrences in maximal_repeats(
        hashed_fragments, search.min_words * _WORD_BYTES
    ):
        for index, offset in occurrences:
            # A repeat may start or end partway through a word's hash, so count only complete words.
            start = -(-offset // _WORD_BYTES)
            end = (offset + len(content)) // _WORD_BYTES
            if end - start >= search.min_words:
                prev_span = word_spans.get(index, (start, end))
                word_spans[index] = min(start, prev_span[0]), max(end, prev_span[1])
    for index, (start, end) in word_spans.items():
        words = list(_WORD.finditer(fragments[index].data))
        yield index, words[start].start(), words[end - 1].end() - words[
            start
        ].start(), 0


def _fragment_batches(search: _SearchConfig, depth: int, batches) -> Iterator[list]:
    """Split batches into fragments. An anchor's lowest bit marks it as word-level; recursive splits keep that mode."""
    for batch, _ in tasks.iter_chunks(batches):
        for is_word_level in range(1 if search.min_words is None else 2):
            mode_batch = (
                batch.filter(batch["source_a"].to_numpy() & 1 == is_word_level)
                if depth
                else batch
            )
            if len(mode_batch):
                yield _fragment_batch(
                    mode_batch,
                    search.min_words if is_word_level else search.min_length,
                    _ANCHOR_SHARES[depth],
                    is_word_level,
                )


def _fragment_batch(
    batch: pa.RecordBatch, window_size: int, anchor_share: int, is_word_level: int
) -> list:
    texts = batch["data"].to_pylist()
    data = b" ".join(texts)
    sizes = np.array(list(map(len, texts)))
    symbols = np.frombuffer(data, np.uint8)
    symbol_starts = text_starts = np.cumsum(sizes + 1) - sizes - 1
    if is_word_level:
        word_bounds = np.flatnonzero(
            np.diff(
                (symbols != 0x20) & (symbols - np.uint8(0x09) > 4),
                prepend=False,
                append=False,
            )
        )
        symbols = word_hashes(data)
        symbol_starts = np.searchsorted(word_bounds[::2], text_starts)
        sizes = np.diff(symbol_starts, append=len(symbols))
    fragment_chunks = _find_fragments(
        symbols,
        symbol_starts,
        sizes,
        window_size,
        max(window_size * anchor_share // _ANCHOR_SHARES[-1], 1),
    )
    text_indices, starts, ends, anchor_positions, anchors = map(
        np.concatenate, zip(*fragment_chunks)
    )
    is_full_window = anchor_share == _ANCHOR_SHARES[-1]
    anchors = (
        _digests(symbols, starts, ends) if is_full_window else anchors.view(np.int64)
    )
    anchor_offsets = anchor_positions - starts
    if is_word_level:
        starts = word_bounds[2 * starts]
        ends = word_bounds[2 * ends - 1]
    digests = _digests(data, starts, ends)

    continues_run = np.zeros(len(starts), bool)
    continues_run[1:] = (digests[1:] == digests[:-1]) & (starts[1:] < ends[:-1])
    run_starts = np.flatnonzero(~continues_run)
    run_lengths, text_indices = (
        np.diff(run_starts, append=len(starts)),
        text_indices[run_starts],
    )
    strides = starts[run_starts + (run_lengths > 1)] - starts[run_starts]
    position_cols = (
        starts[run_starts] - text_starts[text_indices],
        (ends - starts)[run_starts],
        anchor_offsets[run_starts],
        run_lengths,
        strides,
    )
    source_keys = (batch[name].take(text_indices) for name in _SOURCE_KEY)
    copies = batch["copies"].to_numpy()[text_indices] * run_lengths
    return [
        *source_keys,
        copies,
        *position_cols,
        anchors[run_starts] & ~1 | is_word_level,
        digests[run_starts],
    ]


def _digests(
    symbols: bytes | np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return np.array(
        [
            _signed_hash(symbols[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ],
        np.int64,
    )


def _find_fragments(
    data: np.ndarray,
    text_starts: np.ndarray,
    sizes: np.ndarray,
    min_length: int,
    anchor_size: int,
) -> Iterator[tuple]:
    """Yield arrays of text index, start, end, anchor position and anchor hash for fragments of concatenated texts."""
    window_ends = text_starts + np.maximum(sizes - min_length + 1, 0)
    slab_start = 0
    while True:
        hashes = SpanHasher(
            data[slab_start : slab_start + _WINDOWS_PER_SLAB + 2 * min_length]
        ).windows(anchor_size)
        argmins = _sliding_argmin(hashes, min_length - anchor_size + 1)
        # A fragment ends where the anchor changes and where a text's windows begin or end.
        text_bounds = np.concatenate([text_starts, window_ends]) - slab_start
        split_points = np.union1d(
            np.flatnonzero(argmins[1:] != argmins[:-1]) + 1,
            text_bounds[(text_bounds > 0) & (text_bounds < len(argmins))],
        )
        starts = np.append(0, split_points)
        stops = np.append(split_points, len(argmins))
        is_last = slab_start + _WINDOWS_PER_SLAB + 2 * min_length >= len(data)
        if not is_last:
            # The last fragment may extend past this slab, so defer it to the next one.
            starts, stops = starts[:-1], stops[:-1]
        text_indices = np.searchsorted(text_starts, starts + slab_start, "right") - 1
        is_valid = (starts + slab_start < window_ends[text_indices]) & (starts < stops)
        anchor_positions = argmins[starts[is_valid]]
        positions = slab_start + np.array(
            [starts[is_valid], stops[is_valid] + min_length - 1, anchor_positions]
        )
        yield text_indices[is_valid], *positions, hashes[anchor_positions]
        if is_last:
            return
        slab_start += int(stops[-1])


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each sliding window of ``width`` hashes."""
    keys = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width = current_width + step
    return keys.astype(np.uint32).astype(np.int64)


def _signed_hash(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - (1 << 63)
