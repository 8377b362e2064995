"""Count and ratio features for text, and labelled samples for training quality models.

Words are split on ASCII whitespace and compared by 64-bit hash. Repeated windows are then verified
against the actual words to rule out hash collisions.
"""

import string
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm import tasks
from triplake.llm.hashing import SpanHasher, word_hashes
from triplake.operators import joins

REPEAT_WINDOW = 8
# Lexical diversity is measured in windows of this many words; otherwise it would decrease with text length.
DIVERSITY_WINDOW = 128
MAX_LABELLED_ROWS = 50_000

# The byte values included in each count. A multi-byte character is counted by its leading byte.
_BYTE_CLASSES = {
    "word_chars": set(range(256)) - set(b" \t\n\v\f\r") - set(range(0x80, 0xC0)),
    "n_symbols": set(b"#*$%&|<>"),
    "n_capitals": set(string.ascii_uppercase.encode()),
    "n_digits": set(string.digits.encode()),
    "n_punctuation": set(string.punctuation.encode()),
    "n_sentence_marks": set(b".!?"),
}
_MEMBERSHIP = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    np.int64,
)
_WORD_COUNTS = ("n_words", "n_new_words", "n_top_word", "n_stutters", "n_repeat_words")
_LINE_COUNTS = ("n_lines", "n_dup_lines")
COUNTS = (*_BYTE_CLASSES, *_WORD_COUNTS, *_LINE_COUNTS)

# Ratio features as (numerator, denominator) counts. A zero denominator is replaced with 1.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "sentence_marks_per_word": ("n_sentence_marks", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "new_word_share": ("n_new_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}
FEATURES = ("log_words", *_RATIOS)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, `COUNTS` and `FEATURES` for each row. All statistics are 0 for null or blank text.

    Lines are split on line feeds and blank lines are ignored; ``n_dup_lines`` counts lines that duplicate an
    earlier one. ``n_repeat_words`` counts words covered by an n-gram of `REPEAT_WINDOW` words that occurs at
    least twice in the text, ``n_stutters`` counts words equal to the previous word, and ``n_new_words`` sums
    the number of distinct words in each `DIVERSITY_WINDOW`.
    """
    counts_df = tasks.annotate_ids(
        docs, _compute_counts, ", ".join(f"{name} long" for name in COUNTS)
    )
    ratios = {
        name: F.col(numerator) / F.greatest(denominator, F.lit(1))
        for name, (numerator, denominator) in _RATIOS.items()
    }
    return counts_df.withColumns({"log_words": F.log1p("n_words"), **ratios})


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `FEATURES` matrix and the targets (``quality == 1``) for up to ``max_rows`` labelled documents.

    Sampling and ordering are deterministic, based on a hash of ``doc_id``. Null labels are ignored. If a
    document has multiple labels, the lowest is used.
    """
    sort_key = F.xxhash64("doc_id")
    valid_labels_df = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
    valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
        (F.min("quality") == 1).alias("is_good")
    )
    matched_labels_df = valid_labels_df.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = joins.measure(matched_labels_df.orderBy(sort_key).limit(max_rows))
    texts_df = joins.join_lookup(
        docs.select("doc_id", "text"), sampled_labels, ["doc_id"], "left_semi"
    )
    features_df = joins.join_lookup(
        text_statistics(texts_df).select("doc_id", *FEATURES).distinct(),
        sampled_labels,
        ["doc_id"],
    )
    sample = features_df.orderBy(sort_key, *FEATURES).limit(max_rows).toArrow()
    features = np.column_stack([sample[name].to_numpy() for name in FEATURES])
    return features, sample["is_good"].to_numpy().astype(bool)


def cut_points(values: np.ndarray, max_thresholds: int) -> np.ndarray:
    """Return up to ``max_thresholds`` thresholds, each the midpoint of two adjacent distinct values.

    Half are based on quantiles. The rest are evenly spaced to capture gaps in sparse tails.
    """
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.zeros(0)
    fractions = np.linspace(0, 1, max_thresholds // 2, endpoint=False)
    low, high = np.quantile(values, [0.002, 0.998])
    candidates = np.concatenate(
        [np.quantile(values, fractions), low + fractions * (high - low)]
    )
    upper_indices = np.unique(
        np.searchsorted(distinct, candidates, "right").clip(1, len(distinct) - 1)
    )
    return (distinct[upper_indices - 1] + distinct[upper_indices]) / 2


def _compute_counts(texts: list[bytes]) -> np.ndarray:
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    word_counts = list(map(_count_words, texts))
    line_counts = list(map(_count_lines, texts))
    return np.vstack(
        [
            (histograms @ _MEMBERSHIP).T,
            np.transpose(word_counts),
            np.transpose(line_counts),
        ]
    )


def _count_words(text: bytes) -> tuple[int, ...]:
    hashes = word_hashes(text)
    _, frequencies = np.unique(hashes, return_counts=True)
    _, window_ids, window_counts = np.unique(
        SpanHasher(hashes).windows(REPEAT_WINDOW),
        return_inverse=True,
        return_counts=True,
    )
    repeat_starts = _verify_repeated_windows(
        text, np.flatnonzero(window_counts[window_ids] > 1)
    )
    n_repeat_words = np.minimum(
        np.diff(repeat_starts, append=len(hashes)), REPEAT_WINDOW
    ).sum()
    n_adjacent_duplicates = np.count_nonzero(hashes[1:] == hashes[:-1])
    window_salted_hashes = np.sort(
        hashes + (np.arange(len(hashes)) // DIVERSITY_WINDOW).astype(np.uint64)
    )
    n_new_words = len(hashes) - np.count_nonzero(
        window_salted_hashes[1:] == window_salted_hashes[:-1]
    )
    return (
        len(hashes),
        n_new_words,
        frequencies.max(initial=0),
        n_adjacent_duplicates,
        n_repeat_words,
    )


def _verify_repeated_windows(text: bytes, candidate_starts: np.ndarray) -> np.ndarray:
    """Filter out hash collisions, returning the starts of the candidate windows whose words actually repeat."""
    words = text.split() if len(candidate_starts) else []
    windows = [
        b" ".join(words[start : start + REPEAT_WINDOW])
        for start in candidate_starts.tolist()
    ]
    window_counts = Counter(windows)
    return candidate_starts[
        np.array([window_counts[window] > 1 for window in windows], bool)
    ]


def _count_lines(text: bytes) -> tuple[int, ...]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))
