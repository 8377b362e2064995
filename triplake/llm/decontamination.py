"""Benchmark decontamination with spaced seeds, using only DataFrame operations.

A document overlaps a benchmark item if they share ``window`` consecutive tokens, allowing for a
few substitutions. A seed is the hash of the tokens selected by a mask. The masks guarantee that at
least one seed matches wherever the substitutions occur (Burkhardt and Kärkkäinen, 2003).
Joining both sides on the seed therefore finds every overlap, and comparing the tokens around each
hit removes false positives. An item shorter than every mask has a single seed, the hash of all its tokens.
"""

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake import storage
from triplake.operators import joins
from triplake.schemas import quoted

_UNSPACED_SCRIPTS = (
    "Han",
    "Hiragana",
    "Katakana",
    "Bopomofo",
    "Yi",
    "Thai",
    "Lao",
    "Khmer",
    "Myanmar",
    "Tai_Tham",
)
_UNSPACED_CHAR_CLASS = "".join(rf"\p{{Is{script}}}" for script in _UNSPACED_SCRIPTS)
# ASCII comes first in the character class so that most characters skip the Unicode script lookup.
_TOKEN_PATTERN = (
    rf"[[a-z0-9][[\p{{L}}\p{{N}}]&&[^{_UNSPACED_CHAR_CLASS}]]]+|[\p{{L}}\p{{N}}]"
)


def _get_match_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class SpacedSeedConfig:
    """Overlap criteria and seed masks. In a mask, ``#`` selects a token and ``-`` skips one.

    Tokens are lowercased runs of letters and digits; in scripts without spaces, each letter is a token.
    An item shorter than the window must match in full, with as many substitutions as the masks tolerate
    at its length, or exactly if it is shorter than every mask. Such a *short* item may be a single common
    word, so its overlaps are reported separately and count as contamination only if ``short_items_count`` is set.
    Only items with no tokens can never match.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("##-####", "##--#-###")
    short_items_count: bool = False

    def __post_init__(self):
        if any(
            set(mask) - set("#-") or mask[:1] + mask[-1:] != "##" for mask in self.masks
        ):
            raise ValueError("A mask is made of # and -, and begins and ends with #")
        if (
            self.window < self.shortest_mask
            or self.tolerance(self.window) < self.substitutions
        ):
            raise ValueError(
                "These masks would miss some overlaps of this window and substitutions"
            )

    @property
    def shortest_mask(self) -> int:
        return min(map(len, self.masks))

    def tolerance(self, length: int) -> int:
        """Return the maximum substitutions in ``length`` tokens that still guarantee a seed match, or -1 if empty."""
        if 0 < length < self.shortest_mask:
            return 0
        seeds = [
            {start + offset for offset in _get_match_offsets(mask)}
            for mask in self.masks
            for start in range(length - len(mask) + 1)
        ]
        for count in range(self.substitutions + 1):
            mismatch_sets = itertools.combinations(range(max(length, count)), count)
            if not all(
                any(seed.isdisjoint(mismatches) for seed in seeds)
                for mismatches in mismatch_sets
            ):
                return count - 1
        return self.substitutions


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeedConfig = SpacedSeedConfig()
) -> DataFrame:
    """Return the longest overlap for each overlapping pair of ``doc_id`` and benchmark ``item_id``.

    An overlap spans ``n_tokens`` tokens from the zero-based offsets ``doc_start`` and ``item_start``.
    Ties go to the last overlap. Positions beyond either end of the document count as substitutions.
    """
    items = benchmark.select("item_id", F.array_join(_tokens(), " ").alias("spelled"))
    items = joins.measure(
        items.distinct().withColumn("item", F.xxhash64("item_id", "spelled"))
    )
    item_tokens = items.rows.filter("spelled != ''").select(
        "item", F.split("spelled", " ").alias("tokens")
    )
    item_tokens = item_tokens.withColumn("length", F.size("tokens"))
    short_lengths = (
        item_tokens.filter(F.col("length") < config.shortest_mask)
        .select("length")
        .distinct()
        .collect()
    )
    masks = [*config.masks, *("#" * length for (length,) in sorted(short_lengths))]
    item_seeds = _explode_seeds(item_tokens, masks, "item_position").filter(
        "item_position + span <= length"
    )
    item_seeds = item_seeds.filter(
        F.col("span") >= F.least("length", F.lit(config.shortest_mask))
    )
    item_seeds = joins.measure(item_seeds.drop("span"))

    texts = docs.select(F.xxhash64("doc_id").alias("doc"), "doc_id", "text")
    doc_seeds = _explode_seeds(
        texts.select("doc", _tokens().alias("tokens")), masks, "position"
    ).drop("span")
    if not item_seeds.fits_broadcast:
        # The seeds are many times larger than the documents, so prefilter them before the shuffle.
        doc_seeds = storage.spill_to_parquet(
            joins.filter_possible_matches(doc_seeds, item_seeds.rows, ["seed"])
        )
    hits = joins.join_lookup(doc_seeds, item_seeds, ["seed"], "inner")
    shift = (F.col("position") - F.col("item_position")).alias("shift")
    alignments = hits.select("doc", "item", "length", shift).distinct()
    alignments = alignments.groupBy("doc").agg(
        F.collect_list(F.struct("item", "length", "shift")).alias("hits")
    )

    # Re-tokenize only the documents with a hit, and keep only the tokens aligned with an item.
    candidates = joins.join_lookup(texts, alignments, ["doc"], "inner").select(
        "doc_id", _tokens().alias("tokens"), "hits"
    )
    negative_shift = F.least("shift", F.lit(0))
    aligned_tokens = F.slice(
        "tokens", F.greatest("shift", F.lit(0)) + 1, F.col("length") + negative_shift
    )
    aligned = candidates.select("doc_id", "tokens", F.inline("hits")).withColumn(
        "tokens", aligned_tokens
    )
    return _verified(joins.join_lookup(aligned, items, ["item"], "inner"), config)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeedConfig = SpacedSeedConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, contaminating ``item_ids`` and their ``longest_overlap``.

    ``short_item_ids`` lists the matching short items, whether or not they count as contamination.

    Rows with the same ``doc_id``, including null, are treated as one document. Null texts, empty texts and
    an empty benchmark produce no matches. Texts are searched in full. Other columns are ignored.
    """
    overlaps = benchmark_overlaps(docs, benchmark, config)
    is_contaminating = _is_contaminating(config)
    is_short = F.col("n_tokens") < config.shortest_mask
    doc_matches = overlaps.groupBy(F.xxhash64("doc_id").alias("doc")).agg(
        F.array_sort(F.collect_set(F.when(is_contaminating, F.col("item_id")))).alias(
            "item_ids"
        ),
        F.array_sort(F.collect_set(F.when(is_short, F.col("item_id")))).alias(
            "short_item_ids"
        ),
        F.max(F.when(is_contaminating, F.col("n_tokens"))).alias("n_tokens"),
    )
    empty_ids = F.array().cast(doc_matches.schema["item_ids"].dataType)
    flagged = joins.join_lookup(
        docs.select("doc_id", F.xxhash64("doc_id").alias("doc")), doc_matches, ["doc"]
    )
    return flagged.select(
        "doc_id",
        F.col("n_tokens").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", empty_ids).alias("item_ids"),
        F.coalesce("n_tokens", F.lit(0)).alias("longest_overlap"),
        F.coalesce("short_item_ids", empty_ids).alias("short_item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeedConfig = SpacedSeedConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` that `flag_contaminated` would flag, and return the rest unchanged."""
    contaminated = benchmark_overlaps(docs, benchmark, config).filter(
        _is_contaminating(config)
    )
    contaminated = contaminated.select(F.xxhash64("doc_id").alias("doc")).distinct()
    keyed_docs = docs.select(
        F.struct(*map(quoted, docs.columns)).alias("row"),
        F.xxhash64("doc_id").alias("doc"),
    )
    return joins.join_lookup(keyed_docs, contaminated, ["doc"], "left_anti").select(
        "row.*"
    )


def _is_contaminating(config: SpacedSeedConfig) -> Column:
    return (F.col("n_tokens") >= config.shortest_mask) | config.short_items_count


def _tokens() -> Column:
    text = F.lower(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def _explode_seeds(df: DataFrame, masks: list[str], position_col: str) -> DataFrame:
    """Explode ``tokens`` into one row per mask and position, with its ``seed`` and ``span``."""
    # The outer explode stops the optimizer from adding a non-empty filter that would tokenize each text twice.
    exploded = df.select("*", F.posexplode_outer("tokens").alias(position_col, "token"))
    seed_exprs = []
    for mask_index, mask in enumerate(masks):
        tokens = (
            F.get("tokens", F.col(position_col) + offset)
            for offset in _get_match_offsets(mask)
        )
        seed_exprs += [F.xxhash64(F.lit(mask_index), *tokens), F.lit(len(mask))]
    other_cols = [name for name in df.columns if name != "tokens"]
    return exploded.select(
        *other_cols,
        position_col,
        F.stack(F.lit(len(masks)), *seed_exprs).alias("seed", "span"),
    )


def _verified(aligned: DataFrame, config: SpacedSeedConfig) -> DataFrame:
    """Compare each item's normalized text (``spelled``) with the aligned ``tokens`` and return the longest overlaps."""
    length = F.col("length")
    negative_shift = F.least("shift", F.lit(0))
    mismatch_positions = F.transform(
        F.split("spelled", " "),
        lambda token, index: F.when(
            ~token.eqNullSafe(F.get("tokens", index + negative_shift)), index
        ),
    )
    min_overlap = F.least(length, F.lit(config.window))
    max_substitutions = F.get(
        F.array(*(F.lit(config.tolerance(n)) for n in range(config.window + 1))),
        min_overlap,
    )
    boundaries = F.concat(
        F.array(F.lit(-1)), F.array_compact(mismatch_positions), F.array(length)
    )
    compared = aligned.withColumns(
        {"needed": min_overlap, "allowed": max_substitutions, "fences": boundaries}
    )

    # Each span starts after a mismatch and ends before the mismatch that would exceed the substitution limit.
    spans = compared.select("*", F.posexplode_outer("fences").alias("number", "fence"))
    span_end = F.get(
        "fences", F.least(F.col("number") + F.col("allowed") + 1, F.size("fences") - 1)
    )
    spans = spans.select(
        "doc_id",
        "item_id",
        "needed",
        (span_end - F.col("fence") - 1).alias("n_tokens"),
        (F.col("fence") + 1 + F.col("shift")).alias("doc_start"),
        (F.col("fence") + 1).alias("item_start"),
    )
    longest = F.max(F.struct("n_tokens", "doc_start", "item_start")).alias("longest")
    overlaps = (
        spans.filter("n_tokens >= needed").groupBy("doc_id", "item_id").agg(longest)
    )
    return overlaps.select("doc_id", "item_id", "longest.*")
