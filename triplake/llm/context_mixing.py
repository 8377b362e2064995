"""Language-model scoring by logistic context mixing, as in the PAQ compressors (Mahoney, 2005).

Four predictors each estimate the next bit from the zero and one counts of its hashed context. A mixer computes
a weighted sum of their logits, using weights selected by a gate, and an adaptive probability map (APM)
calibrates the result.

The mixer and the APM are trained online, in a single pass over all training bits. The bits are shuffled by hash
and split into rounds of increasing size: tasks predict a round's bits with the current weights, which are then
updated from the errors. Predictions use leave-one-out counts to avoid overfitting to rare contexts. Parameters
are frozen during scoring, so scores are independent of other texts and of partitioning; only the match context
keeps adapting to the preceding part of the text.

Computation runs on the distinct `text_units` of a corpus. Their costs are stored in a table whose most frequent
rows are broadcast, while the rest are joined. The same table provides a smoothed unigram baseline.
"""

import functools
import itertools
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake import storage
from triplake.llm import tasks, text_units
from triplake.llm.bit_contexts import (
    NUM_CONTEXTS,
    NUM_GATES,
    NUM_NODES,
    HuffmanTree,
    NodeDecisions,
    ByteBatch,
    SortedByteBatch,
)
from triplake.llm.context_counts import (
    LOGIT_STEPS,
    ContextCounts,
    count_contexts,
    pack_blocks,
    unpack,
)
from triplake.llm.hashing import GOLDEN_RATIO_64

MAX_FREQUENT = 1 << 20
# Additive smoothing constant for the token counts of the unigram baseline.
SMOOTHING = 0.5
# Cumulative fraction of the training bits processed after each round.
ROUNDS = (1 / 64, 1 / 8, 1)

_NUM_INPUTS = NUM_CONTEXTS + 1
_MAX_LOGIT = 16
_MAP_BUCKETS = 2 * _MAX_LOGIT + 1
_MAP_PRIOR = 20.0
_INITIAL_WEIGHTS = np.array([0.25, 0.3, 0.4, 0.1, 0.0])
_INITIAL_PRECISION = 10.0 * np.eye(_NUM_INPUTS)
# Extracting units needs about 30x the text size in memory. Scoring tasks also hold the frequent-unit table.
_CHUNK_BYTES, _SCORED_BYTES = 4 << 20, 1 << 20
_MAX_FREQUENT_UNIT_LENGTH = 40
# A unit's contribution to its text: bits under the mixing model and, for token tails, the baseline's statistics.
_COST_COLUMNS = ("bits", "n_known", "log_counts")


@dataclass(frozen=True)
class Mixer:
    """Mixer ``weights`` and APM ``corrections``, indexed by gate and node and trained on ``n_bits`` decisions."""

    weights: np.ndarray
    corrections: np.ndarray
    n_bits: int

    def costs(self, byte_batch: ByteBatch, logits: np.ndarray) -> np.ndarray:
        """Return the arithmetic coding cost, in bits, of each unit in the batch."""
        sorted_batch = SortedByteBatch(byte_batch, logits)
        costs = np.zeros(len(byte_batch.owners))
        for decisions in sorted_batch.decisions():
            gate_node = decisions.gate, decisions.node
            mixed = _mix_logits(
                self.weights[gate_node], _build_mixer_inputs(sorted_batch, decisions)
            )
            mixed += np.interp(
                mixed + _MAX_LOGIT, np.arange(_MAP_BUCKETS), self.corrections[gate_node]
            )
            mixed[decisions.first_one - decisions.rows.start :] *= -1
            costs[decisions.rows] += np.log1p(np.exp(mixed))
        return np.bincount(
            byte_batch.owners[sorted_batch.places], costs, len(byte_batch.draws)
        ) / math.log(2)


class FrequentUnits:
    """A size-bounded table of unit costs that each task queries locally."""

    SCHEMA = f"n_bytes long, n_tokens long, {', '.join(f'{name} double' for name in _COST_COLUMNS)}, rare array<binary>"

    def __init__(self, unit_costs: DataFrame):
        table = unit_costs.select(
            text_units.is_head().alias("is_head"), "unit", *_COST_COLUMNS
        ).toArrow()
        heads, tails = (
            table.filter(pc.equal(table["is_head"], is_head))
            for is_head in (True, False)
        )
        # On a hash collision, keep only the first tail. The others fall back to the join, like any rare unit.
        hashes, first_indices = np.unique(_hash_units(tails["unit"]), return_index=True)
        tails, self._tail_hashes = tails.take(first_indices), pd.Index(hashes)
        # An index builds its hash table once per worker. An odd multiplier spreads the keys without collisions.
        self.heads = pd.Index(
            heads["unit"]
            .combine_chunks()
            .cast(pa.binary(8))
            .view(pa.uint64())
            .to_numpy()
            * GOLDEN_RATIO_64
        )
        self.tails = tails["unit"].combine_chunks().cast(pa.binary())
        # The trailing zero is the cost of a lookup miss (index -1). All-zero columns are stored as None.
        columns = (
            [part[name].to_numpy() for name in _COST_COLUMNS] for part in (heads, tails)
        )
        self._prices = [
            [np.append(costs, 0) if costs.any() else None for costs in part]
            for part in columns
        ]

    def look_up(self, texts: list[bytes]) -> list:
        """Return the `SCHEMA` columns for each text: its size, total frequent-unit costs and remaining rare units."""
        streams = list(map(text_units.token_stream, texts))
        heads, head_text_ids, tails, tail_text_ids = text_units.find_units(streams)
        head_rows = self.heads.get_indexer(heads * GOLDEN_RATIO_64)
        tail_rows = self._tail_rows(tails.dictionary)[tails.indices.to_numpy()]
        sums = np.zeros((len(_COST_COLUMNS), len(texts)))
        for rows, text_ids, cost_columns in zip(
            (head_rows, tail_rows), (head_text_ids, tail_text_ids), self._prices
        ):
            for total, costs in zip(sums, cost_columns):
                if costs is not None:
                    total += np.bincount(text_ids, costs[rows], len(texts))
        rare_tails = tails.filter(tail_rows < 0).dictionary_decode()
        rare_units = pa.concat_arrays(
            [text_units.pack_units(heads[head_rows < 0]), rare_tails]
        )
        text_ids = np.append(head_text_ids[head_rows < 0], tail_text_ids[tail_rows < 0])
        offsets = np.append(0, np.cumsum(np.bincount(text_ids, minlength=len(texts))))
        rare_units = pa.ListArray.from_arrays(
            offsets, rare_units.take(np.argsort(text_ids, kind="stable"))
        )
        return [list(map(len, streams)), np.bincount(tail_text_ids), *sums, rare_units]

    def _tail_rows(self, tails: pa.BinaryArray) -> np.ndarray:
        """Return each tail's row index, or -1. Matching by hash, then by value, avoids storing an object per tail."""
        rows = self._tail_hashes.get_indexer(_hash_units(tails))
        is_match = pc.equal(
            self.tails.take(pa.array(rows, mask=rows < 0)), tails
        ).fill_null(False)
        return np.where(is_match.to_numpy(zero_copy_only=False), rows, -1)


@dataclass(frozen=True)
class CorpusModel:
    """A model trained on a corpus of ``n_tokens`` tokens, ``n_distinct`` of them distinct.

    ``vocabulary`` maps each ``token`` to its ``token_count``, and ``prices`` holds the costs of each training
    ``unit``. These tables and ``counts`` grow with the corpus, while ``mixer`` has a fixed size.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    counts: ContextCounts
    mixer: Mixer
    prices: DataFrame
    frequent: FrequentUnits


def train_corpus_model(
    docs: DataFrame, max_frequent: int = MAX_FREQUENT
) -> CorpusModel:
    """Train on the full text of every row, including duplicates. With empty input, every bit has probability 0.5.

    ``max_frequent`` limits the number of units collected and broadcast. It does not affect scores.
    """
    partial_counts = tasks.map_batches(
        docs.select(tasks.text_bytes()), _count_units, "unit binary, count long"
    )
    units = storage.spill_to_parquet(
        partial_counts.groupBy("unit").agg(F.sum("count").alias("count"))
    )
    tokens = units.where(~text_units.is_head()).groupBy(
        text_units.token_of_unit().alias("token")
    )
    vocabulary = storage.spill_to_parquet(
        tokens.agg(F.sum("count").alias("token_count"))
    )
    n_tokens, n_distinct = vocabulary.select(
        F.coalesce(F.sum("token_count"), F.lit(0)), F.count("*")
    ).first()

    blocks = pack_blocks(units)
    tree = _build_huffman_tree(units)
    counts = count_contexts(blocks, tree)
    blocks_with_logits = storage.checkpoint(counts.look_up(blocks, held_out=True))
    stats = _TrainingStats()
    for shares in itertools.pairwise((0, *ROUNDS)):
        compute_stats = functools.partial(
            _compute_training_stats, tree, stats.begin_round(), shares
        )
        tasks.sum_arrays(blocks_with_logits, compute_stats, stats.arrays)
    mixer = stats.mixer()
    unit_costs = storage.spill_to_parquet(
        _compute_unit_costs(blocks_with_logits, tree, mixer, vocabulary)
    )
    frequent_units = FrequentUnits(_select_most_frequent(unit_costs, max_frequent))
    return CorpusModel(
        vocabulary,
        n_tokens,
        n_distinct,
        counts,
        mixer,
        unit_costs.drop("count"),
        frequent_units,
    )


def score_texts(docs: DataFrame, model: CorpusModel) -> DataFrame:
    """Score the `text_units.token_stream` of each row.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), the unigram model's
    ``base_score``, and the mixing model's ``score`` and ``bits_per_byte``. Scores are log10 probabilities.

    A null or empty text consists of only the end token. Every row is scored, including duplicates and rows with a
    null id, and contexts span the full text without truncation. Other columns are ignored. Empty input returns no rows.
    """
    frequent_bc = docs.sparkSession.sparkContext.broadcast(model.frequent)
    rows = tasks.annotate_ids(
        docs,
        lambda texts: frequent_bc.value.look_up(texts),
        FrequentUnits.SCHEMA,
        _SCORED_BYTES,
    )
    rows = storage.spill_to_parquet(
        rows.withColumn("number", F.monotonically_increasing_id())
    )

    sum_exprs = [F.sum(name).alias(name) for name in _COST_COLUMNS]
    rare_costs = rows.select("number", F.explode("rare").alias("unit")).join(
        model.prices, "unit", "left"
    )
    rare_costs = rare_costs.groupBy(
        "number", F.when(F.col("bits").isNull(), F.col("unit")).alias("unit")
    )
    rare_costs = storage.spill_to_parquet(
        rare_costs.agg(*sum_exprs, F.count("*").alias("uses"))
    )
    # Only units not seen in training still need their costs computed.
    unseen = rare_costs.where(F.col("unit").isNotNull()).drop(*_COST_COLUMNS)
    blocks = pack_blocks(unseen.groupBy("unit").count())
    unseen = unseen.join(
        _compute_unit_costs(
            model.counts.look_up(blocks),
            model.counts.tree,
            model.mixer,
            model.vocabulary,
        ),
        "unit",
    )
    unseen = unseen.select(
        "number", *(F.col(name) * F.col("uses") for name in _COST_COLUMNS)
    )
    partial_costs = (
        rows.select("number", *_COST_COLUMNS)
        .union(rare_costs.select("number", *_COST_COLUMNS))
        .union(unseen)
    )

    log_denominator = math.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
    return (
        rows.drop(*_COST_COLUMNS)
        .join(partial_costs.groupBy("number").agg(*sum_exprs), "number")
        .select(
            "doc_id",
            "n_tokens",
            F.col("n_known").cast("long"),
            (F.col("log_counts") - F.col("n_tokens") * log_denominator).alias(
                "base_score"
            ),
            (-F.col("bits") * math.log10(2)).alias("score"),
            (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
        )
    )


class _TrainingStats:
    """Mixer and APM training statistics that can be summed across tasks and rounds.

    The mixer takes online Newton steps, with each decision's update weighted by its precision.
    """

    def __init__(self):
        self._precisions = np.zeros((NUM_GATES, NUM_NODES, _NUM_INPUTS, _NUM_INPUTS))
        self._pulls = np.zeros((NUM_GATES, NUM_NODES, _NUM_INPUTS))
        self._errors, self._variances = np.zeros(
            (2, NUM_GATES, NUM_NODES, _MAP_BUCKETS)
        )
        self._n_bits = np.zeros(1)
        self.arrays = [
            self._precisions,
            self._pulls,
            self._errors,
            self._variances,
            self._n_bits,
        ]

    def begin_round(self) -> np.ndarray:
        """Return this round's weights and reset the APM errors, which the weight update has already corrected."""
        self._errors[:] = 0
        return self.mixer().weights

    def learn(
        self,
        gate_node: tuple,
        weights: np.ndarray,
        inputs: np.ndarray,
        bits: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        """Predict ``bits`` with ``weights`` and update the statistics, weighting each decision by ``counts``."""
        mixed = _mix_logits(weights, inputs)
        probs = 1 / (1 + np.exp(-mixed))
        errors = bits - probs
        variances = probs * (1 - probs)
        # Including the squared error in the curvature limits the step size on confidently wrong predictions.
        curvatures = (variances + errors**2) / 2 * counts
        errors = errors * counts
        lower_bucket, fraction = np.divmod(mixed + _MAX_LOGIT, 1)
        for bucket, bucket_weight in (
            (lower_bucket, 1 - fraction),
            (np.minimum(lower_bucket + 1, _MAP_BUCKETS - 1), fraction),
        ):
            self._errors[gate_node] += np.bincount(
                bucket.astype(np.intp), errors * bucket_weight, _MAP_BUCKETS
            )
            self._variances[gate_node] += np.bincount(
                bucket.astype(np.intp), curvatures * bucket_weight, _MAP_BUCKETS
            )
        precision = (inputs * curvatures) @ inputs.T
        self._precisions[gate_node] += precision
        self._pulls[gate_node] += (
            precision @ (weights - _INITIAL_WEIGHTS) + inputs @ errors
        )
        self._n_bits += counts.sum()

    def mixer(self) -> Mixer:
        weight_delta = np.linalg.solve(
            _INITIAL_PRECISION + self._precisions, self._pulls[..., None]
        )[..., 0]
        corrections = np.clip(self._errors / (self._variances + _MAP_PRIOR), -2, 2)
        return Mixer(_INITIAL_WEIGHTS + weight_delta, corrections, int(self._n_bits[0]))


def _hash_units(units: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, units.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(units),
    )


def _count_units(batches):
    for _, texts in tasks.iter_chunks(batches, _CHUNK_BYTES):
        units = text_units.find_units(list(map(text_units.token_stream, texts)))
        heads, counts = np.unique(units.heads, return_counts=True)
        yield text_units.pack_units(heads), counts
        counts = np.bincount(
            units.tails.indices.to_numpy(), minlength=len(units.tails.dictionary)
        )
        yield units.tails.dictionary.filter(counts > 0), counts[counts > 0]


def _build_huffman_tree(units: DataFrame) -> HuffmanTree:
    """Build a tree from the byte frequencies of the heads. Any tree is valid, but a better fit gives shorter codes."""
    counts = np.zeros(256, np.int64)
    for byte, count in (
        units.where(text_units.is_head())
        .groupBy(text_units.head_byte())
        .sum("count")
        .collect()
    ):
        counts[byte[0]] = count
    return HuffmanTree(counts)


def _unpack_blocks(batches, tree: HuffmanTree):
    """Yield the byte batch, units, unit counts and logits of each block returned by `ContextCounts.look_up`."""
    for packed, logits in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        counts, units = unpack(packed)
        yield ByteBatch(units, tree), units, counts.to_numpy(), [
            array.to_numpy() for array in unpack(logits)
        ]


def _compute_training_stats(
    tree: HuffmanTree, weights: np.ndarray, shares: tuple[float, float], batches
) -> list[np.ndarray]:
    stats = _TrainingStats()
    for byte_batch, _, counts, (_, held_out_logits) in _unpack_blocks(batches, tree):
        # Space each unit's occurrences evenly over the training stream, with an offset derived from its hash.
        counts_before, counts_after = (
            np.floor(counts * fraction + byte_batch.draws) for fraction in shares
        )
        round_counts = (counts_after - counts_before)[byte_batch.owners]
        sorted_batch = SortedByteBatch(
            byte_batch, held_out_logits, np.flatnonzero(round_counts)
        )
        for decisions in sorted_batch.decisions():
            gate_node = (decisions.gate, decisions.node)
            rows = decisions.rows
            bits = np.arange(rows.start, rows.stop) >= decisions.first_one
            stats.learn(
                gate_node,
                weights[gate_node],
                _build_mixer_inputs(sorted_batch, decisions),
                bits,
                round_counts[sorted_batch.places[rows]],
            )
    return stats.arrays


def _compute_unit_costs(
    blocks_with_logits: DataFrame,
    tree: HuffmanTree,
    mixer: Mixer,
    vocabulary: DataFrame,
) -> DataFrame:
    """Return the ``count`` and cost columns of each ``unit`` in the given blocks."""

    def compute_bit_costs(batches):
        for byte_batch, units, counts, (logits, *_) in _unpack_blocks(batches, tree):
            yield units, counts, mixer.costs(byte_batch, logits)

    costs = tasks.map_batches(
        blocks_with_logits, compute_bit_costs, "unit binary, count long, bits double"
    )
    joined = costs.withColumn("token", text_units.token_of_unit()).join(
        vocabulary, "token", "left"
    )
    token_count = F.coalesce("token_count", F.lit(0))
    log_count = (
        F.when(text_units.is_head(), 0.0)
        .otherwise(F.log10(token_count + SMOOTHING))
        .alias("log_counts")
    )
    return joined.select(
        "unit",
        "count",
        "bits",
        (token_count > 0).cast("double").alias("n_known"),
        log_count,
    )


def _select_most_frequent(unit_costs: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` of the most frequent short units, using a small log-scale histogram to avoid a sort."""
    short_units = unit_costs.where(F.length("unit") <= _MAX_FREQUENT_UNIT_LENGTH)
    count_bucket = F.floor(8 * F.log2("count"))
    histogram = sorted(
        short_units.groupBy(count_bucket).count().collect(), reverse=True
    )
    totals = itertools.accumulate(count for _, count in histogram)
    return short_units.where(
        count_bucket
        > max(
            (bucket for (bucket, _), total in zip(histogram, totals) if total > limit),
            default=-1,
        )
    )


def _build_mixer_inputs(
    sorted_batch: SortedByteBatch, decisions: NodeDecisions
) -> np.ndarray:
    """Build a matrix with one row of logits per predictor and a final row of ones for the bias."""
    inputs = np.ones((_NUM_INPUTS, decisions.rows.stop - decisions.rows.start))
    np.divide(
        sorted_batch.logits[decisions.depth :].take(
            sorted_batch.slots[:, decisions.rows]
        ),
        LOGIT_STEPS,
        out=inputs[:-1],
    )
    return inputs


def _mix_logits(weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    return (weights @ inputs).clip(-_MAX_LOGIT, _MAX_LOGIT)
