"""Inverted index from linked token id pairs to compressed bitmaps of the documents that contain them.

Documents are numbered, and postings are partitioned into blocks of `BLOCK_DOCUMENTS` numbers, so even a pair
that occurs in every document is stored as many small rows. Per-document pair counts are stored as *bit
planes* (O'Neil and Quass, 1997): plane k contains the documents whose count has bit k set. The popcount of the
OR of all planes is the document frequency, and the sum of each plane's popcount times 2 ** k is the link count.
Scoring works in reverse: each posting propagates its pair's statistics to the documents in its planes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake import storage
from triplake.llm import tasks
from triplake.llm.alignment import ID_BITS
from triplake.llm.bitmaps import Bitmaps
from triplake.operators import joins
from triplake.schemas import quoted

BLOCK_DOCUMENTS = 1 << 16

_PAIR_KEY = ["a_id", "b_id"]
# Number of tasks a block's pairs are sharded across. Each later emits one partial score per document.
_SHARDS = 4
_PLANE_BITS = 5
_BITMAP_BYTES_PER_STEP = 1 << 18


@dataclass(frozen=True)
class PairIndex:
    """The indexed ``documents`` (``number`` and ``row``), their ``postings``, and per-pair totals in ``pairs``.

    A posting has ``block``, ``a_id``, ``b_id``, the bitmaps ``planes`` and ``holders``, and the counts ``n_docs``
    and ``n_links``. ``pairs`` aggregates both counts over the corpus and sets ``is_best`` if no pair with the
    same ``b_id`` has more links. One token of a pair is a suffix of the other, so the number of pairs is
    bounded by the vocabularies, regardless of corpus size.
    """

    documents: DataFrame
    postings: DataFrame
    pairs: joins.SizedTable

    def scores(self) -> DataFrame:
        """Return each indexed row with ``n_links``, ``n_best`` (links of best pairs) and ``count_sum``.

        ``count_sum`` adds up the corpus-wide link count of each link's pair. All three are 0 for a row
        without links, and they replace any existing columns with the same names.
        """
        weights = {
            "n_links": F.lit(1),
            "n_best": F.col("is_best"),
            "count_sum": F.col("n_links"),
        }
        postings = joins.join_lookup(
            self.postings.drop("n_docs", "n_links"), self.pairs, _PAIR_KEY, "inner"
        )
        return self._totals(postings, weights, "left")

    def holders(self, a_id: int, b_id: int) -> DataFrame:
        """Return the indexed rows in which the two ids are linked, with the link count as ``n_links``."""
        postings = self.postings.filter(
            (F.col("a_id") == a_id) & (F.col("b_id") == b_id)
        )
        return self._totals(postings, {"n_links": F.lit(1)}, "inner")

    def _totals(self, postings: DataFrame, weights: dict, how: str) -> DataFrame:
        """Sum each weight over a document's links in ``postings`` and join the totals to the indexed rows."""
        weight_cols = (
            weight.cast("long").alias(name) for name, weight in weights.items()
        )
        schema = ", ".join(f"{name} long" for name in ("number", *weights))
        partial_sums = tasks.map_batches(
            postings.select(*weight_cols, "block", "planes", "holders"),
            _expand_postings,
            schema,
        )
        totals = partial_sums.groupBy("number").agg(
            *(F.sum(name).alias(name) for name in weights)
        )
        row_cols = (
            f"row.{quoted(name)}"
            for name in self.documents.select("row.*").columns
            if name.lower() not in weights
        )
        return (
            self.documents.join(totals, "number", how)
            .fillna(0, list(weights))
            .select(*row_cols, *weights)
        )


def index_links(aligned: DataFrame) -> PairIndex:
    """Index the ``links`` from `alignment.align_tokens`. Other columns are retained, so drop large ones first.

    Each row is a separate document, even if it is a duplicate or has no id. Null links are treated as empty, and
    pairs that tie for the most links are all marked best. Empty input produces an empty index.
    """
    row_struct = F.struct(
        *(quoted(name) for name in aligned.columns if name != "links")
    ).alias("row")
    # Materialize the generated document numbers so they stay stable across task retries.
    numbered = storage.spill_to_parquet(
        aligned.select(
            F.monotonically_increasing_id().alias("number"), row_struct, "links"
        )
    )

    schema = "block long, a_id int, b_id int, plane int, bitmap binary"
    partial_postings = tasks.map_batches(
        numbered.select("number", "links"), _build_postings, schema
    )
    sharded = partial_postings.withColumn("shard", F.col("b_id") % _SHARDS).repartition(
        "block", "shard"
    )
    # The collected lists stay small: a pair has only a few parts per input batch of its block.
    parts = sharded.groupBy("block", "shard", *_PAIR_KEY).agg(
        F.collect_list(F.struct("plane", "bitmap")).alias("parts")
    )
    schema = "block long, a_id int, b_id int, planes array<binary>, holders binary, n_docs long, n_links long"
    postings = storage.spill_to_parquet(
        tasks.map_batches(parts.drop("shard"), _merge, schema)
    )

    totals = postings.groupBy(*_PAIR_KEY).agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_links").alias("n_links")
    )
    is_best = F.col("n_links") == F.max("n_links").over(Window.partitionBy("b_id"))
    return PairIndex(
        numbered.drop("links"),
        postings,
        joins.measure(totals.withColumn("is_best", is_best)),
    )


def _build_postings(batches):
    """Build a bitmap per pair and bit plane for each block in each batch."""
    for batch in batches:
        blocks, doc_offsets = np.divmod(batch["number"].to_numpy(), BLOCK_DOCUMENTS)
        for block in np.unique(blocks):
            link_lists = batch["links"].filter(blocks == block)
            a_ids, b_ids, counts = (
                field.to_numpy().astype(np.int64)
                for field in link_lists.flatten().flatten()
            )
            if not len(counts):
                continue
            members = np.repeat(
                doc_offsets[blocks == block],
                link_lists.value_lengths().fill_null(0).to_numpy(),
            )
            links_by_plane = [
                np.flatnonzero(counts >> plane & 1)
                for plane in range(int(counts.max()).bit_length())
            ]
            pairs = (a_ids << ID_BITS | b_ids) << _PLANE_BITS
            keys = np.concatenate(
                [pairs[links] | plane for plane, links in enumerate(links_by_plane)]
            )
            encoded_keys = pa.array(keys).dictionary_encode()
            pairs, planes = np.divmod(
                encoded_keys.dictionary.to_numpy(), 1 << _PLANE_BITS
            )
            bitmaps = Bitmaps.of_members(
                encoded_keys.indices.to_numpy(),
                members[np.concatenate(links_by_plane)],
                len(pairs),
            )
            yield [
                np.full(len(pairs), block),
                *np.divmod(pairs, 1 << ID_BITS),
                planes,
                bitmaps.to_arrow(),
            ]


def _merge(batches):
    """OR each posting's partial bitmaps into bit planes, then OR the planes into its ``holders`` bitmap."""
    for batch in batches:
        bit_positions, bitmaps = batch["parts"].flatten().flatten()
        bit_positions = bit_positions.to_numpy()
        part_rows = batch["parts"].value_parent_indices().to_numpy()
        n_planes = np.zeros(len(batch), np.int64)
        np.maximum.at(n_planes, part_rows, bit_positions + 1)
        offsets = np.append(0, np.cumsum(n_planes))
        plane_rows = np.repeat(np.arange(len(batch)), n_planes)

        planes = Bitmaps.from_arrow(bitmaps).merged(
            offsets[part_rows] + bit_positions, len(plane_rows)
        )
        doc_bitmaps = planes.merged(plane_rows, len(batch))
        n_links = np.add.reduceat(
            planes.popcounts() << np.arange(len(plane_rows)) - offsets[plane_rows],
            offsets[:-1],
        )
        plane_lists = pa.ListArray.from_arrays(offsets, planes.to_arrow())
        yield [
            *batch.columns[:-1],
            plane_lists,
            doc_bitmaps.to_arrow(),
            doc_bitmaps.popcounts(),
            n_links,
        ]


def _expand_postings(batches):
    """Yield per-document partial sums of posting weights, each multiplied by the pair's count in that document."""
    for batch, _ in tasks.iter_chunks(batches, _BITMAP_BYTES_PER_STEP):
        weight_names, n_planes = (
            batch.schema.names[:-3],
            batch["planes"].value_lengths().to_numpy(),
        )
        plane_rows = np.repeat(np.arange(len(batch)), n_planes)
        bit_positions = (
            np.arange(len(plane_rows)) - (np.cumsum(n_planes) - n_planes)[plane_rows]
        )
        planes, doc_offsets = Bitmaps.from_arrow(batch["planes"].flatten()).members()
        contributions = {
            name: (batch[name].to_numpy()[plane_rows] << bit_positions)[planes]
            for name in weight_names
        }
        doc_numbers = (batch["block"].to_numpy()[plane_rows] * BLOCK_DOCUMENTS)[
            planes
        ] + doc_offsets
        grouped = pa.table({"number": doc_numbers, **contributions}).group_by(
            "number", use_threads=False
        )
        sums = grouped.aggregate([(name, "sum") for name in weight_names])
        yield [
            sums[name].combine_chunks()
            for name in ("number", *(f"{name}_sum" for name in weight_names))
        ]
