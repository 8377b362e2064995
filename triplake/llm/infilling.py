"""The fill-in-the-middle transformation (Bavarian et al., 2022).

Each text is split into a prefix, a middle and a suffix, and the middle is moved to the end so that a
left-to-right model learns infilling. Split points fall on unit boundaries, which `byte_marks` counts and locates
without materializing the units. All random choices are derived from a hash of the document id, so they are
deterministic across runs and independent of partitioning.
"""

import functools
import itertools
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triplake.llm import byte_marks, tasks

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_PARTS_SCHEMA = "n long, prefix_chars long, middle_chars long, prefix binary, middle binary, suffix binary"


class Sentinels(NamedTuple):
    """Sentinel strings that mark the start of each of the three parts."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


@dataclass(frozen=True)
class InfillingConfig:
    """Settings to transform ``percent`` of the texts, ``suffix_first_percent`` of those in suffix-first order.

    ``unit_ends`` is `byte_marks.token_ends`, `byte_marks.character_ends` or `byte_marks.line_ends`.
    Change ``seed`` to get different random choices, for example for each epoch.
    """

    seed: int = 1
    percent: int = 90
    suffix_first_percent: int = 20
    unit_ends: byte_marks.UnitEnds = byte_marks.token_ends
    sentinels: Sentinels = Sentinels()

    def __post_init__(self):
        # With overlaps, a sentinel and its adjacent text could form another sentinel, making the output ambiguous.
        has_nested = any(
            sentinel in other
            for sentinel, other in itertools.permutations(self.sentinels, 2)
        )
        suffixes = [
            sentinel[start:]
            for sentinel in self.sentinels
            for start in range(1, len(sentinel))
        ]
        if has_nested or any(
            sentinel.startswith(suffix)
            for sentinel in self.sentinels
            for suffix in suffixes
        ):
            raise ValueError("No sentinel may overlap itself or another one")


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, unit count ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    The form is ``psm`` or ``spm``, giving the order of the parts in the output, or ``plain`` for unchanged text.
    Lengths are in code points, and are null for plain rows. Null texts are treated as empty. Empty texts and
    texts that contain a sentinel are always plain. If the two split points coincide, the middle is empty.

    Rows with the same ``doc_id`` get the same random values, and a null id is treated as an empty string.
    Texts are never truncated. Other columns are ignored. Empty input returns no rows.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{config.seed}:"), doc_id), 256)
    first_hash, second_hash, sample_hash, order_hash = (
        F.conv(digest.substr(1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    )
    text = tasks.text_bytes()
    is_plain = (F.length(text) == 0) | (sample_hash % 100 >= config.percent)
    for sentinel in config.sentinels:
        is_plain |= text.cast("string").contains(sentinel)
    form = F.when(is_plain, PLAIN).when(
        order_hash % 100 < config.suffix_first_percent, SUFFIX_FIRST
    )
    form = form.otherwise(PREFIX_FIRST).alias("form")
    split_inputs = docs.select(
        "doc_id",
        form,
        first_hash.alias("first"),
        second_hash.alias("second"),
        text.alias("text"),
    )
    schema = StructType(
        split_inputs.schema.fields[:2] + StructType.fromDDL(_PARTS_SCHEMA).fields
    )
    parts = tasks.map_batches(
        split_inputs, functools.partial(_split_batches, config.unit_ends), schema
    )

    def concat_with_sentinels(*part_names: str) -> Column:
        return F.concat(
            *(
                F.concat(F.lit(getattr(config.sentinels, part).encode()), part)
                for part in part_names
            )
        )

    form = F.col("form")
    output = (
        F.when(
            form == PREFIX_FIRST, concat_with_sentinels("prefix", "suffix", "middle")
        )
        .when(form == SUFFIX_FIRST, concat_with_sentinels("suffix", "prefix", "middle"))
        .otherwise(F.concat("prefix", "middle", "suffix"))
    )
    lengths = (
        F.when(form != PLAIN, F.col(name)).alias(name)
        for name in ("prefix_chars", "middle_chars")
    )
    return parts.select(
        "doc_id", "n", form, *lengths, output.cast("string").alias("output")
    )


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` columns of `fill_in_middle`."""

    def get_split_part(text: Column, sentinel: str, part_number: int) -> Column:
        return F.split_part(text, F.lit(sentinel), F.lit(part_number))

    context, middle = (
        get_split_part(output, sentinels.middle, part_number) for part_number in (1, 2)
    )
    prefix = get_split_part(
        get_split_part(context, sentinels.prefix, 2), sentinels.suffix, 1
    )
    suffix = get_split_part(
        get_split_part(context, sentinels.suffix, 2), sentinels.prefix, 1
    )
    return F.when(form == PLAIN, output).otherwise(F.concat(prefix, middle, suffix))


def _split_batches(unit_ends: byte_marks.UnitEnds, batches):
    for batch, texts in tasks.iter_chunks(batches):
        buffer = byte_marks.TextBuffer(texts)
        unit_boundaries = buffer.marks(unit_ends)
        unit_offsets = unit_boundaries.rank(buffer.bounds)
        unit_counts = np.diff(unit_offsets)
        split_points = np.sort(
            [
                batch[name].to_numpy() % (unit_counts + 1)
                for name in ("first", "second")
            ],
            axis=0,
        )
        starts = np.column_stack(
            [
                buffer.bounds[:-1],
                *unit_boundaries.select(unit_offsets[:-1] + split_points),
            ]
        )

        lengths = np.diff(buffer.marks(byte_marks.character_ends).rank(starts))
        offsets = np.append(starts, buffer.bounds[-1]).astype(np.int32)
        parts = pa.Array.from_buffers(
            pa.binary(), starts.size, [None, *map(pa.py_buffer, (offsets, buffer.data))]
        )
        yield [
            *batch.columns[:2],
            unit_counts,
            *lengths.T,
            *(parts[i::3] for i in range(3)),
        ]
