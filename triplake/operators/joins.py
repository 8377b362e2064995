"""Joins between a large, skewed table and a lookup table with one row per key.

A single period, file or zone may hold a third of all rows, so these joins must not shuffle on the
join key alone. The lookup table is broadcast only after its size has been measured.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from triplake import storage
from triplake.schemas import quoted

BROADCAST_LIMIT_SETTING = "spark.triplake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 24
# Maximum number of 64-bit words (one per row) in the Bloom filter, which caps its broadcast at about 32 MB.
_FILTER_WORDS = 1 << 20
_BITS_PER_KEY = 4


@dataclass(frozen=True)
class SizedTable:
    """A materialized DataFrame with its row count and broadcast eligibility."""

    rows: DataFrame
    count: int
    fits_broadcast: bool

    def hinted(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small enough."""
        return F.broadcast(self.rows) if self.fits_broadcast else self.rows


def measure(df: DataFrame) -> SizedTable:
    """Materialize a DataFrame and check its estimated size against the broadcast threshold."""
    size_exprs = [str(_ROW_OVERHEAD_BYTES + 8 * len(df.columns))]
    size_exprs += [
        _variable_size_sql(quoted(field.name), field.dataType) for field in df.schema
    ]
    if storage.is_local(df):
        row_sizes = [
            size for (size,) in df.selectExpr(" + ".join(size_exprs)).collect()
        ]
        count = len(row_sizes)
        total_bytes = sum(row_sizes)
    else:
        df = storage.checkpoint(df)
        count, total_bytes = df.selectExpr(
            "count(*)", f"coalesce(sum({' + '.join(size_exprs)}), 0)"
        ).first()
    threshold = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return SizedTable(df, count, total_bytes <= int(threshold))


def _variable_size_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that estimates the bytes a value uses beyond its fixed-width slot in a row."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        field_sizes = [
            _variable_size_sql(f"{expr}.{quoted(field.name)}", field.dataType)
            for field in data_type
        ]
        return " + ".join([str(8 + 8 * len(field_sizes)), *field_sizes])
    if isinstance(data_type, ArrayType):
        element_size = _variable_size_sql("item", data_type.elementType)
        return f"coalesce(aggregate({expr}, 16L, (total, item) -> total + 8 + {element_size}), 0)"
    return "0"


def join_lookup(
    df: DataFrame, lookup: DataFrame | SizedTable, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup``, using a broadcast or salted join to avoid skew.

    If the lookup is too large to broadcast, the join keys of ``df`` are counted first. Each hot key is
    then salted in proportion to its row count, and only the lookup rows of hot keys are replicated.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    lookup = lookup if isinstance(lookup, SizedTable) else measure(lookup)
    if lookup.fits_broadcast:
        return df.join(lookup.hinted(), list(on), how)

    # Equal keys must have equal hashes on both sides, even if their types differ.
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in on)
    )
    hot_keys = F.broadcast(_find_hot_keys(df, key_hash))
    num_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_keys, key_hash == F.col("_hot"), "left")
            .withColumn("_salt", salt)
            .drop(*hot_keys.columns)
        )

    # Salt by partition ID: unlike a random number it is stable across task retries, and unlike a
    # row hash it also spreads exact duplicates.
    salted_df = with_salt(df, F.spark_partition_id() % num_salts)
    salted_lookup = with_salt(
        lookup.rows, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def _find_hot_keys(df: DataFrame, key_hash: Column) -> DataFrame:
    """Find keys with more rows than the per-task average. There are always fewer such keys than tasks."""
    spark = df.sparkSession
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    key_counts = storage.checkpoint(df.groupBy(key_hash.alias("_hot")).count())
    num_salts = F.ceil(
        F.col("count") * num_tasks / key_counts.select(F.sum("count")).scalar()
    ).cast("int")
    return storage.checkpoint(
        key_counts.select("_hot", num_salts.alias("_salts")).filter(F.col("_salts") > 1)
    )


def flag_possible_matches(
    df: DataFrame, other_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add ``may_match``, which is false only if the row's join key is definitely not in ``other_df``.

    Rows that cannot match can skip the shuffle. The Bloom filter has a fixed size, so its false positive
    rate grows with the number of keys: about 3% at 8 million keys and 20% at 16 million.
    """
    key_hash = F.xxhash64(*on)
    word_index = F.pmod(key_hash, F.lit(_FILTER_WORDS))
    one = F.lit(1).cast("long")
    bit_offsets = (
        F.shiftright(key_hash, 58 - 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", one, offset.cast("int")) for offset in bit_offsets
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = other_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    return joined.withColumn(
        "may_match", F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    ).drop(*bloom_filter.columns)


def filter_possible_matches(
    df: DataFrame, other_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows that pass the Bloom filter in `flag_possible_matches`."""
    return flag_possible_matches(df, other_df, on).filter("may_match").drop("may_match")


def null_safe_anti_join(
    df: DataFrame, other_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return rows whose join key is not in ``other_df``, using null-safe equality. Keys must not be skewed."""
    return df.alias("own").join(
        other_df.alias("other"), _null_safe_conditions(on), "left_anti"
    )


def _null_safe_conditions(columns: Sequence[str]) -> list[Column]:
    return [F.col(f"own.{name}").eqNullSafe(F.col(f"other.{name}")) for name in columns]
