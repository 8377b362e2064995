"""Prefix filtering: exact pruning of dissimilar sets without pairwise comparison (Xiao et al., 2008).

Elements are sorted in one global order, rarest first. The overlap of two sets is bounded by the length of
either set's suffix starting at their first common element. Each element of a set therefore has a ``reach``: the
maximum size of a set that could still meet the threshold if that element were their first common one. Boilerplate
sorts last and has a low ``reach``, so it only links sets that consist almost entirely of boilerplate.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake import storage
from triplake.llm.components import connected_components
from triplake.operators import joins

_TOLERANCE = 1e-6


def assign_families(elements: DataFrame, threshold: float) -> DataFrame:
    """Return ``doc_id`` and ``family``, such that similar documents from different classes always share a family.

    ``elements`` has one row per ``element`` of each set. A set is a ``version`` of a ``doc_id``, has ``size``
    elements and belongs to the class ``root``. Two sets are similar if their Jaccard similarity is at least
    ``threshold``. Documents with no candidate match are omitted.
    """
    doc_id = F.col("doc_id")
    size = F.col("size")
    max_match_size = F.col("reach")
    prefixes = storage.spill_to_parquet(_prefixes(elements, threshold))
    # In a similar pair, the smaller set's `reach` is at least the other set's size, and therefore at least its own.
    may_be_smaller = max_match_size >= size
    element_stats = prefixes.groupBy("element").agg(
        F.min(F.when(may_be_smaller, doc_id)).alias("head"),
        F.min(F.when(may_be_smaller, size)).alias("least_size"),
        F.max(F.when(may_be_smaller, max_match_size)).alias("most_reach"),
        (F.min("root") != F.max("root")).alias("joins_classes"),
    )
    candidates = joins.join_lookup(
        prefixes,
        element_stats.filter("joins_classes AND head IS NOT NULL"),
        ["element"],
        "inner",
    )
    within_size_bounds = (max_match_size >= F.col("least_size")) & (
        size <= F.col("most_reach")
    )
    components = connected_components(
        candidates.filter(within_size_bounds).select("doc_id", "head")
    )
    return components.union(components.select("root", "root").distinct()).toDF(
        "doc_id", "family"
    )


def _prefixes(elements: DataFrame, threshold: float) -> DataFrame:
    """Return the elements that could be the first common element of a similar pair, with their ``reach``."""
    shared_elements = (
        elements.groupBy("element")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    suffix_window = Window.partitionBy("doc_id", "version").orderBy(
        F.desc("holders"), F.desc("element")
    )
    ranked = joins.join_lookup(elements, shared_elements, ["element"], "inner")
    ranked = ranked.withColumn("rest", F.row_number().over(suffix_window))
    suffix_length, size = F.col("rest"), F.col("size")
    max_match_size = F.floor(
        suffix_length * (1 + threshold) / threshold - size + _TOLERANCE
    ).alias("reach")
    return ranked.filter(suffix_length >= threshold * size - _TOLERANCE).select(
        "element", "doc_id", "root", "size", max_match_size
    )
