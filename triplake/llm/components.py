"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake import storage
from triplake.operators import joins


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node id in its component.

    ``pairs_df`` has two columns of node ids. The number of iterations is logarithmic in the length of the
    longest path, and a node's neighbours are never collected into a single row.
    """
    endpoints = [F.col(name) for name in pairs_df.columns]
    edges_df = pairs_df.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    # Checkpoints would retain Spark's size estimate, which every iteration squares until planning takes minutes.
    edges_df = storage.spill_to_parquet(
        edges_df.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = storage.spill_to_parquet(_merge_parents(_compress_paths(edges_df)))
    return edges_df


def _get_min_parents(edges_df: DataFrame, join_key: str) -> DataFrame:
    return edges_df.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("least")
    )


def _compress_paths(edges_df: DataFrame) -> DataFrame:
    """Point each edge at its parent's smallest parent. The join may be heavily skewed toward one parent."""
    joined_df = joins.join_lookup(
        edges_df, _get_min_parents(edges_df, "root"), ["root"]
    )
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _merge_parents(edges_df: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    joined_df = edges_df.join(_get_min_parents(edges_df, "node"), "node")
    child = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(
        child.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    roles_df = edges_df.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, is_child, is_parent)"
    )
    depth = F.sum("is_child") + F.max("is_parent")
    return (
        roles_df.groupBy("id").agg(depth.alias("depth")).filter("depth > 1").isEmpty()
    )
