"""Connected components by alternating large-star and small-star passes (Kiveris et al., 2014).

The number of passes grows with the logarithm of the longest path. Each pass uses only min aggregations
and joins, so no task ever holds a whole neighbourhood or component in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from nightmart.operators.joins import skew_aware_join
from nightmart.sources.scratch import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its component (``least``), omitting the minimum node itself.

    ``pairs_df`` is a two-column edge list. Edge direction, duplicates and self-loops are ignored.
    """
    oriented_df = pairs_df.select(
        greatest(*pairs_df.columns).alias("high"), least(*pairs_df.columns).alias("low")
    )
    edges_df = materialize(
        oriented_df.filter(col("high") > col("low")).distinct(), "links"
    )
    while not _has_converged(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)), "links")
    return edges_df.toDF("node", "least")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect the higher neighbours of each node to the minimum of that node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("high", "low")
    joined_df = skew_aware_join(edges_df, min_neighbours_df, ["low"], "left")
    return joined_df.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    joined_df = skew_aware_join(edges_df, _min_neighbours(edges_df), ["high"])
    node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined_df.select(node.alias("high"), col("lowest").alias("low")).distinct()


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints_df = edges_df.unpivot([], ["high", "low"], "end", "node")
    nodes_df = endpoints_df.groupBy("node").agg(
        bool_or(col("end") == "high").alias("has_lower"), count("*").alias("degree")
    )
    return nodes_df.filter(col("has_lower") & (col("degree") > 1)).isEmpty()
