"""Distributed connected components using alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). No step increases
the edge count or collects a node's neighbours, and the step count is logarithmic in graph size.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from quayside.operators.lookup import join_lookup
from quayside.workspace import scratch_space, stage


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, its component's smallest ID.

    Roots have no row of their own. Each step's edges are deleted once the next step's are written.
    """
    id_cols = pairs_df.columns
    edges = pairs_df.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("root")
    )
    with scratch_space() as checkpoint:
        for step in cycle((_small_star, _large_star)):
            edges = checkpoint(edges.where(col("node") != col("root")).distinct())
            if _is_star_forest(edges):
                return edges
            edges = step(
                edges, stage(edges.groupBy("node").agg(F.min("root").alias("smallest")))
            )


def _small_star(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    new_node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    joined_df = join_lookup(edges, smallest, ["node"])
    return joined_df.select(new_node.alias("node"), col("smallest").alias("root"))


def _large_star(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest ID among it and its neighbours."""
    joined_df = join_lookup(edges, smallest.withColumnRenamed("node", "root"), ["root"])
    return joined_df.select("node", coalesce("smallest", "root").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges.unpivot([], ["node", "root"], "end", "id")
    degrees_df = endpoints_df.groupBy("id").agg(
        count("*").alias("all"), count_if(col("end") == "node").alias("down")
    )
    return degrees_df.where((col("down") > 0) & (col("all") > 1)).count() == 0
