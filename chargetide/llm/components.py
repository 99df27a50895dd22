"""Connected components using alternating large-star and small-star contractions (Kiveris et al., SoCC 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, when

from chargetide.llm.tables import skew_aware_join
from chargetide.sources.storage import Materializer


def find_connected_components(
    input_edges: DataFrame, materializer: Materializer
) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, as ``parent``. The root itself has no output row.

    ``input_edges`` has the same two columns and is treated as undirected. The edge count never grows, and a
    chain of any length converges in a logarithmic number of iterations.
    """
    pairs = input_edges.select(
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )
    pairs = pairs.filter(col("node") != col("parent"))
    for contract in cycle((_large_star, _small_star)):
        edges = materializer(pairs.distinct())
        endpoints = edges.select(
            explode(array("node", "parent")).alias("node"), "parent"
        )
        lowest = materializer(
            endpoints.groupBy("node").agg(
                F.min("parent").alias("lowest"), count("*").alias("weight")
            )
        )
        if lowest.filter((col("lowest") < col("node")) & (col("weight") > 1)).isEmpty():
            return edges
        pairs = contract(edges, lowest)


def _large_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Repoint each edge to the smallest node in its parent's neighbourhood, including the parent itself."""
    joined_df = skew_aware_join(
        edges, lowest.withColumnRenamed("node", "parent"), ["parent"]
    )
    return joined_df.select("node", col("lowest").alias("parent"))


def _small_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node and all of its other parents to its smallest parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return skew_aware_join(edges, lowest, ["node"]).select(
        child.alias("node"), col("lowest").alias("parent")
    )
