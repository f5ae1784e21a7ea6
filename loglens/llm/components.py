"""Connected components of a large graph, in a logarithmic number of passes.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected
components in MapReduce and beyond" (2014). Each step is a partial min aggregation and a join that
Spark can split under skew, so no single task collects all the neighbours of a node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.tables import stored, aggregate_for_skew_join


def _min_parent_by_node(edges_df: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges_df, "node", F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each node's parent with that parent's minimum parent, if it has one."""
    grandparents_df = _min_parent_by_node(edges_df).withColumnRenamed("node", "root")
    joined_df = edges_df.join(grandparents_df, "root", "left")
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its minimum parent."""
    child = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = edges_df.join(_min_parent_by_node(edges_df), "node")
    return joined_df.select(
        child.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("is_child", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.sum("is_child").alias("parents"), F.count("*").alias("edges")
    )
    return degrees_df.where((F.col("parents") > 0) & (F.col("edges") > 1)).isEmpty()


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given (`left`, `right`) edges, map each `node` to `root`, the minimum node in its component.

    Root nodes, including isolated nodes, are omitted from the result.
    """
    endpoints = (
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("root"),
    )
    edges_df = stored(
        pairs_df.select(*endpoints).where(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = stored(_small_star(_large_star(edges_df)))
    return edges_df


def with_roots(
    df: DataFrame, roots_df: DataFrame, node_column: str, output_column: str
) -> DataFrame:
    """Add each node's root as `output_column`, given the result of `connected_components`."""
    roots_df = roots_df.select(
        F.col("node").alias(node_column), F.col("root").alias("found_root")
    )
    joined_df = df.join(roots_df, node_column, "left")
    return joined_df.withColumn(
        output_column, F.coalesce("found_root", node_column)
    ).drop("found_root")
