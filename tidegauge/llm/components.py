"""Connected components for small in-memory adjacency matrices and distributed edge lists of any size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.sources.folders import create_scratch_dir


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component, given a symmetric boolean adjacency matrix.

    One edge from each node to its root preserves connectivity, so a task does not need to emit every pair.
    """
    roots = np.arange(len(adjacency), dtype=np.int32)
    while True:
        new_roots = np.where(adjacency, roots, roots[:, None]).min(
            axis=1, initial=len(adjacency)
        )
        if np.array_equal(new_roots, roots):
            return roots
        roots = new_roots[new_roots]


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each `node` with its component's smallest node id as `component_id`, omitting that root node itself.

    `pairs_df` is an edge list with two node id columns. Duplicate edges, self-loops and edges with a null are ignored.

    A node's parent is its smallest neighbour with a lower id. Each iteration moves the node's other edges to its parent
    and points the node at its grandparent, shortening long paths geometrically until only star graphs remain (Liu and
    Tarjan, "Simple concurrent labeling algorithms for connected components", 2019). Each iteration is materialised
    to shared storage, which truncates the lineage and lets adaptive execution split skewed joins on high-degree nodes.
    """
    spark = pairs_df.sparkSession
    src_col, dst_col = pairs_df.columns
    edges_df = pairs_df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("lower"),
    )
    updated_edges_df = edges_df.withColumn("has_moved", F.lit(True))
    while True:
        scratch_dir = create_scratch_dir(spark, "components")
        (
            updated_edges_df.filter(F.col("node") != F.col("lower"))
            .groupBy("node", "lower")
            .agg(F.max("has_moved").alias("has_moved"))
            .write.parquet(f"{scratch_dir}/edges")
        )
        edges_df = spark.read.schema(updated_edges_df.schema).parquet(
            f"{scratch_dir}/edges"
        )
        if edges_df.filter(F.col("has_moved")).isEmpty():
            return edges_df.select("node", F.col("lower").alias("component_id"))

        parents_df = edges_df.groupBy("node").agg(F.min("lower").alias("parent"))
        parents_df.write.parquet(f"{scratch_dir}/parents")
        parents_df = spark.read.schema(parents_df.schema).parquet(
            f"{scratch_dir}/parents"
        )

        new_src = F.when(F.col("lower") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        new_dst = F.coalesce("parent_of_lower", "lower")
        updated_edges_df = (
            edges_df.join(parents_df, "node")
            .join(parents_df.toDF("lower", "parent_of_lower"), "lower", "left")
            .select(
                F.greatest(new_src, new_dst).alias("node"),
                F.least(new_src, new_dst).alias("lower"),
                ((new_src != F.col("node")) | (new_dst != F.col("lower"))).alias(
                    "has_moved"
                ),
            )
        )
