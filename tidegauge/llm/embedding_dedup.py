"""Near-duplicate embedding detection using a forest of random-projection spill trees.

Each tree node splits its vectors by a random hyperplane, and vectors close to the plane are assigned to both children
(Liu et al., "An investigation of practical approximate nearest neighbor algorithms", 2004). Splitting continues until a
node is small enough. Vectors are compared only within leaves. Since each vector belongs to many leaves, candidates are
first prefiltered using int8-quantised codes. Full vectors are shuffled only to leaves with a possible match, where they
are verified by exact cosine similarity. The resulting links are merged into connected components.

The hyperplanes pass through a centre fitted to the data, so vectors in a narrow cone still split evenly. The chance of
a plane separating two vectors depends on their angle relative to that centre, and determines the number of trees.

Hyperplanes cannot split a dense cluster of near-duplicates, which produces a skewed (oversized) leaf in every tree. Its
vectors are therefore assigned to blocks once, and each block pair is compared in one tile, however many leaves it shares.
"""

from math import acos, ceil, log, log1p, log2, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.llm.components import connected_components, find_component_roots
from tidegauge.llm.ordering import running_total
from tidegauge.sources.folders import create_scratch_dir

# Vectors within this many standard deviations of a hyperplane (8 percent of them) are assigned to both children.
SPILL = 0.1
PLANES_PER_LEVEL = 16
BLOCK_VECTORS = 512

# The centre is fitted on a fixed random sample of at most this many distinct vectors. Every vector is then indexed.
CENTRE_SAMPLE = 2048
# Maximum factor by which centring may increase the cosine distance (1 - cosine) of a pair at the threshold.
MAX_STRETCH = 4


def compute_num_trees(min_cosine: float, depth: int, recall: float) -> int:
    """Return the number of trees needed for a pair at `min_cosine` to share a leaf with probability `recall`."""
    # The two projections are standard normal with correlation min_cosine. A hyperplane separates the pair if they fall
    # outside the spill margin on opposite sides.
    normal = NormalDist()
    cond_std = max(sqrt(1 - min_cosine**2), 1e-9)
    step = 0.002
    p_split = (
        2
        * step
        * sum(
            normal.pdf(x) * normal.cdf((-SPILL - min_cosine * x) / cond_std)
            for x in np.arange(SPILL, 6, step)
        )
    )
    p_collision = min((1 - p_split) ** depth, recall)
    return max(2, ceil(log(1 - recall) / log1p(-p_collision)))


def l2_normalise(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the vectors as a float64 matrix with unit-norm rows. They must be non-zero and of equal dimension."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def find_centres(points: DataFrame) -> tuple[dict[int, np.ndarray], float]:
    """Return a centre per vector dimension in the sample, and the factor by which centring stretches close pairs.

    The centre lies along the mean direction, up to the median projection, so it is robust to dense clusters. The
    stretch factor holds for all but the 5 percent of vectors nearest to the centre.
    """
    sample = (
        points.select("fingerprint", "vector")
        .orderBy("fingerprint")
        .limit(CENTRE_SAMPLE)
        .toArrow()["vector"]
    )
    dims = pc.list_value_length(sample)
    centres = {}
    stretch = 1.0
    for dim in dims.unique().to_pylist():
        unit = l2_normalise(sample.filter(pc.equal(dims, dim)))
        if len(unit) > dim and (mean := unit.mean(axis=0)).any():
            direction = mean / np.linalg.norm(mean)
            offsets = np.linspace(0, max(np.median(unit @ direction), 0), 65)
            sq_dist_p5 = np.quantile(
                1 + offsets**2 - 2 * np.outer(unit @ direction, offsets), 0.05, axis=0
            )
            best_idx = np.flatnonzero(
                np.minimum.accumulate(sq_dist_p5) >= 1 / MAX_STRETCH
            )[-1]
            centres[dim], stretch = offsets[best_idx] * direction, max(
                stretch, 1 / sq_dist_p5[best_idx]
            )
    return centres, stretch


def build_lsh_forest(
    points: DataFrame,
    min_cosine: float,
    recall: float,
    leaf_size: int,
    spare_levels: int,
    seed: int,
) -> DataFrame:
    """Return each `point` with its `leaves`, including the number of blocks in each leaf.

    A node id is a leading 1 bit followed by the path from the root. Every vector descends `spare_levels` deeper than a
    balanced tree requires. Its leaf is the shallowest node in those levels with at most `leaf_size` vectors.
    """
    spark = points.sparkSession
    depth = max(1, ceil(log2(max(points.count(), 1) / leaf_size))) + spare_levels
    centres, stretch = (
        find_centres(points) if min_cosine >= 1 - 0.5 / MAX_STRETCH else ({}, 1.0)
    )
    n_trees = compute_num_trees(1 - (1 - min_cosine) * stretch, depth, recall)

    def assign_nodes(batches):
        for batch in batches:
            dims = pc.list_value_length(batch["vector"])
            for dim in dims.unique().to_pylist():
                group = batch.filter(pc.equal(dims, dim))
                unit = l2_normalise(group["vector"]) - centres.get(dim, 0)
                unit /= np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-12)
                for tree in range(dim * n_trees, (dim + 1) * n_trees):
                    rng = np.random.default_rng([seed, tree])
                    row = np.arange(len(unit))
                    node = np.ones(len(unit), np.int64)
                    for _ in range(depth):
                        planes = rng.standard_normal((dim, PLANES_PER_LEVEL))
                        projection = (unit @ planes)[row, node % PLANES_PER_LEVEL]
                        left = projection < SPILL
                        right = projection > -SPILL
                        row = np.append(row[left], row[right])
                        node = np.append(2 * node[left], 2 * node[right] + 1)
                    yield pa.record_batch(
                        {
                            "point": group["point"].take(row),
                            "tree": [tree] * len(row),
                            "node": node,
                        }
                    )

    paths_dir = create_scratch_dir(spark, "paths")
    points.select("point", "vector").mapInArrow(
        assign_nodes, "point long, tree long, node long"
    ).write.parquet(paths_dir)
    paths = spark.read.parquet(paths_dir)

    # Ordered from the shallowest ancestor to the node itself, which is the fallback leaf regardless of its size.
    ancestors = [
        F.shiftright("node", levels_up) for levels_up in range(spare_levels, -1, -1)
    ]
    sizes = [
        F.sum("count").over(Window.partitionBy("tree", "top", ancestor))
        for ancestor in ancestors
    ]
    leaves = [
        F.struct(
            F.xxhash64("tree", ancestor).alias("leaf"),
            F.ceil(size / BLOCK_VECTORS).alias("n_blocks"),
        )
        for ancestor, size in zip(ancestors, sizes)
    ]
    leaf = F.coalesce(
        *[F.when(size <= leaf_size, leaf) for leaf, size in zip(leaves, sizes)],
        leaves[-1],
    )
    node_to_leaf = (
        paths.groupBy("tree", "node")
        .count()
        .withColumn("top", ancestors[0])
        .withColumn("leaf", leaf)
    )
    return (
        paths.join(node_to_leaf, ["tree", "node"])
        .groupBy("point")
        .agg(F.collect_set("leaf").alias("leaves"))
    )


def filter_candidate_leaves(codes: DataFrame, min_cosine: float) -> DataFrame:
    """Return each candidate `point` with the `leaves` in which another `code` is close enough to be a match.

    A code is the vector scaled and rounded to integers. Rounding changes each component by at most 0.5, which bounds
    the angular quantisation error. The prefilter allows for this error in both vectors, so it has no false negatives.
    """

    def prefilter_leaf(block: pa.Table) -> pa.Table:
        members = block.select(["point", "leaf", "n_blocks"])
        code = (
            pc.list_flatten(block["code"])
            .to_numpy()
            .astype(np.float64)
            .reshape(len(block), -1)
        )
        norm = np.linalg.norm(code, axis=1)
        angle_error = np.arcsin(np.minimum(sqrt(code.shape[1]) / 2 / norm, 1))
        unit = code / norm[:, None]
        cosines = unit @ unit.T
        np.fill_diagonal(cosines, -1)
        angle_to_nearest = np.arccos(np.minimum(cosines.max(axis=1), 1))
        return members.filter(
            angle_to_nearest <= acos(min_cosine) + angle_error + angle_error.max()
        )

    # Skewed leaves bypass the prefilter: they are dense clusters, so it would prune very few of their vectors.
    assignments = codes.select("point", "code", F.inline("leaves"))
    is_skewed = F.col("n_blocks") > 1
    return (
        assignments.filter(~is_skewed)
        .groupBy("leaf")
        .applyInArrow(prefilter_leaf, "point long, leaf long, n_blocks long")
        .unionByName(assignments.filter(is_skewed).drop("code"))
        .groupBy("point")
        .agg(F.collect_list(F.struct("leaf", "n_blocks")).alias("leaves"))
    )


def shared_leaf_mask(
    leaves: pa.ChunkedArray, below: float = float("inf")
) -> np.ndarray:
    """Return a pairwise boolean matrix marking the leaf lists that share a leaf id less than `below`."""
    leaf_ids = pc.list_flatten(leaves).to_numpy()
    row = np.repeat(np.arange(len(leaves)), pc.list_value_length(leaves).to_numpy())
    unique_ids, column = np.unique(leaf_ids[leaf_ids < below], return_inverse=True)
    membership = np.zeros((len(leaves), len(unique_ids)), bool)
    membership[row[leaf_ids < below], column] = True
    membership = membership[:, membership.sum(axis=0) > 1].astype(np.float32)
    return membership @ membership.T > 0


def replicate_skewed_leaf_points(points: DataFrame) -> DataFrame:
    """Replicate each `point` in a skewed leaf once for every block that shares a skewed leaf with its own block."""
    members = points.filter(F.size("crowded") > 0).select("point", "crowded")
    indexed = running_total(members, [F.array_min("crowded"), "point"], F.lit(1))
    indexed = indexed.withColumn(
        "block", F.floor(F.col("total_before") / BLOCK_VECTORS)
    )
    block_leaves = indexed.select(
        "block", F.explode("crowded").alias("leaf")
    ).distinct()
    tiles = (
        block_leaves.join(block_leaves.toDF("other_block", "leaf"), "leaf")
        .select("block", "other_block")
        .distinct()
    )
    side = F.when(F.col("block") == F.col("other_block"), F.col("point")).otherwise(
        F.col("block")
    )
    low = F.least("block", "other_block")
    high = F.greatest("block", "other_block")
    return indexed.join(tiles, "block").select(
        "point", low.alias("low"), high.alias("high"), side.alias("side")
    )


def find_links_within_leaves(points: DataFrame, min_cosine: float) -> DataFrame:
    """Return the number of matching rows and the local component's `root` id for each linked point in each tile.

    A tile is either a `small` leaf or a pair of blocks from skewed (`crowded`) leaves. This bounds the task size for
    dense clusters and avoids materialising their pairs as rows. Each pair is counted once: in its block pair's tile if
    it shares a skewed leaf, and otherwise in the shared leaf with the lowest id.
    """

    def find_tile_links(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        unit = l2_normalise(tile["vector"])
        side = tile["side"].to_numpy()
        leaf = tile["leaf"][0].as_py()
        adjacency = np.triu(unit @ unit.T >= min_cosine) & (side[:, None] != side)
        adjacency |= adjacency.T
        has_link = adjacency.any(axis=1)
        tile = tile.filter(has_link)
        adjacency = adjacency[has_link][:, has_link]

        shares_skewed = shared_leaf_mask(tile["crowded"])
        adjacency &= (
            shares_skewed
            if leaf is None
            else ~shares_skewed & ~shared_leaf_mask(tile["small"], below=leaf)
        )
        cols = {
            "n_links": adjacency @ tile["copies"].to_numpy(),
            "root": tile["id"].take(find_component_roots(adjacency)),
        }
        return pa.table({"point": tile["point"], "id": tile["id"], **cols}).filter(
            adjacency.any(axis=1)
        )

    small_leaf_rows = points.select(
        "*", F.explode("small").alias("leaf"), F.col("point").alias("side")
    )
    skewed_leaf_rows = replicate_skewed_leaf_points(points).join(
        points.drop("small"), "point"
    )
    return (
        small_leaf_rows.unionByName(skewed_leaf_rows, allowMissingColumns=True)
        .groupBy("leaf", "low", "high")
        .applyInArrow(find_tile_links, "point long, id long, n_links long, root long")
    )


def link_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.99,
    leaf_size: int = 512,
    spare_levels: int = 4,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate vectors, returning the integer id, `n_links`, `component_id` and `kept` per input row.

    Pairs below `min_cosine` are never linked. A pair at the threshold is linked with probability at least `recall`, and
    closer pairs with higher probability. `n_links` is the number of other rows linked to a row, and `component_id` is
    the smallest id in its connected component. The row with that id is kept. Recall is somewhat lower for the few
    vectors nearest to the centre of a narrow cone.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links. Vectors of different
    dimensions are never linked. Duplicate rows are linked to each other, and an id with several vectors merges their
    components. A row with a null id has no links or component and is kept. Other columns are ignored, and empty input
    returns an empty result.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid_nullable = (
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    is_valid = F.coalesce(is_valid_nullable, F.lit(False))
    fingerprint = F.struct(
        F.xxhash64("vector").alias("high"), F.xxhash64(F.lit(1), "vector").alias("low")
    )
    valid_rows = rows.filter(is_valid).withColumn("fingerprint", fingerprint)

    max_abs = F.array_repeat(
        F.array_max(F.transform("vector", F.abs)), F.size("vector")
    )
    code = F.zip_with(
        "vector", max_abs, lambda value, scale: F.rint(value / scale * 127).cast("byte")
    )

    # Deduplicate identical vectors so that each is indexed as a single point.
    scratch_dir = create_scratch_dir(spark, "embeddings")
    (
        valid_rows.groupBy("fingerprint", "vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumns({"point": F.monotonically_increasing_id(), "code": code})
        .write.parquet(f"{scratch_dir}/points")
    )
    points = spark.read.parquet(f"{scratch_dir}/points")

    forest = build_lsh_forest(points, min_cosine, recall, leaf_size, spare_levels, seed)
    candidates = filter_candidate_leaves(
        points.select("point", "code").join(forest, "point"), min_cosine
    )
    small = F.filter("leaves", lambda leaf: leaf.n_blocks == 1)["leaf"].alias("small")
    skewed = F.filter("leaves", lambda leaf: leaf.n_blocks > 1)["leaf"].alias("crowded")
    candidate_vectors = points.join(candidates, "point").select(
        "point", "id", "copies", "vector", small, skewed
    )
    candidate_vectors.write.parquet(f"{scratch_dir}/candidates")
    find_links_within_leaves(
        spark.read.parquet(f"{scratch_dir}/candidates"), min_cosine
    ).write.parquet(f"{scratch_dir}/links")
    links = spark.read.parquet(f"{scratch_dir}/links")

    duplicate_points = points.filter(F.col("copies") > 1).select(
        "fingerprint", F.col("id").alias("root")
    )
    duplicate_links = valid_rows.join(duplicate_points, "fingerprint").select(
        "id", "root"
    )
    components = connected_components(
        links.select("id", "root").unionByName(duplicate_links)
    )
    point_results = (
        points.join(
            links.groupBy("point").agg(F.sum("n_links").alias("n_links")),
            "point",
            "left",
        )
        .join(components, F.col("id") == F.col("node"), "left")
        .select(
            "fingerprint",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    invalid_rows = rows.filter(~is_valid).withColumns(
        {"n_links": F.lit(0).cast("long"), "component_id": F.col("id")}
    )
    return (
        valid_rows.join(point_results, "fingerprint")
        .drop("fingerprint")
        .unionByName(invalid_rows)
        .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
        .select(F.col("id").alias(id_col), "n_links", "component_id", "kept")
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to a near-duplicate cluster at a cosine similarity of at least 0.9, ignoring labels."""
    return link_similar_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), min_cosine=0.9
    )
