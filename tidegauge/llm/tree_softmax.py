"""One shard of a maximum-entropy model: a hierarchical softmax over a subset of outcomes, using a binary tree.

An outcome's probability is the product of a binary softmax at each of its ancestors (Morin and Bengio, "Hierarchical
probabilistic neural network language model", 2005). A node's log odds are the log ratio of its subtrees' counts, plus
one weight per feature of the history. A history is 64 bits, and a template is a bitmask that extracts a feature from it.
Weights are stored in hash tables, one per depth and template, sized by the number of examples.

A template's features are mutually exclusive, so its weights can all be updated at once from their summed gradients,
as in Goodman, "Sequential conditional generalized iterative scaling" (2002). Log odds and sums are integers, so the
weights do not depend on the order of the examples, and all exponentials come from a small lookup table.
"""

from collections.abc import Iterator, Sequence
from math import log
from typing import NamedTuple

import numpy as np

# A weight stays zero unless its gradient is this many standard deviations from zero, which keeps the tables sparse.
SIGNIFICANCE = 1.5
# Precision of the Gaussian prior on a weight, and the maximum step size.
PRIOR_PRECISION = 1.0
MAX_STEP = 2.5

# Log odds are fixed-point, in units of 1 / RESOLUTION. With 64-bit counts and a few weights they stay within +/-2**11 units.
RESOLUTION = 32
LOG_ODDS = np.arange(-(2**11), 2**11) / RESOLUTION
# Each sum packs the gradient in its high 32 bits and the curvature in its low 32 bits, which limits the token count.
MAX_TOKENS = 2**24

CACHE_ROWS = 2**13

# Odd constants for multiplicative hashing of features and nodes.
FEATURE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
NODE_MULTIPLIER = 0x9E3779B1

# A nonzero weight in a hash table of 2**bits buckets. Records are sorted by depth and template.
WEIGHT_DTYPE = np.dtype(
    [
        ("depth", "u1"),
        ("template", "u1"),
        ("bits", "u1"),
        ("bucket", "<u4"),
        ("value", "i1"),
    ]
)


class Tree(NamedTuple):
    """Binary tree rooted at node 0. Leaves >= a node's `cut` are on side 1, and each child is `children[2 * node + side]`."""

    cut: np.ndarray
    children: np.ndarray
    log_odds: np.ndarray
    depth_of_leaf: np.ndarray


def build_tree(counts: np.ndarray) -> Tree:
    """Build a weight-balanced binary tree from smoothed leaf counts, preserving leaf order."""
    prefix_sums = np.append(0, np.cumsum(counts))
    midpoints = (prefix_sums[:-1] + prefix_sums[1:]) / 2
    split_points, log_odds = np.zeros((2, len(counts)), np.int64)
    children = np.zeros(2 * len(counts), np.int64)
    leaf_depths = np.zeros(len(counts), np.uint8)

    start = np.array([0])
    end = np.array([len(counts)])
    branch = np.array([-1])
    n_nodes = 0
    depth = 0
    while len(branch):
        is_leaf = end - start == 1
        leaf_depths[start[is_leaf]] = depth
        start = start[~is_leaf]
        end = end[~is_leaf]
        branch = branch[~is_leaf]
        node = n_nodes + np.arange(len(branch))
        split = np.searchsorted(
            midpoints, (prefix_sums[start] + prefix_sums[end]) / 2
        ).clip(start + 1, end - 1)
        children[branch], split_points[node] = node, split
        odds = (prefix_sums[end] - prefix_sums[split]) / (
            prefix_sums[split] - prefix_sums[start]
        )
        log_odds[node] = np.rint(RESOLUTION * np.log(odds))
        start = np.append(start, split)
        end = np.append(split, end)
        branch = np.append(2 * node, 2 * node + 1)
        n_nodes, depth = n_nodes + len(node), depth + 1
    return Tree(split_points, children, log_odds, leaf_depths)


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort of integers below 2**31. Packing the index into the low bits makes a plain sort sufficient."""
    return np.sort(values << 32 | np.arange(len(values))) & 0xFFFFFFFF


def argsort_deepest_first(tree: Tree, leaves: np.ndarray) -> np.ndarray:
    """Return the indices that group the examples by leaf, in descending order of leaf depth."""
    leaf_ranks = np.empty(len(tree.depth_of_leaf), np.int64)
    leaf_ranks[np.argsort(~tree.depth_of_leaf, kind="stable")] = np.arange(
        len(leaf_ranks)
    )
    return stable_argsort(leaf_ranks.take(leaves))


def iter_tree_levels(
    tree: Tree, leaves: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each depth, the weight-table offset of each example's node and the example's state at that node.

    A state is an index into `LOG_ODDS`, plus `len(LOG_ODDS)` on side 1. The examples must be sorted by
    `argsort_deepest_first`, so that the path to a leaf is traversed once for all of its examples.
    """
    branch_states = (
        (tree.log_odds[:, None] + [len(LOG_ODDS) // 2, 3 * len(LOG_ODDS) // 2])
        .ravel()
        .astype(np.int16)
    )
    run_starts = np.flatnonzero(np.diff(leaves, prepend=-1))
    leaves, n_examples = leaves[run_starts], np.diff(run_starts, append=len(leaves))
    node = np.zeros(len(leaves), np.int64)
    for n_active in (
        len(leaves) - np.cumsum(np.bincount(tree.depth_of_leaf.take(leaves)))[:-1]
    ):
        node = node[:n_active]
        repeats = n_examples[:n_active]
        branch = node + node + (leaves[:n_active] >= tree.cut.take(node))
        yield (node * NODE_MULTIPLIER).astype(np.uint32).repeat(
            repeats
        ), branch_states.take(branch).repeat(repeats)
        node = tree.children.take(branch)


def cache_sized_slices(n: int) -> list[slice]:
    """Split `n` rows into slices small enough for each slice's intermediate arrays to fit in the CPU cache."""
    return [
        slice(start, min(start + CACHE_ROWS, n)) for start in range(0, n, CACHE_ROWS)
    ]


def hash_features(histories: np.ndarray, templates: Sequence[int]) -> np.ndarray:
    """Return a 32-bit hash of the feature that each template extracts from each history."""
    features = np.empty((len(templates), len(histories)), np.uint32)
    for chunk in cache_sized_slices(len(histories)):
        for feature, mask in zip(features, templates):
            masked = histories[chunk] & np.uint64(mask)
            feature[chunk] = (masked ^ masked >> 32) * FEATURE_MULTIPLIER >> 32
    return features


def fit_weights(
    tree: Tree,
    leaves: np.ndarray,
    histories: np.ndarray,
    counts: np.ndarray,
    templates: Sequence[int],
) -> np.ndarray:
    """Fit the weights with one damped Newton step per template in turn, weighting the examples by `counts`.

    If the total count exceeds `MAX_TOKENS`, all counts are scaled down proportionally, to a minimum of one.
    """
    order = argsort_deepest_first(tree, leaves)
    features = hash_features(histories.take(order), templates)
    counts = -(-counts.take(order) // (counts.sum() // MAX_TOKENS + 1))
    scale = 2 ** min(31 - int(counts.sum()).bit_length(), 10)
    probs = np.tile(1 / (1 + np.exp(-LOG_ODDS)), 2)
    gradients = np.repeat([0, 1], len(LOG_ODDS)) - probs
    curvatures = probs * (1 - probs)
    packed_stats = (np.rint(scale * gradients).astype(np.int64) << 32) + np.rint(
        scale * curvatures
    ).astype(np.int64)

    # A gradient below this threshold cannot be significant, regardless of curvature.
    threshold = int(scale * SIGNIFICANCE * PRIOR_PRECISION**0.5) << 32

    weight_batches = [np.empty(0, WEIGHT_DTYPE)]
    for depth, (node_offsets, state) in enumerate(
        iter_tree_levels(tree, leaves.take(order))
    ):
        n = len(node_offsets)
        bits = len(node_offsets).bit_length()
        sums, table = np.empty(2**bits, np.int64), np.zeros(2**bits, np.int8)
        for template_idx, feature in enumerate(features):
            buckets = feature[:n] + node_offsets
            buckets &= 2**bits - 1
            sums.fill(0)
            for chunk in cache_sized_slices(n):
                example_stats = packed_stats.take(state[chunk], mode="wrap")
                example_stats *= counts[chunk]
                np.add.at(sums, buckets[chunk].astype(np.intp), example_stats)

            active_buckets = np.flatnonzero(
                np.concatenate(
                    [
                        np.abs(sums[chunk]) > threshold
                        for chunk in cache_sized_slices(len(sums))
                    ]
                )
            )
            active_sums = sums.take(active_buckets)
            gradient = (active_sums >> 32) / scale
            curvature = (active_sums & 0xFFFFFFFF) / scale + PRIOR_PRECISION
            step = np.rint(
                RESOLUTION
                * (gradient / curvature - SIGNIFICANCE**2 / gradient).clip(
                    -MAX_STEP, MAX_STEP
                )
            )
            is_significant = step * gradient > 0
            active_buckets = active_buckets[is_significant]

            weights = np.empty(len(active_buckets), WEIGHT_DTYPE)
            weights[["depth", "template", "bits"]] = depth, template_idx, bits
            weights["bucket"], weights["value"] = active_buckets, step[is_significant]
            weight_batches.append(weights)
            if template_idx < len(features) - 1:
                table[active_buckets] = weights["value"]
                for chunk in cache_sized_slices(n):
                    state[chunk] += table.take(buckets[chunk], mode="wrap")
                table[active_buckets] = 0
    return np.concatenate(weight_batches)


def log10_probabilities(
    tree: Tree,
    weights: np.ndarray,
    leaves: np.ndarray,
    histories: np.ndarray,
    templates: Sequence[int],
) -> np.ndarray:
    """Return the model's log10 probability of each leaf given its history."""
    order = argsort_deepest_first(tree, leaves)
    features = hash_features(histories.take(order), templates)
    table_ids = weights["depth"].astype(np.int64) * len(templates) + weights["template"]
    state_log_probs = np.logaddexp(0, np.append(LOG_ODDS, -LOG_ODDS)) / -log(10)
    table = np.zeros(2 ** int(weights["bits"].max(initial=0)), np.int8)
    sums = np.zeros(len(leaves))
    for depth, (node_offsets, state) in enumerate(
        iter_tree_levels(tree, leaves.take(order))
    ):
        chunks = cache_sized_slices(len(node_offsets))
        for table_id, feature in enumerate(features, depth * len(templates)):
            if len(
                table_weights := weights[
                    slice(*np.searchsorted(table_ids, [table_id, table_id + 1]))
                ]
            ):
                active_buckets = table_weights["bucket"].astype(np.intp)
                bucket_mask = 2 ** int(table_weights["bits"][0]) - 1
                table[active_buckets] = table_weights["value"]
                for chunk in chunks:
                    state[chunk] += table.take(
                        (feature[chunk] + node_offsets[chunk]) & bucket_mask,
                        mode="wrap",
                    )
                table[active_buckets] = 0
        for chunk in chunks:
            sums[chunk] += state_log_probs.take(state[chunk], mode="wrap")

    scores = np.empty(len(leaves))
    scores[order] = sums
    return scores
