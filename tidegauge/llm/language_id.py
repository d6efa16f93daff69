"""Language identification using prediction by partial matching (PPM).

Each language has a tree of the byte contexts seen in its training texts, with counts of the bytes that followed them.
A byte is encoded in the longest context in which it was observed. Each longer context first adds an escape cost, using
method C, and excludes the bytes it could have encoded (Moffat, "Implementing the PPM data compression scheme", 1990).
Counts are frozen after training, and the predicted language is the one whose tree encodes the text in the fewest bits.

A tree node is a byte n-gram packed into an integer after a leading 1 bit. Dropping the last byte gives the node's
context, and dropping the first gives the same byte in a context that is one byte shorter.

The trees are stored in a sharded table. A byte's contexts of length two or more all end with the same two bytes, which
serve as the shard key. Only the shorter contexts and the code lengths of the most frequent nodes are broadcast. The
remaining nodes in the texts are joined to their shards, so code lengths are exact regardless of model size.
"""

from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.llm.arrow_text import iter_bounded_slices
from tidegauge.sources.folders import create_scratch_dir

MAX_CONTEXT = 4
SLICE_BYTES = 2**22
UNDETERMINED = "und"

# Maximum length of a short node, in bytes. Each language has at most 65,792 short nodes.
SHORT = 2
SHARD_NODES = 2**14
# Array names and dtypes of a frozen tree. Nodes and contexts are sorted ascending, so the short ones come first.
PARTS = {
    "nodes": np.int64,
    "node_bits": np.float64,
    "contexts": np.int64,
    "escape_bits": np.float64,
}

Tree = dict[str, np.ndarray]


class ContextTrees(NamedTuple):
    """Frozen trees for the sorted `languages`. `seen` holds each deepest node's total count across all languages."""

    languages: list[str]
    short: list[Tree]
    # Materialised table with one row of `PARTS` arrays per `shard` and `language` index.
    shards: DataFrame
    n_shards: int
    seen: DataFrame


def node_suffixes(nodes: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Return the last `length` bytes of each node, packed as a node."""
    leading_bit = 1 << 8 * length
    return nodes & (leading_bit - 1) | leading_bit


def extract_deepest_nodes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of nodes, one per byte with its longest context, and the length of each binary text.

    Texts are left-padded with spaces to provide the initial context.
    """
    lengths = pc.binary_length(texts).to_numpy()
    padding = b" " * MAX_CONTEXT
    stream = np.frombuffer(
        padding + padding.join(texts.to_pylist()) + padding, np.uint8
    )
    nodes = np.ones(len(stream) - MAX_CONTEXT, np.int64)
    for offset in range(MAX_CONTEXT + 1):
        nodes <<= 8
        nodes |= stream[offset : offset + len(nodes)]
    padding_indices = np.cumsum(lengths + MAX_CONTEXT)[:, None] - np.arange(
        1, MAX_CONTEXT + 1
    )
    return np.delete(nodes, padding_indices.ravel()), lengths


def count_suffixes(nodes: np.ndarray, seen: np.ndarray, lengths: range) -> np.ndarray:
    """Sum node counts by suffix for each length. Return three rows: sorted suffixes, their lengths and their counts."""
    suffix_counts = []
    for length in lengths:
        suffixes, suffix_index = np.unique(
            node_suffixes(nodes, length), return_inverse=True
        )
        suffix_counts.append(
            [
                suffixes,
                np.full(len(suffixes), length),
                np.bincount(suffix_index, seen).astype(np.int64),
            ]
        )
    return np.concatenate(suffix_counts, axis=1)


def freeze_tree(counts: np.ndarray) -> Tree:
    """Convert one language's counts into code lengths, in bits, for each node and each context's escape symbol."""
    nodes, length, node_counts = counts
    contexts, context_index = np.unique(nodes >> 8, return_inverse=True)
    node_prob = node_counts / np.bincount(context_index, node_counts + 1)[context_index]
    escape_prob = 1 - np.bincount(context_index, node_prob)

    # After an escape, the shorter context is renormalised over the outcomes that were not excluded.
    # The empty context backs off to a uniform distribution over all 256 bytes.
    backoff_prob = np.where(
        length == 1,
        1 / 256,
        node_prob[np.searchsorted(nodes, node_suffixes(nodes, length - 1))],
    )
    remaining_mass = 1 - np.bincount(context_index, backoff_prob)
    return {
        "nodes": nodes,
        "node_bits": -np.log2(node_prob),
        "contexts": contexts,
        "escape_bits": -np.log2(escape_prob / remaining_mass),
    }


def code_lengths(tree: Tree, deepest_nodes: np.ndarray) -> np.ndarray:
    """Return the code length, in bits, of each node's last byte given the preceding bytes."""
    bits = np.zeros(len(deepest_nodes))
    pending = np.arange(len(deepest_nodes))
    for length in range(MAX_CONTEXT + 1, 0, -1):
        nodes = node_suffixes(deepest_nodes[pending], length)
        positions = np.searchsorted(tree["nodes"], nodes, side="right") - 1
        is_seen = tree["nodes"][positions] == nodes
        bits[pending[is_seen]] += tree["node_bits"][positions[is_seen]]

        pending = pending[~is_seen]
        contexts = nodes[~is_seen] >> 8
        positions = np.searchsorted(tree["contexts"], contexts, side="right") - 1
        bits[pending] += np.where(
            tree["contexts"][positions] == contexts, tree["escape_bits"][positions], 0
        )
    bits[pending] += 8
    return bits


def get_node_shard(node: Column, n_shards: int) -> Column:
    """Return the id of the shard that stores a deepest node's long contexts."""
    return F.pmod(
        F.xxhash64(F.shiftright(node, 8) % 256**SHORT), F.lit(n_shards)
    ).cast("long")


def train_context_trees(
    docs: DataFrame, label_col: str = "lang", text_col: str = "text"
) -> ContextTrees:
    """Train one frozen context tree per language on every byte of `docs`, without pruning.

    Rows without a label or text are skipped. Texts are never truncated, and duplicate rows are counted each time.
    """
    spark = docs.sparkSession

    def count_nodes(batches):
        for batch in iter_bounded_slices(batches, SLICE_BYTES):
            for lang in batch["lang"].unique():
                nodes, _ = extract_deepest_nodes(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
                nodes, counts = np.unique(nodes, return_counts=True)
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(nodes)), "node": nodes, "seen": counts}
                )

    scratch_dir = create_scratch_dir(spark, "context-trees")
    (
        docs.filter(F.col(label_col).isNotNull() & (F.col(text_col) != ""))
        .select(
            F.col(label_col).cast("string").alias("lang"),
            F.make_valid_utf8(text_col).cast("binary").alias("text"),
        )
        .mapInArrow(count_nodes, "lang string, node long, seen long")
        .groupBy("lang", "node")
        .agg(F.sum("seen").alias("seen"))
        .write.parquet(f"{scratch_dir}/counts")
    )
    node_counts = spark.read.parquet(f"{scratch_dir}/counts")

    by_suffix = node_counts.groupBy("lang", (F.col("node") % 256**SHORT).alias("node"))
    suffix_counts = by_suffix.agg(
        F.sum("seen").alias("seen"), F.count("*").alias("n_nodes")
    ).toArrow()
    languages = sorted(suffix_counts["lang"].unique().to_pylist())
    short_counts = []
    for lang in languages:
        lang_counts = suffix_counts.filter(pc.equal(suffix_counts["lang"], lang))
        short_counts.append(
            count_suffixes(
                lang_counts["node"].to_numpy(),
                lang_counts["seen"].to_numpy(),
                range(1, SHORT + 1),
            )
        )
    broadcast_counts = spark.sparkContext.broadcast(short_counts)

    def freeze_shard(rows: pa.Table) -> pa.Table:
        lang_index = languages.index(rows["lang"][0].as_py())
        long_counts = count_suffixes(
            rows["node"].to_numpy(),
            rows["seen"].to_numpy(),
            range(SHORT + 1, MAX_CONTEXT + 2),
        )
        tree = freeze_tree(
            np.concatenate([broadcast_counts.value[lang_index], long_counts], axis=1)
        )
        long_masks = [tree["nodes"] >= 256 ** (SHORT + 1)] * 2 + [
            tree["contexts"] >= 256**SHORT
        ] * 2
        parts = {
            name: [tree[name][mask].tobytes()] for name, mask in zip(PARTS, long_masks)
        }
        return pa.table({"shard": rows["shard"][:1], "language": [lang_index], **parts})

    n_shards = max(1, ceil(suffix_counts["n_nodes"].to_numpy().sum() / SHARD_NODES))
    schema = (
        f"shard long, language long, {', '.join(f'{name} binary' for name in PARTS)}"
    )
    sharded = node_counts.withColumn(
        "shard", get_node_shard(F.col("node"), n_shards)
    ).groupBy("shard", "lang")
    sharded.applyInArrow(freeze_shard, schema).write.parquet(f"{scratch_dir}/shards")
    total_counts = node_counts.groupBy("node").agg(F.sum("seen").alias("seen"))
    shards = spark.read.parquet(f"{scratch_dir}/shards")
    return ContextTrees(
        languages, list(map(freeze_tree, short_counts)), shards, n_shards, total_counts
    )


def compute_node_code_lengths(nodes: DataFrame, trees: ContextTrees) -> DataFrame:
    """Cogroup distinct deepest nodes with their shards and return their per-language code lengths as `bits`."""
    broadcast_short_trees = nodes.sparkSession.sparkContext.broadcast(trees.short)

    def score_nodes(node_rows: pa.Table, shard: pa.Table) -> pa.Table:
        parts_by_lang = {row["language"]: row for row in shard.to_pylist()}
        bits = []
        for lang_index, short_tree in enumerate(broadcast_short_trees.value):
            long_parts = parts_by_lang.get(lang_index, dict.fromkeys(PARTS, b""))
            tree = {
                name: np.append(
                    short_tree[name], np.frombuffer(long_parts[name], dtype)
                )
                for name, dtype in PARTS.items()
            }
            bits.append(code_lengths(tree, node_rows["node"].to_numpy()))
        node_bits = pa.ListArray.from_arrays(
            len(bits) * np.arange(len(node_rows) + 1), np.transpose(bits).ravel()
        )
        return pa.table({"node": node_rows["node"], "bits": node_bits})

    nodes_by_shard = nodes.select(
        "node", get_node_shard(F.col("node"), trees.n_shards).alias("shard")
    ).groupBy("shard")
    return nodes_by_shard.cogroup(trees.shards.groupBy("shard")).applyInArrow(
        score_nodes, "node long, bits array<double>"
    )


def build_frequent_node_lookup(
    trees: ContextTrees, max_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent nodes that fit in `max_bytes`, sorted by node, and a row of code lengths per language."""
    frequency_bin = F.floor(4 * F.log2("seen"))
    min_bin = float("inf")
    capacity = max_bytes // (8 * (len(trees.languages) + 1))
    for current_bin, n_nodes in sorted(
        trees.seen.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        if (capacity := capacity - n_nodes) >= 0:
            min_bin = current_bin
    costs = (
        compute_node_code_lengths(trees.seen.filter(frequency_bin >= min_bin), trees)
        .toArrow()
        .sort_by("node")
    )
    bits = (
        pc.list_flatten(costs["bits"])
        .to_numpy()
        .reshape(len(costs), len(trees.languages))
    )
    return costs["node"].to_numpy(), bits.T.copy()


def identify_languages(
    docs: DataFrame,
    trees: ContextTrees,
    max_broadcast_bytes: int = 2**24,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, predicted language (`lang_pred`), posterior probability (`score`) and `code_bits`.

    Code lengths of frequent nodes are broadcast, up to `max_broadcast_bytes`, and the rest are looked up with a join.
    The limit does not affect the results.

    Texts are never truncated. Ties go to the language that sorts first. Texts that are null or contain no letters are
    labelled `und` with a score and code length of 0, as are all texts if there are no trees. The id is passed through,
    so it may be null or duplicated. Other columns are ignored, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    n_languages = len(trees.languages)
    defaults = {
        "lang_pred": F.lit(UNDETERMINED),
        "score": F.lit(0.0),
        "code_bits": F.lit(0.0),
    }
    if not n_languages:
        return docs.select(id_col).withColumns(defaults)
    broadcast_lookup = spark.sparkContext.broadcast(
        build_frequent_node_lookup(trees, max_broadcast_bytes)
    )

    def score_frequent_nodes(batches):
        frequent_nodes, frequent_bits = broadcast_lookup.value
        for batch in iter_bounded_slices(batches, SLICE_BYTES):
            nodes, lengths = extract_deepest_nodes(batch["text"])
            # Contexts repeat often, so look up each distinct node only once.
            encoded = pa.array(nodes).dictionary_encode()
            distinct_nodes = encoded.dictionary.to_numpy()
            inverse = encoded.indices.to_numpy().astype(np.intp)
            positions = np.searchsorted(frequent_nodes, distinct_nodes)
            is_frequent = np.append(frequent_nodes, 0)[positions] == distinct_nodes

            starts = (np.cumsum(lengths) - lengths)[lengths > 0]
            bits = np.zeros((len(batch), n_languages))
            for lang_index, costs in enumerate(frequent_bits):
                distinct_bits = np.append(costs, 0)[positions] * is_frequent
                bits[lengths > 0, lang_index] = np.add.reduceat(
                    distinct_bits.take(inverse), starts
                )

            rare_positions = np.flatnonzero(~is_frequent.take(inverse))
            rare_text_index = np.searchsorted(
                np.cumsum(lengths), rare_positions, side="right"
            )
            pair_keys, counts = np.unique(
                rare_text_index * len(distinct_nodes) + inverse[rare_positions],
                return_counts=True,
            )
            text_index, node_index = np.divmod(pair_keys, len(distinct_nodes))
            rare_counts = pa.StructArray.from_arrays(
                [distinct_nodes[node_index], counts], ["node", "times"]
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "is_coded": lengths > 0,
                    "bits": pa.ListArray.from_arrays(
                        n_languages * np.arange(len(batch) + 1), bits.ravel()
                    ),
                    "rare": pa.ListArray.from_arrays(
                        np.searchsorted(text_index, np.arange(len(batch) + 1)),
                        rare_counts,
                    ),
                }
            )

    text = (
        F.when(F.col(text_col).rlike(r"\p{L}"), F.make_valid_utf8(text_col))
        .otherwise("")
        .cast("binary")
    )
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, is_coded boolean, bits array<double>, rare array<struct<node: long, times: long>>"
    scratch_dir = create_scratch_dir(spark, "partial-code-lengths")
    partial_scores = docs.select(
        F.col(id_col).alias("id"), text.alias("text")
    ).mapInArrow(score_frequent_nodes, schema)
    partial_scores.withColumn(
        "row_number", F.monotonically_increasing_id()
    ).write.parquet(scratch_dir)
    partial_scores = spark.read.parquet(scratch_dir)

    rare_counts = partial_scores.select("row_number", F.inline("rare"))
    bit_sums = [
        F.sum(F.col("times") * F.col("bits")[lang_index])
        for lang_index in range(n_languages)
    ]
    costs = compute_node_code_lengths(rare_counts.select("node").distinct(), trees)
    rare_scores = (
        rare_counts.join(costs, "node")
        .groupBy("row_number")
        .agg(F.array(*bit_sums).alias("rare_bits"))
    )

    total_bits = F.coalesce(F.zip_with("bits", "rare_bits", lambda x, y: x + y), "bits")
    min_bits = F.array_min("bits")
    predictions = {
        "lang_pred": F.get(
            F.lit(trees.languages), F.array_position("bits", min_bits) - 1
        ),
        "score": 1
        / F.aggregate(
            "bits", F.lit(0.0), lambda acc, length: acc + F.pow(2.0, min_bits - length)
        ),
        "code_bits": min_bits,
    }
    result_cols = [
        F.when(F.col("is_coded"), predictions[name]).otherwise(defaults[name])
        for name in predictions
    ]
    scored_docs = partial_scores.join(rare_scores, "row_number", "left").withColumn(
        "bits", total_bits
    )
    return scored_docs.select("id", *result_cols).toDF(id_col, *predictions)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, with one third of the documents held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    trees = train_context_trees(docs.filter(~is_held_out))
    return identify_languages(docs, trees).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "code_bits"
    )
