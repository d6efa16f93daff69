"""Train a sharded, feature-hashed maximum-entropy language model on a corpus and use it to score documents.

Token probabilities are factored by class (Goodman, "Classes for fast maximum entropy training", 2001)::

    P(word | history) = P(class | history) * P(word | class, history)

Each very frequent word gets a singleton class. The remaining words are bucketed into lexicographic ranges with roughly
equal token counts, so classes track scripts and stems and unseen words also map to a class. Both factors are softmaxes
over hashed n-gram and skip-gram features of the history (see `tree_softmax`), initialised from the unigram model.

Examples are sent to the weights rather than the reverse. Each token yields one small example per factor, which is
shuffled to the shard that owns its weights for gradient aggregation or scoring:

- The word factor has one shard per range, which also stores that range's vocabulary.
- The class factor is sharded by the class of the previous word. Very frequent words are split across several shards,
  salted by the preceding words. Each shard has its own weights for the skip-gram features.

The number of classes grows with the corpus to keep the shard size constant. Only the class list is collected to the
Spark driver. The model depends only on the texts, not on row order, partitioning or the cluster.

Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. Words are identified by
64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from math import ceil, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidegauge.llm.arrow_text import (
    BATCH_BYTES_OPTION,
    iter_bounded_slices,
    get_bytes_and_offsets,
    release_memory,
    group_batches_by_key,
    splitmix64_finalise,
    to_binary_array,
)
from tidegauge.llm.ordering import running_total, write_and_clean_up_shuffles
from tidegauge.llm.token_hashes import hash_tokens
from tidegauge.llm.tree_softmax import (
    WEIGHT_DTYPE,
    Tree,
    fit_weights,
    build_tree,
    cache_sized_slices,
    log10_probabilities,
)
from tidegauge.sources.folders import create_scratch_dir

SMOOTHING = 0.5
SHARD_TOKENS = 2**19
# Bounds on the target class count. The actual count can be double, at 70 bytes each. Past the maximum, shards grow.
MIN_CLASSES, MAX_CLASSES = 32, 2**21
SLICE_BYTES = 2**22
# Slices are tokenised in chunks of about this size so that the per-token arrays fit in the CPU cache.
RUN_BYTES = 2**17
PAGE_ROWS = 512

# A history packs each of the last two words into 32 bits: its lexicographic bucket in the high bits, then its hash.
HASH_BITS, PART_BITS = 27, 5
LAST_WORD = 2**32 - 1
LAST_PART = (2**PART_BITS - 1) << HASH_BITS
# Feature masks: the previous word, the buckets of the last two words, the second-last word (skip-gram), and both words.
TEMPLATES = (
    LAST_WORD,
    LAST_PART | LAST_PART << 32,
    LAST_WORD << 32,
    LAST_WORD | LAST_WORD << 32,
)

# `outcome` is a class id or word hash. `number` is a count in training and the row index within the batch in scoring.
EXAMPLE = {
    "class": np.dtype([("outcome", "<u4"), ("history", "<u8"), ("number", "<u4")]),
    "word": np.dtype([("outcome", "<u8"), ("history", "<u8"), ("number", "<u4")]),
}
WORD = np.dtype([("hash", "<u8"), ("count", "<i8")])
DOCUMENT = np.dtype(
    [
        ("id", "<i8"),
        ("has_id", "?"),
        ("n_tokens", "<i8"),
        ("n_known", "<i8"),
        ("gain", "<f8"),
    ]
)
# Schema of a shard's partial sums for a row. Only the document's own record sets `id`. See `unigram_gain` for `gain`.
SHARE = pa.schema(
    {
        "row": "int64",
        "id": "int64",
        "n_tokens": "int64",
        "n_known": "int64",
        "gain": "double",
        "score": "double",
    }
)


class WordClasses(NamedTuple):
    """Word classes ordered by sort key. A range class uses the key of its first word."""

    counts: np.ndarray
    tree: Tree
    keys: np.ndarray
    is_single: np.ndarray
    # For a singleton class: its word hash, and the range class of the words that sort between it and the next class.
    hashes: np.ndarray
    range_around: np.ndarray
    alphabet_part: np.ndarray
    # Entries c and c + 1 bound the class-factor shards for tokens after class c. Word-factor shards follow the last.
    first_shard: np.ndarray


class LanguageModel(NamedTuple):
    """A trained model. `shards` is a materialised table with the `words` and `weights` of each `shard`."""

    classes: WordClasses
    shards: DataFrame
    n_types: int
    n_tokens: int
    n_bytes: int


class TokenBatch(NamedTuple):
    """Flattened per-token features for a batch of texts, with offsets marking the text boundaries."""

    hashes: np.ndarray
    classes: np.ndarray
    is_single: np.ndarray
    histories: np.ndarray
    class_shards: np.ndarray
    offsets: np.ndarray


def sort_keys(prefixes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Build keys that sort words by their first three bytes and then by hash, so that any prefix can be split."""
    return (prefixes.byteswap() >> 40 << 39 | hashes >> 25).view(np.int64)


def binary_search_floor(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of the last value <= each key, or 0 if there is none, using a vectorised binary search."""
    indices = np.zeros(len(keys), np.int64)
    n_remaining = len(sorted_values)
    while half := n_remaining // 2:
        indices += half * (sorted_values[half:].take(indices, mode="wrap") <= keys)
        n_remaining -= half
    return indices


def extract_token_features(texts: pa.Array, classes: WordClasses) -> TokenBatch:
    """Tokenise the texts and compute per-token features. Histories are left-padded with end-of-text tokens."""
    hashes, prefixes, offsets = hash_tokens(texts)
    floor_classes = binary_search_floor(classes.keys, sort_keys(prefixes, hashes))
    is_single = classes.is_single.take(floor_classes) & (
        classes.hashes.take(floor_classes) == hashes
    )
    class_ids = classes.range_around.take(floor_classes)
    class_ids += is_single * (floor_classes - class_ids)

    # The final token is always end-of-text, so index -1 serves as padding before the start of each text.
    prev_idx = np.arange(-1, len(hashes) - 1)
    prev_idx[offsets[:-1]] = -1
    prev2_idx = prev_idx.take(prev_idx)
    prev2_idx[offsets[:-1]] = -1
    signatures = classes.alphabet_part.take(class_ids) << HASH_BITS | hashes & (
        2**HASH_BITS - 1
    )
    histories = signatures.take(prev2_idx) << 32 | signatures.take(prev_idx)

    first_shard = classes.first_shard.take(class_ids)
    class_shards = first_shard.take(prev_idx)
    n_shards = classes.first_shard[1:].take(class_ids) - first_shard
    salted_idx = np.flatnonzero((n_shards > 1).take(prev_idx))
    prev2_idx = prev2_idx[salted_idx]
    prev3_idx = np.where(prev2_idx < 0, -1, prev_idx[prev2_idx])
    salt = (
        splitmix64_finalise(
            hashes[prev2_idx] + 3 * hashes[prev3_idx] * (n_shards[prev2_idx] > 1)
        )
        >> 1
    )
    class_shards[salted_idx] += salt.view(np.int64) % n_shards[prev_idx[salted_idx]]
    return TokenBatch(hashes, class_ids, is_single, histories, class_shards, offsets)


def iter_token_batches(
    batch: pa.RecordBatch, classes: WordClasses
) -> Iterator[TokenBatch]:
    """Yield token features for the batch's texts in chunks of about `RUN_BYTES`."""
    return (
        extract_token_features(chunk["text"], classes)
        for chunk in iter_bounded_slices([batch], RUN_BYTES)
    )


def concatenate_parts(parts: Iterable[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    """Concatenate the arrays at each tuple position across all parts. Structured arrays are copied as raw bytes."""
    return [
        np.concatenate([array.view(np.uint8) for array in arrays]).view(arrays[0].dtype)
        for arrays in zip(*parts)
    ]


def to_examples(
    tokens: TokenBatch, classes: WordClasses, factor: str, numbers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the examples for one factor and their shard ids. Words in singleton classes have no word factor."""
    if factor == "class":
        selected = slice(None)
        outcomes = tokens.classes
        shards = tokens.class_shards
    else:
        selected = np.flatnonzero(~tokens.is_single)
        outcomes = tokens.hashes[selected]
        shards = classes.first_shard[-1] + tokens.classes[selected]
    examples = np.empty(len(shards), EXAMPLE[factor])
    examples["outcome"], examples["history"], examples["number"] = (
        outcomes,
        tokens.histories[selected],
        numbers[selected],
    )
    return examples, shards


def to_blocks(examples: np.ndarray, shards: np.ndarray) -> dict:
    """Pack the examples into one binary `block` per `shard`, preserving their input order."""
    encoded = pa.array(shards).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )
    grouped = examples.take(np.argsort(codes, kind="stable"))
    return {
        "shard": encoded.dictionary,
        "block": to_binary_array(grouped, np.append(0, np.cumsum(np.bincount(codes)))),
    }


def argsort_by_hash(hashes: np.ndarray) -> np.ndarray:
    """Return indices that make equal hashes adjacent, barring a rare collision in the high bits."""
    # Pack each index into the low bits of its hash so that a direct sort can replace a much slower argsort.
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    return packed.view(np.int64)


def merge_duplicate_examples(
    examples: np.ndarray, shards: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate examples per shard, summing their counts. Return the merged examples and their input indices."""
    keys = np.empty(len(examples), np.uint64)
    shards = shards.view(np.uint64)
    for chunk in cache_sized_slices(len(examples)):
        keys[chunk] = splitmix64_finalise(
            examples["history"][chunk]
            + splitmix64_finalise(examples["outcome"][chunk] + (shards[chunk] << 32))
        )
    order = argsort_by_hash(keys)
    keys = keys.take(order)
    sorted_duplicate_idx = np.flatnonzero(keys[1:] == keys[:-1]) + 1
    run_starts = np.maximum.accumulate(
        (sorted_duplicate_idx - 1) * (np.diff(sorted_duplicate_idx, prepend=-1) > 1)
    )
    duplicate_idx = order.take(sorted_duplicate_idx)
    counts = examples["number"].copy()
    np.add.at(counts, order.take(run_starts), counts.take(duplicate_idx))
    counts[duplicate_idx] = 0
    unique_idx = np.flatnonzero(counts > 0)
    merged = examples.take(unique_idx)
    merged["number"] = counts.take(unique_idx)
    return merged, unique_idx


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Combine consecutive record batches into batches of about `max_bytes`."""
    pending, n_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        if (n_bytes := n_bytes + batch.nbytes) >= max_bytes:
            yield pa.concat_batches(pending)
            pending, n_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def build_word_tree(words: np.ndarray) -> Tree:
    """Build the softmax tree for a range's words, given most frequent first, with a final leaf for unseen words."""
    return build_tree(np.append(words["count"], 0) + SMOOTHING)


def lookup_word_leaves(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return each word's leaf index in its range's tree. Unseen words map to the final leaf."""
    indices = pc.index_in(np.ascontiguousarray(hashes), pa.array(words["hash"].copy()))
    return indices.fill_null(len(words)).to_numpy().astype(np.int64)


def fit_shard(
    blocks: Iterable[pa.RecordBatch], factor: str, classes: WordClasses
) -> tuple[np.ndarray, np.ndarray]:
    """Train a shard and return its words and weights. Examples are deduplicated incrementally to save memory."""
    examples = np.empty(0, [("outcome", "<u8"), ("history", "<u8"), ("number", "<i8")])
    for chunk in rebatch_by_size(blocks, 2 * SHARD_TOKENS * EXAMPLE[factor].itemsize):
        new_examples = (
            get_bytes_and_offsets(chunk["block"])[0]
            .view(EXAMPLE[factor])
            .astype(examples.dtype)
        )
        examples = (
            np.concatenate([examples, new_examples]) if len(examples) else new_examples
        )
        examples, _ = merge_duplicate_examples(
            examples, np.zeros(len(examples), np.int64)
        )

    words = np.empty(0, WORD)
    tree = classes.tree
    leaves = examples["outcome"].astype(np.int64)
    if factor == "word":
        encoded = pa.array(examples["outcome"].copy()).dictionary_encode()
        words = np.empty(len(encoded.dictionary), WORD)
        words["hash"], words["count"] = encoded.dictionary, np.bincount(
            encoded.indices.to_numpy(), examples["number"]
        )
        order = np.lexsort((words["hash"], -words["count"]))
        words = words.take(order)
        leaves = np.argsort(order).take(encoded.indices.to_numpy())
        tree = build_word_tree(words)
    return words, fit_weights(
        tree, leaves, examples["history"], examples["number"], TEMPLATES
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Return a materialised table with the `hash`, sort `key` and `count` of every distinct token."""

    def count_partition(batches):
        for batch in iter_bounded_slices(batches, 4 * SLICE_BYTES):
            hashes, prefixes = concatenate_parts(
                hash_tokens(chunk["text"])[:2]
                for chunk in iter_bounded_slices([batch], RUN_BYTES)
            )
            order = argsort_by_hash(hashes)
            hashes = hashes.take(order)
            run_starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
            hashes = hashes.take(run_starts)
            counts = np.diff(run_starts, append=len(order))
            keys = sort_keys(prefixes.take(order.take(run_starts)), hashes)
            yield pa.record_batch(
                {"hash": hashes.view(np.int64), "key": keys, "count": counts}
            )

    scratch_dir = create_scratch_dir(texts.sparkSession, "vocabulary")
    counts = texts.mapInArrow(count_partition, "hash long, key long, count long")
    write_and_clean_up_shuffles(
        counts.groupBy("hash", "key").agg(F.sum("count").alias("count")), scratch_dir
    )
    return texts.sparkSession.read.parquet(scratch_dir)


def select_word_classes(vocabulary: DataFrame, n_tokens: int) -> WordClasses:
    """Split the vocabulary into classes of at most about `SHARD_TOKENS` tokens. Singleton classes may be larger."""
    tokens_per_class = max(
        1, ceil(n_tokens / min(max(n_tokens / SHARD_TOKENS, MIN_CLASSES), MAX_CLASSES))
    )
    is_single = 2 * F.col("count") >= tokens_per_class
    singletons = vocabulary.where(is_single).toArrow()
    ranges = (
        running_total(
            vocabulary.where(~is_single).select("key", "count"), ["key"], F.col("count")
        )
        .groupBy(F.floor(F.col("total_before") / tokens_per_class))
        .agg(
            F.min("key").alias("key"),
            F.sum("count").alias("count"),
            F.count("*").alias("n_words"),
        )
        .toArrow()
    )
    return build_word_classes(singletons, ranges)


def build_word_classes(singletons: pa.Table, ranges: pa.Table) -> WordClasses:
    """Assign ids to the singleton and range classes in sort-key order and build the class tree."""
    ranges = (
        ranges.sort_by("key")
        if len(ranges)
        else pa.table({"key": [0], "count": [0], "n_words": [0]})
    )
    keys, counts = (
        np.append(ranges[name], singletons[name].to_numpy())
        for name in ("key", "count")
    )
    mass = counts + SMOOTHING * np.append(
        ranges["n_words"].to_numpy() + 1, np.ones(len(singletons))
    )
    n_shards = np.append(
        np.ones(len(ranges), np.int64), -(-counts[len(ranges) :] // SHARD_TOKENS)
    )
    order = np.lexsort((mass, keys))
    mass = mass[order]
    is_single = order >= len(ranges)
    return WordClasses(
        counts=counts[order],
        tree=build_tree(mass),
        keys=keys[order],
        is_single=is_single,
        hashes=np.append(
            np.zeros(len(ranges), np.int64), singletons["hash"].to_numpy()
        )[order].view(np.uint64),
        range_around=np.maximum.accumulate(
            np.where(is_single, is_single.argmin(), np.arange(len(order)))
        ),
        alphabet_part=(
            (np.cumsum(mass) - mass / 2) / mass.sum() * 2**PART_BITS
        ).astype(np.uint64),
        first_shard=np.append(0, np.cumsum(n_shards[order])),
    )


def train_factor(
    texts: DataFrame, broadcast_classes: Broadcast, factor: str
) -> DataFrame:
    """Train the shards of one factor. Each batch is pre-aggregated into one block per shard before the shuffle."""

    def build_example_blocks(batches):
        for batch in iter_bounded_slices(batches, SLICE_BYTES):
            examples, shards = concatenate_parts(
                to_examples(
                    tokens,
                    broadcast_classes.value,
                    factor,
                    np.ones_like(tokens.classes),
                )
                for tokens in iter_token_batches(batch, broadcast_classes.value)
            )
            examples, unique_idx = merge_duplicate_examples(examples, shards)
            yield pa.record_batch(to_blocks(examples, shards.take(unique_idx)))

    def fit_partition(batches):
        for shard, blocks in group_batches_by_key(batches, "shard"):
            words, weights = fit_shard(blocks, factor, broadcast_classes.value)
            release_memory()
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "words": [words.tobytes()],
                    "weights": [weights.tobytes()],
                }
            )

    blocks = (
        texts.mapInArrow(build_example_blocks, "shard long, block binary")
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    return blocks.mapInArrow(fit_partition, "shard long, words binary, weights binary")


def train_language_model(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Train a model on every token of `docs`, without pruning words or features. Scans the texts three times.

    Texts are never truncated, and a task needs about 40 times a text's size in memory. Null texts are treated as empty
    and duplicate rows count each time. Empty input produces a model in which every word is unseen.
    """
    spark = docs.sparkSession
    spark.conf.set(BATCH_BYTES_OPTION, 2 * SLICE_BYTES)
    texts = docs.select(F.coalesce(text_col, F.lit("")).alias("text"))
    vocabulary = count_words(texts)
    n_types, n_tokens = vocabulary.agg(
        F.count("*"), F.zeroifnull(F.sum("count"))
    ).first()
    classes = select_word_classes(vocabulary, n_tokens)

    scratch_dir = create_scratch_dir(spark, "language-model")
    broadcast_classes = spark.sparkContext.broadcast(classes)
    for factor in EXAMPLE:
        write_and_clean_up_shuffles(
            train_factor(texts, broadcast_classes, factor), scratch_dir
        )
    return LanguageModel(
        classes,
        spark.read.parquet(scratch_dir),
        n_types,
        n_tokens,
        total_text_bytes(texts),
    )


def total_text_bytes(texts: DataFrame) -> int:
    """Return the total size of the texts in bytes, plus one byte per end-of-text token."""
    return texts.agg(F.zeroifnull(F.sum(F.octet_length("text") + 1))).first()[0]


def unigram_gain(counts: np.ndarray) -> np.ndarray:
    """Return the log10 unigram probability ratio of words with these counts to an unseen word."""
    return np.log10(1 + counts / SMOOTHING)


def build_score_requests(
    batches: Iterable[pa.RecordBatch], classes: WordClasses, n_replicas: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's example blocks, plus a block of document metadata under a negative shard id."""
    first_row = TaskContext.get().partitionId() << 33
    gains = unigram_gain(classes.counts)
    for batch_idx, batch in enumerate(
        iter_bounded_slices(batches, SLICE_BYTES), TaskContext.get().partitionId()
    ):
        documents, examples, start = (
            np.empty(len(batch), DOCUMENT),
            {factor: [] for factor in EXAMPLE},
            0,
        )
        documents["id"], documents["has_id"] = batch["id"].fill_null(0), batch[
            "id"
        ].is_valid().to_numpy(False)
        for tokens in iter_token_batches(batch, classes):
            text_starts = tokens.offsets[:-1]
            end = start + len(tokens.offsets) - 1
            documents["n_tokens"][start:end] = n_tokens = np.diff(tokens.offsets)
            documents["n_known"][start:end] = np.add.reduceat(
                tokens.is_single, text_starts, dtype=np.int64
            )
            documents["gain"][start:end] = np.add.reduceat(
                gains.take(tokens.classes) * tokens.is_single, text_starts
            )
            row_idx = np.arange(start, end).repeat(n_tokens)
            start = end
            for factor, parts in examples.items():
                parts.append(to_examples(tokens, classes, factor, row_idx))

        blocks = [
            pa.record_batch(to_blocks(*concatenate_parts(parts)))
            for parts in examples.values()
        ]
        blocks.append(
            pa.record_batch({"shard": [-1 - batch_idx], "block": [documents.tobytes()]})
        )
        for block in blocks:
            replica_ids = (
                block["shard"].to_numpy() * n_replicas + batch_idx % n_replicas
            )
            yield pa.record_batch(
                {
                    "copy": replica_ids,
                    "first_row": np.full(len(replica_ids), first_row),
                    "block": block["block"],
                }
            )
        first_row += len(batch)


def score_shard_requests(
    batches: Iterator[pa.RecordBatch], shard: int, classes: WordClasses
) -> Iterator[pa.RecordBatch]:
    """Score a shard's requests and yield partial sums per `row`. A trained shard's weights must be in the first row."""
    head, words, weights = next(batches), np.empty(0, WORD), np.empty(0, WEIGHT_DTYPE)
    if head["weights"][0].is_valid:
        words = np.frombuffer(head["words"][0].as_py(), WORD)
        weights = np.frombuffer(head["weights"][0].as_py(), WEIGHT_DTYPE)
        head = head.slice(1)
    factor = "word" if shard >= classes.first_shard[-1] else "class"
    tree = build_word_tree(words) if factor == "word" else classes.tree

    requests = (
        batch.select(["first_row", "block"])
        for batch in chain([head], batches)
        if len(batch)
    )
    for chunk in rebatch_by_size(requests, SHARD_TOKENS * EXAMPLE[factor].itemsize):
        data, offsets = get_bytes_and_offsets(chunk["block"])
        examples = data.view(EXAMPLE[factor])
        row_ids = (
            np.repeat(
                chunk["first_row"].to_numpy(), np.diff(offsets) // examples.itemsize
            )
            + examples["number"]
        )
        starts = np.flatnonzero(np.diff(row_ids, prepend=-1))
        n_known = np.zeros(len(starts), np.int64)
        gain = np.zeros(len(starts))
        if factor == "word":
            leaves = lookup_word_leaves(examples["outcome"], words)
            n_known = np.add.reduceat(leaves < len(words), starts, dtype=np.int64)
            gain = np.add.reduceat(
                np.append(unigram_gain(words["count"]), 0).take(leaves), starts
            )
        else:
            leaves = examples["outcome"].astype(np.int64)
        score = np.add.reduceat(
            log10_probabilities(tree, weights, leaves, examples["history"], TEMPLATES),
            starts,
        )
        yield to_partial_sums_batch(
            row=row_ids[starts], n_known=n_known, gain=gain, score=score
        )


def document_partial_sums(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Decode document metadata blocks into partial sums that also carry the document ids."""
    for batch in batches:
        for first_row, block in zip(
            batch["first_row"].to_pylist(), batch["block"].to_pylist()
        ):
            documents = np.frombuffer(block, DOCUMENT)
            columns = {
                name: documents[name].copy() for name in ("n_tokens", "n_known", "gain")
            }
            ids = pa.array(documents["id"].copy(), mask=~documents["has_id"])
            yield to_partial_sums_batch(
                row=first_row + np.arange(len(ids)), id=ids, **columns
            )


def to_partial_sums_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """Build a batch of partial sums in the `SHARE` schema, filling missing columns with nulls."""
    return pa.record_batch(
        {field.name: pa.nulls(len(columns["row"]), field.type) for field in SHARE}
        | columns
    )


def aggregate_partial_sums(shares: pa.Table) -> pa.Table:
    """Aggregate the partial sums by `row`."""
    by_row = shares.group_by("row", use_threads=False)
    return by_row.aggregate([(name, "sum") for name in SHARE.names[1:]]).rename_columns(
        SHARE.names
    )


def score_shards(
    batches: Iterable[pa.RecordBatch], classes: WordClasses, n_replicas: int
) -> Iterator[pa.RecordBatch]:
    """Score a partition's shards and yield pre-aggregated partial sums, one block per `page` of consecutive rows."""
    partial_sums = chain.from_iterable(
        (
            document_partial_sums(group)
            if replica_id < 0
            else score_shard_requests(group, replica_id // n_replicas, classes)
        )
        for replica_id, group in group_batches_by_key(batches, "copy")
    )
    for chunk in rebatch_by_size(partial_sums, 4 * SLICE_BYTES):
        (sums,) = (
            aggregate_partial_sums(pa.table(chunk))
            .sort_by("row")
            .combine_chunks()
            .to_batches()
        )
        pages, page_starts = np.unique(
            sums["row"].to_numpy() // PAGE_ROWS, return_index=True
        )
        blocks = [
            sums[start:end].serialize().to_pybytes()
            for start, end in pairwise([*page_starts, len(sums)])
        ]
        yield pa.record_batch({"page": pages, "shares": blocks})


def aggregate_page(page: pa.Table) -> pa.Table:
    """Deserialise a page's partial sums and aggregate them into final totals per row."""
    blocks = [
        pa.ipc.read_record_batch(block, SHARE) for block in page["shares"].to_pylist()
    ]
    return aggregate_partial_sums(pa.Table.from_batches(blocks))


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    passes: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score each row of `docs`, returning its integer id, `n_tokens`, `n_known`, `base_score` and `score`.

    `score` is the model's log10 probability of the whole text, and `base_score` is the same under a unigram model with
    add-0.5 smoothing. `n_known` counts the tokens seen in training. The examples are about four times the size of the
    texts, so the shuffle is split into several `passes`. The number of passes does not affect the result.

    Texts are never truncated. A null or empty text is scored as one end-of-text token. Ids are passed through, so they
    may be null or duplicated. Other columns are ignored, and empty input gives an empty result.
    """
    spark = docs.sparkSession
    spark.conf.set(BATCH_BYTES_OPTION, SLICE_BYTES)
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    broadcast_classes = spark.sparkContext.broadcast(model.classes)

    # Replicate each shard to spread the load when the corpus is much larger than the training data.
    n_replicas = max(
        1,
        ceil(
            total_text_bytes(texts)
            / passes
            / max(model.n_bytes, MIN_CLASSES * SHARD_TOKENS)
        ),
    )
    replica_id = F.explode(
        F.sequence(F.col("shard") * n_replicas, (F.col("shard") + 1) * n_replicas - 1)
    )
    replicas = model.shards.select(replica_id.alias("copy"), "words", "weights")

    scratch_dir = create_scratch_dir(spark, "likelihoods")
    for pass_idx in range(passes):
        requests = texts.where(
            F.pmod(F.xxhash64("text"), F.lit(passes)) == pass_idx
        ).mapInArrow(
            lambda batches: build_score_requests(
                batches, broadcast_classes.value, n_replicas
            ),
            "copy long, first_row long, block binary",
        )
        totals = (
            requests.unionByName(replicas, allowMissingColumns=True)
            .repartition("copy")
            .sortWithinPartitions("copy", F.asc_nulls_first("first_row"))
            .mapInArrow(
                lambda batches: score_shards(
                    batches, broadcast_classes.value, n_replicas
                ),
                "page long, shares binary",
            )
            .groupBy("page")
            .applyInArrow(aggregate_page, from_arrow_schema(SHARE))
        )
        write_and_clean_up_shuffles(totals.drop("row"), scratch_dir)

    unseen_log_prob = log10(
        SMOOTHING / (model.n_tokens + SMOOTHING * (model.n_types + 1))
    )
    base_score = (F.col("n_tokens") * unseen_log_prob + F.col("gain")).alias(
        "base_score"
    )
    return spark.read.parquet(scratch_dir).select(
        F.col("id").alias(id_col), "n_tokens", "n_known", base_score, "score"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model with one fifth of the documents held out, then return the log-likelihood of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = train_language_model(docs.where(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
