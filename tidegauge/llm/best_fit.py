"""Bin packing of whole documents into as few training sequences as possible.

Only documents longer than a sequence are split, so all others keep their full context (Ding et al., "Fewer
truncations improve language modeling", 2024). Pieces of equal length are interchangeable, so the packing is planned
from the length histogram alone (see `configuration_lp`). The histogram and plan sizes are bounded by the capacity,
regardless of corpus size. Pieces are then ranked within each length, and the rank determines their slot in the plan.
"""

import os
from collections import Counter
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.llm.arrow_text import (
    BATCH_BYTES_OPTION,
    iter_bounded_slices,
    to_binary_array,
)
from tidegauge.llm.configuration_lp import Configuration, plan_packing
from tidegauge.llm.packing import TOKEN_DTYPE
from tidegauge.llm.word_encoder import WordEncoder
from tidegauge.sources.folders import create_scratch_dir

# Target bytes of text per task, large enough for most words to repeat many times within a task.
TASK_BYTES = 2**28
SLICE_BYTES = 2**22
# The knapsack solver's runtime is quadratic in the capacity.
MAX_CAPACITY = 2**15


def split_into_pieces(
    texts_df: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each (`id`, `text`) row and split it into pieces of at most `capacity` tokens.

    `task` is the partition id, and `turn` is the piece's index among that partition's pieces of the same length.
    """
    sc = texts_df.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def encode_and_split(batches):
        partition_id = TaskContext.get().partitionId()
        encoder = WordEncoder(tokenizer_broadcast.value)
        length_counts = np.zeros(capacity + 1, np.int64)
        n_documents = 0
        eos = np.array([end_id], TOKEN_DTYPE)
        for batch in iter_bounded_slices(batches, SLICE_BYTES):
            encoded = encoder.encode(batch["text"])
            tokens = np.concatenate(
                [part for ids in encoded for part in (ids, eos)], dtype=TOKEN_DTYPE
            )
            doc_lengths = np.array([len(ids) + 1 for ids in encoded])
            n_pieces = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = (
                np.arange(len(doc_idx)) - (np.cumsum(n_pieces) - n_pieces)[doc_idx]
            )
            lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)

            sort_idx = np.argsort(lengths, kind="stable")
            local_ranks = length_counts[lengths]
            local_ranks[sort_idx] += np.arange(len(lengths)) - np.searchsorted(
                lengths[sort_idx], lengths[sort_idx]
            )
            length_counts += np.bincount(lengths, minlength=capacity + 1)
            yield pa.record_batch(
                {
                    "id": batch["id"].take(doc_idx),
                    "doc_number": (partition_id << 32) + n_documents + doc_idx,
                    "piece": piece_idx.astype(np.int32),
                    "length": lengths,
                    "task": np.full(len(lengths), partition_id),
                    "turn": local_ranks,
                    "token_ids": to_binary_array(
                        tokens, np.append(0, np.cumsum(lengths))
                    ),
                }
            )
            n_documents += len(batch)

    n_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_tasks = max(ceil(n_bytes / TASK_BYTES), sc.defaultParallelism)
    id_type = texts_df.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, doc_number long, piece int, length long, task long, turn long, token_ids binary"
    return (
        texts_df.withColumn("text", F.make_valid_utf8("text"))
        .coalesce(n_tasks)
        .mapInArrow(encode_and_split, schema)
    )


def build_slot_table(plan: Counter[Configuration]) -> pa.Table:
    """Build a lookup table from piece ranks to sequence slots, with one row per configuration and distinct length.

    Each row covers the ranks in [`first_number`, `end_number`). Those pieces fill sequences starting at
    `first_sequence`, with `copies` adjacent pieces per sequence starting at `first_offset`.
    """
    rows = []
    n_assigned = Counter()
    first_sequence = 0
    for configuration, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, copies in Counter(configuration).items():
            first_number = n_assigned[length]
            n_assigned[length] += copies * n_sequences
            rows.append(
                (
                    length,
                    first_number,
                    n_assigned[length],
                    copies,
                    first_sequence,
                    offset,
                )
            )
            offset += copies * length
        first_sequence += n_sequences
    columns = [
        "length",
        "first_number",
        "end_number",
        "copies",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns)


def bin_pack_documents(
    docs_df: DataFrame,
    tokenizer_file: str,
    capacity: int = 4096,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into as few sequences of `capacity` tokens as the solver finds, returning one row per piece.

    Each document is tokenised and terminated with `end_id`, then split into full-length pieces and a final piece,
    indexed by `piece` from 0. A piece holds `length` tokens from document offset `start`, stored in `token_ids` as
    little-endian uint32, and is placed at `offset` in sequence `sequence_id`. Sequence ids are contiguous from 0. The
    placement of equal-length pieces depends on the partitioning of `docs_df`, but the number of sequences does
    not.

    A null or empty text encodes to `end_id` alone. Every row is packed, including those with null or duplicate ids, and
    `doc_number` uniquely identifies each input row. Other columns are ignored. Empty input gives an empty result.
    """
    if not 0 < capacity <= MAX_CAPACITY:
        raise ValueError(f"A sequence must hold between 1 and {MAX_CAPACITY} tokens")
    spark = docs_df.sparkSession
    spark.conf.set(BATCH_BYTES_OPTION, SLICE_BYTES)
    texts_df = docs_df.select(
        F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    scratch_dir = create_scratch_dir(spark, "pieces")
    split_into_pieces(texts_df, tokenizer_file, capacity, end_id).write.parquet(
        scratch_dir, compression="zstd"
    )
    pieces_df = spark.read.parquet(scratch_dir)

    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces_df.groupBy("length").count().collect():
        histogram[length] = count
    slots_df = spark.createDataFrame(build_slot_table(plan_packing(histogram)))

    # Each window partition has at most one row per task, so frequent lengths do not cause skew.
    window = Window.partitionBy("length").orderBy("task")
    task_offset = (F.sum("count").over(window) - F.col("count")).alias(
        "in_earlier_tasks"
    )
    task_offsets_df = (
        pieces_df.groupBy("length", "task")
        .count()
        .select("length", "task", task_offset)
    )
    rank = F.col("in_earlier_tasks") + F.col("turn")
    return (
        pieces_df.join(task_offsets_df, ["length", "task"])
        .join(F.broadcast(slots_df), "length")
        .filter((rank >= F.col("first_number")) & (rank < F.col("end_number")))
        .withColumn("slot", rank - F.col("first_number"))
        .select(
            F.col("id").alias(id_col),
            "piece",
            (F.col("piece").cast("long") * capacity).alias("start"),
            "length",
            (F.col("first_sequence") + F.expr("slot div copies")).alias("sequence_id"),
            (
                F.col("first_offset")
                + F.col("slot") % F.col("copies") * F.col("length")
            ).alias("offset"),
            "doc_number",
            "token_ids",
        )
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated `token_ids` and the piece `lengths` for the attention mask."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences_df = pieces_df.groupBy("sequence_id").agg(sorted_pieces)
    return sequences_df.select(
        "sequence_id",
        F.col("pieces.length").alias("lengths"),
        token_ids.alias("token_ids"),
    )


def bin_packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 4,096-token sequences and return each piece's placement and token id checksum."""
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces_df = bin_pack_documents(
        docs_df,
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json",
        capacity=4096,
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )
