"""Harmonic bin packing of tokenised documents into training sequences (Lee and Lee, 1985).

A chunk belongs to size class k if k chunks of its length fit in a sequence but k + 1 do not. Each class has one open
sequence, which is closed once it holds k chunks. The algorithm needs no other state, so each task packs its own
documents in a streaming pass, without a shuffle.
"""

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer

from tidegauge.llm.arrow_text import (
    BATCH_BYTES_OPTION,
    iter_bounded_slices,
    release_memory,
    split_words,
)

# Target text size per task: large enough for a high word cache hit rate and few partially filled sequences.
TASK_BYTES = 2**28
SLICE_BYTES = 2**22
MAX_CACHE_BYTES = 2**25
WORDS_PER_CALL = 4096
PIECES_PER_BATCH = 2048
TOKEN_DTYPE = np.dtype("<u4")


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word.

    Caching is exact if the tokenizer is case-insensitive, drops whitespace and splits off periods and commas, since a
    word's ids are then independent of context. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark runs one task per core, so the tokenizer must not start threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        probe_words = pa.array(["one", ".", "two", ","])
        probe_ids = self.tokenise(probe_words)
        self.known = pa.table({"word": probe_words, "ids": probe_ids})
        self.is_by_word = (
            probe_ids.values == self.tokenise(pa.array([" One. \n tWo,\t"])).values
        )

    def tokenise(self, texts: pa.Array, per_call: int = WORDS_PER_CALL) -> pa.ListArray:
        id_batches = []
        for start in range(0, len(texts) + 1, per_call):
            strings = (
                texts[start : start + per_call].to_numpy(zero_copy_only=False).tolist()
            )
            encodings = self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_batches.append(
                pa.array(
                    [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
                )
            )
        return pa.concat_arrays(id_batches)

    def look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return the token ids of each distinct word, calling the tokenizer only for cache misses."""
        hit_indices = pc.index_in(self.known["word"], distinct_words)
        is_miss = np.ones(len(distinct_words), bool)
        is_miss[hit_indices.drop_null().to_numpy()] = False
        new_words = distinct_words.filter(is_miss).cast(pa.string())
        new_entries = pa.table({"word": new_words, "ids": self.tokenise(new_words)})

        ids = pa.concat_arrays(
            [
                *self.known["ids"].filter(hit_indices.is_valid()).chunks,
                *new_entries["ids"].chunks,
            ]
        )
        if len(new_entries) and self.known.nbytes < MAX_CACHE_BYTES:
            self.known = pa.concat_tables([self.known, new_entries])
        return ids.take(
            np.argsort(np.append(hit_indices.drop_null(), np.flatnonzero(is_miss)))
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        if not self.is_by_word:
            return [ids.values.to_numpy() for ids in self.tokenise(texts, per_call=1)]

        # Normalise alphabetic words so that variants with capitals or a trailing period or comma share a cache entry.
        vocab, word_indices, word_offsets = split_words(texts)
        normalised = pc.replace_substring(
            pc.replace_substring(pc.ascii_lower(vocab), ".", " ."), ",", " ,"
        )
        is_alpha = pc.match_substring_regex(vocab, r"^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$")
        distinct_parts, part_indices, part_offsets = split_words(
            pc.if_else(is_alpha, normalised, vocab)
        )

        ids = self.look_up(distinct_parts).take(part_indices)
        ids = pa.ListArray.from_arrays(ids.offsets.take(part_offsets), ids.values).take(
            word_indices
        )
        return np.split(
            ids.values.to_numpy(), ids.offsets.to_numpy()[word_offsets[1:-1]]
        )


def cut(n_tokens: int, capacity: int, max_padding: float) -> Iterator[tuple[int, int]]:
    """Split a document into chunks, yielding the (start, length) of each.

    The remaining tokens form one chunk if a sequence of such chunks would have a padding ratio of at most
    `max_padding`. Otherwise, split off the longest chunk that exactly fills a slot of the next size class. The
    remainder then falls into a class of much smaller chunks, so few splits are needed.
    """
    start = 0
    while remaining := n_tokens - start:
        size_class = capacity // remaining
        within_padding_limit = (
            size_class > 0 and size_class * remaining >= (1 - max_padding) * capacity
        )
        length = remaining if within_padding_limit else capacity // (size_class + 1)
        yield start, length
        start += length


def fill_sequences(chunks: Iterable[dict], capacity: int) -> Iterator[list[dict]]:
    """Pack chunks into sequences by their `length`.

    Sequences still open at the end of the input, at most one per size class, are repacked together using first-fit.
    """
    open_sequences = defaultdict(list)
    for chunk in chunks:
        size_class = capacity // chunk["length"]
        open_sequences[size_class].append(chunk)
        if len(open_sequences[size_class]) == size_class:
            yield open_sequences.pop(size_class)

    pending = [
        chunk
        for size_class in sorted(open_sequences)
        for chunk in open_sequences[size_class]
    ]
    while pending:
        sequence = []
        deferred = []
        remaining_capacity = capacity
        for chunk in pending:
            if chunk["length"] <= remaining_capacity:
                sequence.append(chunk)
                remaining_capacity -= chunk["length"]
            else:
                deferred.append(chunk)
        yield sequence
        pending = deferred


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    eos_id: int = 1,
    max_padding: float = 0.05,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most `capacity` tokens, returning one row per chunk.

    Each document is encoded as its token ids followed by `eos_id`, for a total of `doc_tokens`. A chunk holds `length`
    tokens beginning at `start`, stored in `token_ids` as little-endian uint32, and is placed at `offset` in sequence
    `sequence_id`. With `max_padding=1`, only documents longer than a sequence are split. Sequence ids are unique but
    not consecutive, and depend on the partitioning of `docs`, so write the result before reading it more than once.

    Null or empty text encodes to just `eos_id`. Every row is packed, even if its id is null or duplicated, and
    `doc_number` uniquely identifies each input row. Other columns are ignored, and empty input returns an empty result.
    """
    docs.sparkSession.conf.set(BATCH_BYTES_OPTION, SLICE_BYTES)
    sc = docs.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    long_cols = ["start", "length", "doc_tokens", "sequence_id", "offset", "doc_number"]
    schema = StructType(
        [
            StructField(id_col, docs.schema[id_col].dataType),
            *[StructField(name, LongType()) for name in long_cols],
            StructField("token_ids", BinaryType()),
        ]
    )

    def iter_chunks(batches, doc_number):
        encoder = CachingEncoder(tokenizer_broadcast.value)
        for batch in iter_bounded_slices(batches, SLICE_BYTES):
            for doc_id, ids in zip(
                batch["id"].to_pylist(), encoder.encode(batch["text"])
            ):
                ids = np.concatenate(
                    [ids, [eos_id]], dtype=TOKEN_DTYPE, casting="unsafe"
                )
                doc_fields = {
                    id_col: doc_id,
                    "doc_tokens": len(ids),
                    "doc_number": doc_number,
                }
                doc_number += 1
                for start, length in cut(len(ids), capacity, max_padding):
                    yield doc_fields | {
                        "start": start,
                        "length": length,
                        "token_ids": ids[start:][:length].tobytes(),
                    }

    def pack_partition(batches):
        base_id = TaskContext.get().partitionId() << 32
        rows = []
        for sequence_id, chunks in enumerate(
            fill_sequences(iter_chunks(batches, base_id), capacity), base_id
        ):
            offset = 0
            for chunk in chunks:
                rows.append(chunk | {"sequence_id": sequence_id, "offset": offset})
                offset += chunk["length"]
            if len(rows) >= PIECES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))
                rows = []
        release_memory()
        yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))

    text = F.make_valid_utf8(F.coalesce(text_col, F.lit("")))
    n_bytes = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n_tasks = max(ceil(n_bytes / TASK_BYTES), sc.defaultParallelism)
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    return texts.coalesce(n_tasks).mapInArrow(pack_partition, schema)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token id checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    chunks = pack_sequences(
        docs, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
