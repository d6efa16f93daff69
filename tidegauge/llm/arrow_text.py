"""Executor-side Arrow helpers for slicing text batches to a bounded size and tokenising them into word arrays."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Spark holds a few off-heap copies of every Arrow batch, and the Python worker holds two more.
BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"

SPACE = ord(" ")
# Lowercases A-Z, maps non-alphanumeric ASCII to a space and leaves all other bytes unchanged.
TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()


def release_memory() -> None:
    """Release this worker's unused pool memory to the operating system.

    Arrow and NumPy allocate from separate pools, each of which retains freed memory. Spark reuses Python workers
    across tasks, so the peak usage of different jobs would otherwise accumulate.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_bounded_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most `max_bytes` of `text`, plus one row. `text` must be non-null.

    Spark sizes Arrow batches for transport, but the arrays that a job derives from them are many times larger.
    """
    for batch in batches:
        release_memory()
        lengths = pc.binary_length(batch["text"]).to_numpy()
        slice_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // max_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Lazily group rows into (key value, batches) pairs. The input must be sorted by the integer column `key`."""

    def iter_key_slices():
        for batch in batches:
            keys = batch[key].to_numpy()
            starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
            for start, end in pairwise([*starts, len(keys)]):
                yield batch.slice(start, end - start)

    return groupby(iter_key_slices(), lambda batch: batch[key][0].as_py())


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of n non-null string or binary values, and their n + 1 boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a contiguous array at `offsets` into an Arrow binary array with one value per segment."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def normalise_term_text(texts: pa.Array) -> pa.Array:
    """Lowercase A-Z and replace each non-alphanumeric ASCII character with a space. `texts` must be non-null."""
    data, offsets = get_bytes_and_offsets(texts)
    return to_binary_array(
        np.frombuffer(data.tobytes().translate(TERM_TRANSLATION_TABLE), np.uint8),
        offsets,
    ).view(pa.string())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split non-null texts on ASCII whitespace and dictionary-encode the words.

    Returns the dictionary of distinct words, the flattened word indices, and the n + 1 boundary offsets of the n texts.
    This lets callers run context-independent operations once per distinct word.
    """
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    offsets = np.append(0, np.cumsum(is_word))[tokens.offsets.to_numpy()]
    words = tokens.values.filter(is_word).dictionary_encode()
    return words.dictionary, words.indices.to_numpy(), offsets


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across machines."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to each 64-bit value."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
