"""Vectorised word hashing for batches of text, using 8-byte blocks to avoid allocating a string per word."""

import numpy as np
import pyarrow as pa

from tidegauge.llm.arrow_text import SPACE, splitmix64_finalise

# Maps ASCII whitespace to a space and lowercases ASCII letters, leaving other bytes unchanged.
WORD_TRANSLATION_TABLE = bytes(
    SPACE if 9 <= byte <= 13 else byte for byte in range(256)
).lower()
# PREFIX_MASKS[n] keeps the first n bytes of a little-endian integer.
PREFIX_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
# An odd multiplier that spreads small integers over 64 bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the tokens of non-null texts, splitting on ASCII whitespace and lowercasing ASCII letters.

    An empty token marks the end of each text. Returns each token's 64-bit hash, its first eight bytes as a
    little-endian integer, and the token offsets of the text boundaries. The hash is deterministic across machines
    and depends on the value and position of every byte in the token.
    """
    text_bytes = texts.cast(pa.large_binary()).to_pylist()
    data = b" ".join([b"", *text_bytes, b" " * 7]).translate(WORD_TRANSLATION_TABLE)
    in_word = np.frombuffer(data, np.uint8) != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    cumulative_words = np.searchsorted(
        boundaries[::2], np.cumsum([len(text) + 1 for text in text_bytes])
    )
    starts = np.insert(boundaries[::2] + 1, cumulative_words, 0)
    lengths = np.insert(boundaries[1::2] - boundaries[::2], cumulative_words, 0)

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    prefixes = uint64_view[starts] & PREFIX_MASKS.take(lengths, mode="clip")
    hash_state = prefixes + lengths.view(np.uint64) * HASH_MULTIPLIER

    long_word_idx = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_word_idx] - 1) >> 3
    word_idx = long_word_idx.repeat(n_tail_blocks)
    offsets = 8 * (
        np.arange(1, len(word_idx) + 1)
        - (np.cumsum(n_tail_blocks) - n_tail_blocks).repeat(n_tail_blocks)
    )
    tail_blocks = uint64_view[starts[word_idx] + offsets] & PREFIX_MASKS.take(
        lengths[word_idx] - offsets, mode="clip"
    )
    np.add.at(
        hash_state,
        word_idx,
        splitmix64_finalise(tail_blocks + offsets.view(np.uint64) * HASH_MULTIPLIER),
    )
    return (
        splitmix64_finalise(hash_state),
        prefixes,
        np.append(0, cumulative_words + np.arange(1, len(text_bytes) + 1)),
    )
