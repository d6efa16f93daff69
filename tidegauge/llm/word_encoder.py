"""A tokenizer wrapper for large corpora that skips the slow tokenization steps for as many words as possible."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tidegauge.llm.arrow_text import split_words
from tidegauge.llm.packing import WORDS_PER_CALL, CachingEncoder

# Lowercase letters unaffected by normalisation, and punctuation that never merges with the preceding word.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿœ"
PUNCTUATION = '!"#$%&()*+,./:;=?@'
# Test inputs used to verify that a tokenizer satisfies these assumptions.
PROBE_WORDS = [
    *LETTERS,
    LETTERS,
    "Stop!",
    f"why{PUNCTUATION}",
    *(f"end{char}" for char in PUNCTUATION),
]
WORDS_PER_TEXT = 64


class WordEncoder(CachingEncoder):
    """An encoder that splits off trailing punctuation and passes plain lowercase words directly to the BPE merge rules.

    Both optimisations are validated on `PROBE_WORDS`. If they change any token id, the unmodified tokenizer is used.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.ends_word = None
        super().__init__(tokenizer_json)
        self.bare = Tokenizer.from_str(tokenizer_json)
        if self.is_by_word and (
            suffix := getattr(self.bare.model, "end_of_word_suffix", None)
        ):
            self.bare.normalizer = None
            byte_level = pre_tokenizers.ByteLevel(
                add_prefix_space=False, use_regex=False
            )
            self.bare.pre_tokenizer = pre_tokenizers.Sequence(
                [pre_tokenizers.WhitespaceSplit(), byte_level]
            )
            self.ends_word = np.zeros(self.bare.get_vocab_size(), bool)
            self.ends_word[
                [
                    token_id
                    for token, token_id in self.bare.get_vocab().items()
                    if token.endswith(suffix)
                ]
            ] = True

            expected_ids = self.tokenizer.encode(
                " ".join(PROBE_WORDS), add_special_tokens=False
            ).ids
            letter_ids = self.bare.encode(
                " ".join(LETTERS), add_special_tokens=False
            ).ids
            saved_cache = self.known
            if (
                letter_ids != expected_ids[: len(letter_ids)]
                or self.encode(pa.array([" ".join(PROBE_WORDS)]))[0].tolist()
                != expected_ids
            ):
                self.ends_word, self.known = None, saved_cache

    def tokenise(self, texts: pa.Array, per_call: int = WORDS_PER_CALL) -> pa.ListArray:
        if self.ends_word is None:
            return super().tokenise(texts, per_call)
        is_plain = pc.match_substring_regex(texts, f"^[{LETTERS}]+$").to_numpy(
            zero_copy_only=False
        )
        plain_words = texts.filter(is_plain).to_numpy(zero_copy_only=False)
        batches = [
            " ".join(plain_words[start : start + WORDS_PER_TEXT])
            for start in range(0, len(plain_words), WORDS_PER_TEXT)
        ]
        encoded_batches = (
            self.bare.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in batches
        )
        ids = np.concatenate(
            [
                np.empty(0, np.uint32),
                *(np.array(batch_ids, np.uint32) for batch_ids in encoded_batches),
            ]
        )

        plain_word_ids = pa.ListArray.from_arrays(
            np.append(0, np.flatnonzero(self.ends_word[ids]) + 1), ids
        )
        all_ids = pa.concat_arrays(
            [plain_word_ids, super().tokenise(texts.filter(~is_plain), per_call)]
        )
        return all_ids.take(np.argsort(np.argsort(~is_plain, kind="stable")))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if self.ends_word is None:
            return super().encode(texts)
        distinct_words, word_indices, word_offsets = split_words(texts)
        lowercased = pc.ascii_lower(distinct_words)
        pretokenised = pc.binary_join_element_wise(
            pc.ascii_rtrim(lowercased, PUNCTUATION),
            pc.ascii_ltrim(lowercased, LETTERS),
            " ",
        )
        is_plain = pc.match_substring_regex(
            lowercased, f"^[{LETTERS}]+[{PUNCTUATION}]*$"
        )
        distinct_parts, part_indices, part_offsets = split_words(
            pc.if_else(is_plain, pretokenised, distinct_words)
        )

        ids = self.look_up(distinct_parts).take(part_indices)
        ids = pa.ListArray.from_arrays(ids.offsets.take(part_offsets), ids.values).take(
            word_indices
        )
        return np.split(
            ids.values.to_numpy(), ids.offsets.to_numpy()[word_offsets[1:-1]]
        )
