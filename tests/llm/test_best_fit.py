import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.documents import (
    make_huge_text,
    make_edge_case_documents,
    make_random_text,
    write_documents,
)
from tidegauge.llm.best_fit import (
    assemble_sequences,
    bin_pack_documents,
    bin_packed_pieces,
)
from tidegauge.llm.configuration_lp import (
    RATES,
    best_fit_decreasing,
    solve_unbounded_knapsack,
    plan_packing,
    solve_relaxation,
)
from tidegauge.llm.word_encoder import LETTERS, PUNCTUATION, WordEncoder

TOKENIZER_FILE = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def reference_token_ids(texts):
    tokenizer = Tokenizer.from_file(TOKENIZER_FILE)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]


def validate_and_count_sequences(result, documents, capacity=4096):
    """Assert that the pieces match the reference and are packed contiguously, then return the sequence count."""
    expected = Counter(
        (
            row["doc_id"],
            start // capacity,
            start,
            len(piece := ids[start:][:capacity]),
            zlib.crc32(piece),
        )
        for row, ids in zip(
            documents, reference_token_ids([row["text"] for row in documents])
        )
        for start in range(0, len(ids), capacity)
    )
    assert Counter(tuple(row[:5]) for row in result) == expected
    seq_lengths = defaultdict(int)
    for row in sorted(result, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert max(seq_lengths.values(), default=0) <= capacity and sorted(
        seq_lengths
    ) == list(range(len(seq_lengths)))
    return len(seq_lengths)


def test_sample_corpus_wastes_at_most_one_sequence(spark, corpus_dir, corpus):
    result = bin_packed_pieces(spark, corpus_dir).collect()
    assert (
        validate_and_count_sequences(result, corpus)
        <= ceil(sum(row.length for row in result) / 4096) + 1
    )


CAPACITY_BOUNDARY_DOCS = [
    {"doc_id": 20 + n, "text": "a " * n_words}
    for n, n_words in enumerate([4094, 4095, 4096, 8191])
]


@pytest.mark.parametrize(
    "rows",
    [
        [
            *make_edge_case_documents(),
            *CAPACITY_BOUNDARY_DOCS,
            {"doc_id": 12, "text": make_huge_text()},
        ],
        [],
    ],
    ids=["odd", "empty"],
)
def test_edge_cases_and_empty_input(spark, tmp_path, rows):
    validate_and_count_sequences(
        bin_packed_pieces(spark, write_documents(tmp_path, rows)).collect(), rows
    )


def test_assembled_sequences_contain_each_document_once_with_skewed_lengths(spark):
    texts = [
        make_random_text(n % 9, n, n_types=9) if n % 3 else "same old text"
        for n in range(900)
    ]
    docs = spark.createDataFrame(
        list(enumerate(texts)), ["doc_id", "text"]
    ).repartition(7)
    actual = Counter()
    for row in assemble_sequences(
        bin_pack_documents(docs, TOKENIZER_FILE, capacity=32)
    ).collect():
        assert len(row.token_ids) == 4 * sum(row.lengths) <= 4 * 32
        actual.update(
            map(
                tuple,
                np.split(
                    np.frombuffer(row.token_ids, "<u4"), np.cumsum(row.lengths)[:-1]
                ),
            )
        )
    assert actual == Counter(map(tuple, reference_token_ids(texts)))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_ids(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(0)
    symbols = [
        *LETTERS,
        *PUNCTUATION,
        *"AZÉİ'-_07\u0301\u00a0😀",
        *" " * 20,
        "\n",
        "'s",
    ]
    symbols += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choices(symbols, k=rng.randrange(60))) for _ in range(3000)]
    encoder = WordEncoder(path.read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(str(path))
    assert (encoder.ends_word is not None) == name.startswith("word")
    actual = [
        ids.tolist()
        for batch in (texts[:1500], texts[1500:])
        for ids in encoder.encode(pa.array(batch))
    ]
    assert actual == [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_knapsack_matches_recursive_reference():
    prices = np.where(
        np.arange(61) % 4 == 3,
        np.random.default_rng(0).random(61) * np.arange(61),
        -np.inf,
    )
    best = cache(
        lambda capacity: max(
            [
                0,
                *(
                    prices[size] + best(capacity - size)
                    for size in range(1, capacity + 1)
                ),
            ]
        )
    )
    assert solve_unbounded_knapsack(prices) == pytest.approx(
        [best(capacity) for capacity in range(61)]
    )


def brute_force_min_sequences(lengths, capacity):
    """Return the minimum number of sequences by trying every assignment of pieces to sequences."""

    @cache
    def search(i, free_space):
        if i == len(lengths):
            return len(free_space)
        choices = [
            (*free_space[:n], free - lengths[i], *free_space[n + 1 :])
            for n, free in enumerate((*free_space, capacity))
        ]
        return min(
            search(i + 1, tuple(sorted(choice)))
            for choice in choices
            if min(choice) >= 0
        )

    return search(0, ())


def test_small_plans_are_exact_covers_within_one_sequence_of_optimal():
    rng = np.random.default_rng(0)
    optimality_gaps = []
    for _ in range(150):
        lengths = rng.integers(1, 21, rng.integers(1, 11)).tolist()
        plan = plan_packing(np.bincount(lengths, minlength=21))
        assert sorted(
            length for pieces in plan.elements() for length in pieces
        ) == sorted(lengths)
        assert max(map(sum, plan)) <= 20
        optimality_gaps.append(plan.total() - brute_force_min_sequences(lengths, 20))
    assert max(optimality_gaps) <= 1 and np.mean(optimality_gaps) < 0.05


def test_lp_plan_outperforms_best_fit_without_short_pieces():
    histogram = np.bincount(
        np.random.default_rng(0).integers(225, 475, 20_000), minlength=1025
    )
    assert plan_packing(histogram).total() < 0.97 * len(best_fit_decreasing(histogram))


def test_trillion_piece_plan_is_compact_and_covers_all_pieces_exactly():
    histogram = np.append(
        0, np.random.default_rng(0).integers(1, 10**11, 256) // np.arange(1, 257)
    )
    assert len(solve_relaxation(histogram, RATES[0])) <= 5 * 256
    covered = Counter()
    for pieces, n_sequences in (plan := plan_packing(histogram)).items():
        for length in pieces:
            covered[length] += n_sequences
    assert covered == Counter(dict(enumerate(histogram.tolist())))
    assert plan.total() < 1.001 * (histogram @ np.arange(257)) / 256
