from collections import Counter, defaultdict
from math import log2

import numpy as np
import pytest

from tests.llm.documents import (
    make_huge_text,
    make_edge_case_documents,
    write_documents,
)
from tidegauge.llm import language_id
from tidegauge.llm.language_id import (
    MAX_CONTEXT,
    compute_node_code_lengths,
    document_languages,
    build_frequent_node_lookup,
    identify_languages,
    train_context_trees,
)

# Synthetic training sentences.
TRAINING = [
    ("en", "the cat sat on the mat, and then the other cat sat there"),
    ("en", "that is the thing"),
    ("de", "die Katze saß auf der Matte, und dann saß die andere dort"),
    (None, "zzz"),
    ("fr", None),
    ("fr", ""),
]


def iter_byte_contexts(text):
    padded = b" " * MAX_CONTEXT + text.encode()
    for pos in range(MAX_CONTEXT, len(padded)):
        yield [
            padded[pos - length : pos] for length in range(MAX_CONTEXT, -1, -1)
        ], padded[pos]


def reference_code_length(training_texts, text):
    """Return the code length of the text in bits, using byte-level PPM (escape method C with exclusion)."""
    next_byte_counts = defaultdict(Counter)
    for training_text in training_texts:
        for contexts, byte in iter_byte_contexts(training_text):
            for context in contexts:
                next_byte_counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_byte_contexts(text):
        excluded = set()
        for counts in (
            next_byte_counts[context]
            for context in contexts
            if context in next_byte_counts
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= log2(counts.get(byte, len(counts)) / total)
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize(
    "max_shared_bytes", [0, 500, 2**20], ids=["all-joined", "some-joined", "all-shared"]
)
def test_code_lengths_match_reference(spark, monkeypatch, max_shared_bytes):
    monkeypatch.setattr(language_id, "SLICE_BYTES", 20)
    monkeypatch.setattr(language_id, "SHARD_NODES", 10)
    trees = train_context_trees(
        spark.createDataFrame(TRAINING, ["lang", "text"]).coalesce(1)
    )
    assert trees.languages == ["de", "en"] and trees.n_shards > 5

    texts = ["the other thing sat", "a", "die Matte saß dort", "Ωμέγα then", "und the"]
    docs = spark.createDataFrame(list(enumerate(texts)), ["doc_id", "text"]).coalesce(1)
    for row, text in zip(
        sorted(identify_languages(docs, trees, max_shared_bytes).collect()),
        texts,
        strict=True,
    ):
        bits = {
            lang: reference_code_length(
                [sample for label, sample in TRAINING if label == lang], text
            )
            for lang in ("de", "en")
        }
        assert row.lang_pred == min(
            bits, key=bits.get
        ) and row.code_bits == pytest.approx(min(bits.values()))
        assert row.score == pytest.approx(
            2**-row.code_bits / sum(2**-length for length in bits.values())
        )


def test_rare_contexts_in_large_corpus_match_reference(spark):
    # Synthetic training sentences.
    rare_text = "quiz the jumpy fox"
    training_texts = ["the cat sat on the mat " * 40_000, rare_text]
    trees = train_context_trees(
        spark.createDataFrame(
            [("en", text) for text in training_texts], ["lang", "text"]
        )
    )
    (row,) = identify_languages(
        spark.createDataFrame([(1, rare_text)], ["doc_id", "text"]), trees
    ).collect()
    assert row.code_bits == pytest.approx(
        reference_code_length(training_texts, rare_text)
    )


def test_lookup_size_is_bounded_and_probabilities_sum_to_one(spark, corpus_dir):
    trees = train_context_trees(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    assert (
        20_000
        < sum(part.nbytes for part in build_frequent_node_lookup(trees, 100_000))
        <= 100_000
        < trees.seen.count() * 8
    )

    contexts = [
        int.from_bytes(b"\x01" + context)
        for context in (b" the", b"tion", b"qqqq", b"xx e")
    ]
    nodes = spark.createDataFrame(
        [(context << 8 | byte,) for context in contexts for byte in range(256)],
        "node long",
    )
    bits = np.array(
        [row.bits for row in sorted(compute_node_code_lengths(nodes, trees).collect())]
    )
    assert np.exp2(-bits).reshape(len(contexts), 256, -1).sum(axis=1) == pytest.approx(
        1
    )


def test_held_out_accuracy(spark, corpus_dir, corpus):
    lang_by_doc_id = {document["doc_id"]: document["lang"] for document in corpus}
    held_out = [
        row
        for row in document_languages(spark, corpus_dir).collect()
        if row.held_out and lang_by_doc_id[row.doc_id]
    ]
    assert len(held_out) > len(corpus) / 4
    assert (
        np.mean([row.lang_pred == lang_by_doc_id[row.doc_id] for row in held_out])
        >= 0.95
    )


UNLABELLED = [{"doc_id": 1, "text": "words"}]
EDGE_CASE_DOCS = [
    *make_edge_case_documents(),
    {"doc_id": 12, "text": "1 + 2²"},
    {"doc_id": 13, "text": make_huge_text(), "lang": "en"},
]


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_DOCS, UNLABELLED, []], ids=["odd", "unlabelled", "empty"]
)
def test_handles_edge_case_unlabelled_and_empty_tables(spark, tmp_path, rows):
    result = document_languages(spark, write_documents(tmp_path, rows)).collect()
    expected = [
        (row["doc_id"], rows != UNLABELLED and any(map(str.isalpha, row["text"] or "")))
        for row in rows
    ]
    assert Counter((row.doc_id, row.lang_pred != "und") for row in result) == Counter(
        expected
    )
    assert all(0 <= row.score <= 1 and row.held_out is not None for row in result)


def test_language_ties_are_broken_alphabetically(spark):
    docs = spark.createDataFrame(
        [(1, "same", "b"), (2, "same", "a")], ["doc_id", "text", "lang"]
    )
    result = identify_languages(docs, train_context_trees(docs)).collect()
    assert {(row.lang_pred, row.score) for row in result} == {("a", 0.5)}
