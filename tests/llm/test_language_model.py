import random
import zlib
from collections import Counter
from math import exp, isfinite, log10

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.documents import (
    make_huge_text,
    make_edge_case_documents,
    make_random_text,
    write_documents,
)
from tidegauge.llm import language_model
from tidegauge.llm.language_model import (
    EXAMPLE,
    TEMPLATES,
    WORD,
    extract_token_features,
    document_likelihoods,
    binary_search_floor,
    merge_duplicate_examples,
    score_documents,
    train_language_model,
    build_word_tree,
)
from tidegauge.llm.tree_softmax import (
    NODE_MULTIPLIER,
    RESOLUTION,
    WEIGHT_DTYPE,
    fit_weights,
    build_tree,
    hash_features,
)


def reference_tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def reference_unigram_scores(training_texts, texts):
    counts = Counter(
        token for text in training_texts for token in reference_tokens(text)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for tokens in map(reference_tokens, texts):
        score = sum(log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
        yield len(tokens), sum(
            token in counts for token in tokens
        ), counts.total(), score


def assert_counts_are_exact(result, documents):
    held_out = [
        row["doc_id"] is not None and zlib.crc32(b"%d" % row["doc_id"]) % 5 == 1
        for row in documents
    ]
    texts = [row["text"] for row in documents]
    scores = reference_unigram_scores(
        [text for text, is_held_out in zip(texts, held_out) if not is_held_out], texts
    )
    expected = [
        (row["doc_id"], is_held_out, *score)
        for row, is_held_out, score in zip(documents, held_out, scores)
    ]
    for row, expected_row in zip(
        sorted(map(tuple, result), key=str), sorted(expected, key=str), strict=True
    ):
        assert row[:5] == expected_row[:5] and row[5] == pytest.approx(
            expected_row[5], rel=1e-10
        )
        assert isfinite(row[6]) and row[6] <= 0


def test_sample_corpus_counts_are_exact_and_held_out_scores_beat_unigram_baseline(
    spark, corpus_dir, corpus, monkeypatch
):
    monkeypatch.setattr(language_model, "SLICE_BYTES", 300_000)
    result = document_likelihoods(spark, corpus_dir).collect()
    assert_counts_are_exact(result, corpus)
    held_out = [row for row in result if row.held_out]
    assert (
        sum(row.score - row.base_score for row in held_out)
        / sum(row.n_tokens for row in held_out)
        > 0.2
    )


ALL_HELD_OUT = [
    {"doc_id": doc_id, "text": "a b"}
    for doc_id in range(20)
    if zlib.crc32(b"%d" % doc_id) % 5 == 1
]


@pytest.mark.parametrize(
    "rows",
    [
        [*make_edge_case_documents(), {"doc_id": 12, "text": make_huge_text()}],
        ALL_HELD_OUT,
        [],
    ],
    ids=["odd", "nothing-to-learn", "empty"],
)
def test_handles_edge_case_and_empty_tables(spark, tmp_path, rows):
    assert_counts_are_exact(
        document_likelihoods(spark, write_documents(tmp_path, rows)).collect(), rows
    )


def make_skip_gram_text(seed, n_phrases=100):
    """Generate synthetic text in which the first word of each phrase determines the word two positions later."""
    rng = random.Random(seed)
    return " ".join(
        f"open{n} filler{rng.randrange(150)} close{n}"
        for n in rng.choices(range(8), k=n_phrases)
    )


@pytest.fixture(scope="module")
def echo_model(spark):
    docs = spark.createDataFrame(
        [(make_skip_gram_text(seed),) for seed in range(600)], ["text"]
    ).coalesce(2)
    return train_language_model(docs)


def test_learns_skip_gram_features_and_reads_rare_word_counts_from_shards(
    spark, echo_model
):
    assert echo_model.classes.is_single.sum() == 16
    words = f"{make_skip_gram_text(-1000)} unseen".split()
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    texts += ["open1 filler5 close1", "open1 filler5 close2"]
    docs = spark.createDataFrame(list(enumerate(texts)), ["doc_id", "text"])
    rows = sorted(score_documents(docs, echo_model).collect())

    for row, (n_tokens, n_known, _, score) in zip(
        rows, reference_unigram_scores(map(make_skip_gram_text, range(600)), texts)
    ):
        assert (row.n_tokens, row.n_known, row.base_score) == (
            n_tokens,
            n_known,
            pytest.approx(score),
        )
    original, shuffled, matched, mismatched = rows
    assert (
        original.score > original.base_score + 100
        and shuffled.score < shuffled.base_score
    )
    assert matched.score > mismatched.score + 1


def make_reference_scorer(model):
    """Return a function that yields each token's log10 probability by traversing the trees one node at a time."""
    shards = {row.shard: row for row in model.shards.collect()}

    def score_leaf(tree, shard, leaf, history):
        weights = (
            np.frombuffer(shards[shard].weights, WEIGHT_DTYPE)
            if shard in shards
            else np.empty(0, WEIGHT_DTYPE)
        )
        features = [
            hashed.item() for hashed in hash_features(np.array([history]), TEMPLATES)
        ]
        node, probability = 0, 1.0
        for depth in range(tree.depth_of_leaf[leaf]):
            log_odds = tree.log_odds[node].item()
            branch = int(leaf >= tree.cut[node])
            for _, template, bits, bucket, value in weights[
                weights["depth"] == depth
            ].tolist():
                log_odds += value * (
                    bucket == (features[template] + node * NODE_MULTIPLIER) % 2**bits
                )
            probability /= 1 + exp((-log_odds if branch else log_odds) / RESOLUTION)
            node = tree.children[2 * node + branch].item()
        return log10(probability)

    def score_tokens(text, token_slice=slice(None)):
        tokens = extract_token_features(pa.array([text]), model.classes)
        for word_hash, class_id, is_single, history, shard in list(zip(*tokens[:5]))[
            token_slice
        ]:
            log_prob = score_leaf(model.classes.tree, shard, class_id, history)
            if not is_single:
                shard = model.classes.first_shard[-1] + class_id
                words = np.frombuffer(shards[shard].words, WORD)
                log_prob += score_leaf(
                    build_word_tree(words),
                    shard,
                    [*words["hash"], word_hash].index(word_hash),
                    history,
                )
            yield log_prob

    return score_tokens


def test_scores_match_reference(spark, echo_model):
    texts = [make_skip_gram_text(-1, 5), "close3 unseen Open2 filler9 close2", ""]
    scorer = make_reference_scorer(echo_model)
    docs = spark.createDataFrame(list(enumerate(texts)), ["doc_id", "text"])
    rows = sorted(score_documents(docs, echo_model).collect())
    assert [row.score for row in rows] == pytest.approx(
        [sum(scorer(text)) for text in texts], rel=1e-9
    )


def test_next_token_probabilities_sum_to_one(echo_model):
    vocab = {
        word for seed in range(600) for word in make_skip_gram_text(seed).split()
    } | {""}
    scorer = make_reference_scorer(echo_model)
    oov_words = [
        f"{stem}{n}!" for stem in ("", "close", "filler", "open") for n in range(500)
    ]
    oov_by_class = dict(
        zip(
            extract_token_features(pa.array(oov_words), echo_model.classes).classes[
                ::2
            ],
            oov_words,
        )
    )
    assert oov_by_class.keys() == set(np.flatnonzero(~echo_model.classes.is_single))

    probabilities = [
        10 ** next(scorer(f"open3 filler7 {word}", slice(2, 3)))
        for word in [*vocab, *oov_by_class.values()]
    ]
    assert 0.99 < sum(probabilities[: len(vocab)]) <= 1.00001
    assert sum(probabilities) == pytest.approx(1, abs=1e-9)


def test_scores_are_independent_of_partitioning_and_pass_count(
    spark, corpus_dir, monkeypatch
):
    # Small shards force the most frequent words' contexts to be split and their blocks to be processed in several batches.
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 2000)
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    scores = []
    for n_partitions, n_passes in ((1, 1), (32, 2)):
        repartitioned = docs.repartition(n_partitions)
        model = train_language_model(repartitioned.filter("doc_id % 5 = 1"))
        assert np.diff(model.classes.first_shard).max() > 1
        scores.append(
            [
                row.score
                for row in sorted(
                    score_documents(repartitioned, model, n_passes).collect()
                )
            ]
        )
    assert scores[0] == pytest.approx(scores[1], rel=1e-9)


def test_high_frequency_word_does_not_skew_shards(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 3000)
    texts = [
        " ".join(
            f"the {make_random_text(2, 1000 * seed + n, 3000)}" for n in range(200)
        )
        for seed in range(200)
    ]
    classes = train_language_model(
        spark.createDataFrame([(text,) for text in texts], ["text"])
    ).classes
    tokens = extract_token_features(pa.array(texts), classes)
    assert (
        np.bincount(tokens.class_shards).max() < 4500
        and np.bincount(tokens.classes[~tokens.is_single]).max() < 4500
    )


def test_context_distinguishes_words_in_large_vocabulary(spark):
    # Synthetic corpus in which each of 1,000 equally frequent question tokens has its own answer token.
    pairs = [f"ask{n:03} reply{n:03}" for n in range(1000)]
    texts = [
        (" ".join(random.Random(seed).sample(pairs, len(pairs))),)
        for seed in range(200)
    ]
    model = train_language_model(spark.createDataFrame(texts, ["text"]).coalesce(2))

    # Both texts in a pair contain the same words. The second swaps two alphabetically adjacent answers.
    eval_texts = [
        f"ask{n:03} reply{n + swap:03} x x x x ask{n + 1:03} reply{n + 1 - swap:03} x x x x"
        for n in range(0, 1000, 2)
        for swap in (0, 1)
    ]
    rows = sorted(
        score_documents(
            spark.createDataFrame(list(enumerate(eval_texts)), ["doc_id", "text"]),
            model,
        ).collect()
    )
    assert (
        np.mean(
            [
                correct.score > swapped.score + 0.3
                for correct, swapped in zip(rows[::2], rows[1::2])
            ]
        )
        > 0.95
    )


def test_large_example_counts_do_not_overflow():
    leaves = np.array([0, 1])
    histories = np.array([5, 9], np.uint64)
    counts = np.array([10**12, 10**12])
    weights = fit_weights(
        build_tree(counts + 0.5), leaves, histories, counts, [2**32 - 1]
    )
    assert sorted(weights["value"]) == [-2 * RESOLUTION, 2 * RESOLUTION]


def test_hash_tables_grow_with_distinct_example_count(spark):
    def count_buckets(vocab_size):
        model = train_language_model(
            spark.createDataFrame(
                [(make_random_text(20_000, 0, vocab_size),)] * 3, ["text"]
            )
        )
        weights = [
            np.frombuffer(row.weights, WEIGHT_DTYPE) for row in model.shards.collect()
        ]
        return sum(
            2 ** int(shard_weights["bits"].max(initial=0)) for shard_weights in weights
        )

    assert count_buckets(10) < 20_000 < count_buckets(2000)


@pytest.mark.parametrize("n_values", [1, 2, 3, 8, 97])
def test_binary_search_floor_matches_searchsorted(n_values):
    sorted_values = np.sort(np.random.default_rng(0).integers(5, 60, n_values))
    keys = np.arange(70)
    assert (
        binary_search_floor(sorted_values, keys).tolist()
        == (np.searchsorted(sorted_values, keys, "right") - 1).clip(0).tolist()
    )


@pytest.mark.parametrize("n_examples", [0, 1, 20_000])
def test_merge_duplicate_examples_sums_counts(n_examples):
    rows = np.random.default_rng(0).integers(1, 20, (n_examples, 4))
    expected = Counter()
    for shard, outcome, history, count in rows.tolist():
        expected[shard, outcome, history] += count
    merged, indices = merge_duplicate_examples(
        np.array(list(map(tuple, rows[:, 1:])), EXAMPLE["word"]), rows[:, 0].copy()
    )
    actual = [
        ((shard, *example[:2]), example[2])
        for shard, example in zip(rows[indices, 0].tolist(), merged.tolist())
    ]
    assert sorted(actual) == sorted(expected.items())


def test_token_features_are_independent_of_batching(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 100)
    texts = [
        "",
        "the",
        "the the the a",
        "",
        "",
        "a the",
        *(f"the {make_random_text(3, seed)} the" for seed in range(400)),
    ]
    classes = train_language_model(
        spark.createDataFrame([(text,) for text in texts], ["text"])
    ).classes
    batched = extract_token_features(pa.array(texts), classes)
    per_text = [extract_token_features(pa.array([text]), classes) for text in texts]
    assert all(
        np.array_equal(batched_field, np.concatenate(parts))
        for batched_field, *parts in zip(batched[:5], *per_text)
    )
