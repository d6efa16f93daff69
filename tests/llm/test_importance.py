import re
import zlib
from collections import Counter
from hashlib import sha256
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.documents import (
    make_huge_text,
    make_edge_case_documents,
    make_random_text,
    write_documents,
)
from tidegauge.llm.importance import (
    benchmark_like_sample,
    sample_by_importance,
    resample_documents,
)
from tidegauge.llm.prefix_crc import compute_prefix_crcs, shift_crcs, build_shift_tables


def reference_importance_sample(
    documents, targets, percent=25, min_words=20, max_words=2, n_buckets=10_000, seed=7
):
    def extract_features(text):
        words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        ngrams = (
            words[i : i + n]
            for n in range(1, max_words + 1)
            for i in range(len(words) - n + 1)
        )
        return len(words), Counter(
            zlib.crc32(b" ".join(ngram)) % n_buckets for ngram in ngrams
        )

    features = [extract_features(row["text"]) for row in documents]
    corpus_counts = Counter()
    target_counts = Counter()
    for _, buckets in features:
        corpus_counts.update(buckets)
    for text in targets:
        target_counts.update(extract_features(text)[1])
    corpus_total = corpus_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets

    def log_ratio(bucket):
        return floor(
            1000
            * log(
                (target_counts[bucket] + 1)
                * corpus_total
                / ((corpus_counts[bucket] + 1) * target_total)
            )
        )

    rows = []
    for row, (n_words, buckets) in zip(documents, features):
        weight = sum(log_ratio(bucket) * n for bucket, n in buckets.items()) // max(
            buckets.total(), 1
        )
        doc_key = "" if row["doc_id"] is None else row["doc_id"]
        uniform = (
            int(sha256(f"{seed}:{doc_key}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        rows.append(
            [
                row["doc_id"],
                buckets.total(),
                weight,
                weight + floor(-1000 * log(-log(uniform))),
                None,
                n_words,
            ]
        )

    eligible = sorted(
        (row for row in rows if row[5] >= min_words),
        key=lambda row: (-row[3], row[0] is None, row[0]),
    )
    for rank, row in enumerate(eligible[: len(eligible) * percent // 100], 1):
        row[4] = rank
    return Counter(map(tuple, rows))


def test_substring_crc_is_derived_from_two_prefix_crcs():
    rng = np.random.default_rng(0)
    tables = build_shift_tables()
    data = rng.integers(0, 256, 2**24 + 700, np.uint8)
    starts = np.array(
        [0, 0, 3, 255, 256, 1, 600, 5, len(data), *rng.integers(0, 10**5, 200)]
    )
    ends = np.array(
        [
            0,
            1,
            3,
            256,
            512,
            257,
            70_000,
            len(data),
            len(data),
            *starts[9:] + np.arange(200) ** 2,
        ]
    )
    start_crcs = compute_prefix_crcs(tables, data, starts)
    end_crcs = compute_prefix_crcs(tables, data, ends)
    assert end_crcs.tolist() == [zlib.crc32(data[:end]) for end in ends]
    substring_crcs = end_crcs ^ shift_crcs(tables, start_crcs, ends - starts)
    assert substring_crcs.tolist() == [
        zlib.crc32(data[start:end]) for start, end in zip(starts, ends)
    ]


def test_sample_corpus(spark, corpus_dir, corpus):
    targets = pq.read_table(f"{corpus_dir}/benchmark.parquet")["text"].to_pylist()
    assert Counter(
        map(tuple, benchmark_like_sample(spark, corpus_dir).collect())
    ) == reference_importance_sample(corpus, targets)


@pytest.mark.parametrize(
    ("rows", "targets"),
    [
        (
            [*make_edge_case_documents(), {"doc_id": 12, "text": make_huge_text()}],
            [None, "", make_random_text(30, seed=1), "éa b"],
        ),
        (make_edge_case_documents()[:3], ["one"]),
        (make_edge_case_documents(), []),
        ([], ["one"]),
    ],
    ids=["odd", "no-words", "no-target", "empty"],
)
def test_edge_cases_and_empty_input(spark, tmp_path, rows, targets):
    pq.write_table(
        pa.table({"text": pa.array(targets, pa.string())}),
        tmp_path / "benchmark.parquet",
    )
    result = benchmark_like_sample(spark, write_documents(tmp_path, rows)).collect()
    assert Counter(map(tuple, result)) == reference_importance_sample(rows, targets)


def test_sampling_with_trigrams_and_ties_prefers_target_like_documents(spark):
    rows = [
        {
            "doc_id": n // 2,
            "text": make_random_text(30, n // 2, n_types=40 if n < 100 else 5000),
        }
        for n in range(400)
    ]
    targets = [make_random_text(500, seed, n_types=40) for seed in range(20)]
    docs = spark.createDataFrame(rows)
    target_docs = spark.createDataFrame([(text,) for text in targets], ["text"])
    options = {
        "percent": 10,
        "min_words": 1,
        "max_words": 3,
        "n_buckets": 50_000,
        "seed": 1,
    }
    columns = ["doc_id", "n_features", "weight", "score", "rank", "n_words"]
    scored = sample_by_importance(docs, target_docs, **options).select(*columns)
    assert Counter(map(tuple, scored.collect())) == reference_importance_sample(
        rows, targets, **options
    )

    sampled = resample_documents(docs, target_docs, **options).collect()
    assert len(sampled) == 40 and all(row.asDict() in rows for row in sampled)
    assert sum(row.doc_id < 50 for row in sampled) > 20
