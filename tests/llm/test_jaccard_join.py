import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.documents import (
    make_huge_text,
    make_edge_case_documents,
    make_random_text,
    write_documents,
)
from tests.llm.plain_links import reference_components
from tidegauge.llm import jaccard_join
from tidegauge.llm.components import connected_components
from tidegauge.llm.jaccard_join import (
    link_similar_texts,
    near_duplicate_texts,
    select_candidate_signatures,
    compute_signatures,
)


def reference_jaccard_join(documents, width=5, percent=75):
    shingle_sets = []
    for document in documents:
        words = (document["text"] or "").encode().lower().split()
        shingle_sets.append(
            {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)}
            - {()}
        )

    def are_linked(i, j):
        min_size, max_size = sorted([len(shingle_sets[i]), len(shingle_sets[j])])
        overlap = (
            len(shingle_sets[i] & shingle_sets[j])
            if 100 * min_size >= percent * max_size
            else 0
        )
        return overlap > 0 and 100 * overlap >= percent * (
            min_size + max_size - overlap
        )

    ids = [document["doc_id"] for document in documents]
    return Counter(
        (None,) * 4 if doc_id is None else (doc_id, len(shingles), component, n_links)
        for doc_id, shingles, (n_links, component) in zip(
            ids, shingle_sets, reference_components(ids, are_linked)
        )
    )


def without_link_counts(rows):
    return Counter(row[:3] for row in rows.elements())


def test_sample_corpus(spark, corpus_dir, corpus):
    expected = reference_jaccard_join(corpus)
    assert Counter(
        map(tuple, near_duplicate_texts(spark, corpus_dir).collect())
    ) == without_link_counts(expected)
    with_link_counts = link_similar_texts(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"), count_links=True
    )
    assert Counter(map(tuple, with_link_counts.collect())) == expected


THRESHOLD_BOUNDARY_DOCS = [
    {"doc_id": 20, "text": make_random_text(304, seed=8)},
    {"doc_id": 21, "text": make_random_text(229, seed=8)},
    {"doc_id": 22, "text": make_random_text(304, seed=9)},
    {"doc_id": 23, "text": make_random_text(228, seed=9)},
    {"doc_id": 24, "text": make_random_text(50_000, seed=5)},
    {"doc_id": 25, "text": make_huge_text()},
    {"doc_id": 26, "text": f"{make_huge_text()} and then some"},
]


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_documents() + THRESHOLD_BOUNDARY_DOCS, []],
    ids=["odd", "empty"],
)
def test_edge_cases_and_empty_input(spark, tmp_path, rows):
    result = near_duplicate_texts(spark, write_documents(tmp_path, rows)).collect()
    assert Counter(map(tuple, result)) == without_link_counts(
        reference_jaccard_join(rows)
    )


@pytest.mark.parametrize(
    ("width", "percent", "first_band"), [(5, 75, jaccard_join.FIRST_BAND), (1, 50, 1)]
)
def test_large_clusters_and_boilerplate_across_many_tiles(
    spark, monkeypatch, width, percent, first_band
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 16)
    monkeypatch.setattr(jaccard_join, "CROWD", 8)
    monkeypatch.setattr(jaccard_join, "SLAB_SHINGLES", 50)
    monkeypatch.setattr(jaccard_join, "FIRST_BAND", first_band)
    rng = random.Random(width)

    def perturb_text(text, rate):
        return " ".join(
            word if rng.random() > rate else rng.choice(["", "x", "y z"])
            for word in text.split()
        )

    texts = [
        perturb_text(make_random_text(130, seed=0), rng.uniform(0, 0.05))
        for _ in range(150)
    ]
    texts += [
        f"{make_random_text(40, seed=1)} {make_random_text(rng.randrange(12), seed)}"
        for seed in range(10, 110)
    ]
    texts += [
        perturb_text(make_random_text(3 + seed // 4 * 6, 1000 + seed // 4), 0.015)
        for seed in range(200)
    ]
    texts += [
        make_random_text(rng.randint(1, 8), seed, n_types=12) for seed in range(200)
    ]
    ids = rng.sample(range(10_000), len(texts))
    documents = [{"doc_id": doc_id, "text": text} for doc_id, text in zip(ids, texts)]
    docs = spark.createDataFrame(documents)
    expected = reference_jaccard_join(documents, width, percent)
    assert (
        Counter(
            map(
                tuple,
                link_similar_texts(docs, width, percent, count_links=True).collect(),
            )
        )
        == expected
    )
    assert Counter(
        map(tuple, link_similar_texts(docs, width, percent).collect())
    ) == without_link_counts(expected)


def test_tile_assignments_scale_linearly_with_near_duplicates(spark, monkeypatch):
    verify_tiles = jaccard_join.verify_tiles
    assignment_counts = Counter()

    def count_and_verify(tile_assignments, *args):
        assignment_counts[n_duplicates] += tile_assignments.count()
        return verify_tiles(tile_assignments, *args)

    def make_near_duplicate(seed):
        words = make_random_text(300, seed=0).split()
        rng = random.Random(seed)
        for i in rng.sample(range(300), 3):
            words[i] = f"edit{seed}"
        return " ".join(words)

    monkeypatch.setattr(jaccard_join, "verify_tiles", count_and_verify)
    for n_duplicates in (1000, 4000):
        docs = spark.createDataFrame(
            [(seed, make_near_duplicate(seed)) for seed in range(n_duplicates)],
            ["doc_id", "text"],
        )
        assert link_similar_texts(docs).groupBy("component_id").count().collect() == [
            (0, n_duplicates)
        ]
    assert (
        assignment_counts[4000] < 4.5 * assignment_counts[1000]
        and assignment_counts[4000] < 2.5 * 4000
    )


def test_similar_pairs_share_a_candidate_signature_regardless_of_frequencies():
    rng = np.random.default_rng(0)
    for n_union in list(range(1, 700)) * 3:
        union = rng.integers(1, 2**64, n_union, np.uint64)
        n_left_only = rng.integers(n_union // 4 + 1)
        left = union[: n_union - n_union // 4 + n_left_only]
        right = union[n_left_only:]
        signature_batch = compute_signatures([left, right], 75, n_buckets=1000)
        _, inverse, pair_counts = np.unique(
            signature_batch.signatures, return_inverse=True, return_counts=True
        )
        background_counts = signature_batch.signatures % rng.integers(1, 5)
        candidates = select_candidate_signatures(
            signature_batch, pair_counts[inverse] + background_counts
        )
        assert set(candidates[0][0]) & set(candidates[1][0])


def test_connected_components_on_long_chain_and_large_star(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (7, 7),
        (9000, None),
        (1000, 5000),
    ]
    components = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(1001, 3000), 5000], 1000
    )
    assert sorted(map(tuple, components)) == sorted(expected.items())
