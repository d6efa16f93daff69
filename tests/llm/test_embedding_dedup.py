from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.plain_links import reference_components
from tidegauge.llm import embedding_dedup
from tidegauge.llm.embedding_dedup import (
    link_similar_vectors,
    near_duplicate_vectors,
    filter_candidate_leaves,
)


def rotate_to_cosine(vectors, cosine, rng):
    """Rotate each unit vector in a random direction so that it has the given cosine similarity to the original."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def test_high_recall_at_threshold_and_no_links_below_it(spark):
    rng = np.random.default_rng(0)
    originals = rng.standard_normal((1500, 64))
    originals /= np.linalg.norm(originals, axis=1, keepdims=True)
    just_above = rotate_to_cosine(originals[:1000], 0.90001, rng)
    just_below = rotate_to_cosine(originals[1000:], 0.89999, rng)
    vectors = np.vstack([originals, 3 * just_above, just_below])
    table = pa.table({"vec_id": np.arange(3000), "embedding": list(vectors)})
    rows = sorted(
        link_similar_vectors(spark.createDataFrame(table), leaf_size=128).collect()
    )

    assert all(row.n_links == 0 and row.kept for row in rows[1000:1500] + rows[2500:])
    assert all(
        row.n_links <= 1 and row.component_id == row.vec_id - 1500 * row.n_links
        for row in rows[1500:2500]
    )
    assert (
        sum(row.n_links for row in rows[:1000])
        == sum(row.n_links for row in rows[1500:2500])
        >= 985
    )


def test_dense_cluster_link_counts_are_exact_across_tiles(
    spark, corpus_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 100)
    rng = np.random.default_rng(1)
    originals = np.array(
        pq.read_table(f"{corpus_dir}/embeddings.parquet")["embedding"]
        .drop_null()
        .to_pylist()
    )
    cluster = rotate_to_cosine(
        np.repeat(originals[:1], len(originals) // 2, axis=0), 0.995, rng
    )
    vectors = np.vstack(
        [originals, cluster, cluster[:20], rotate_to_cosine(originals[1:40], 0.99, rng)]
    ).astype(np.float32)
    ids = rng.permutation(len(vectors)).tolist()
    pq.write_table(
        pa.table({"vec_id": ids, "embedding": list(vectors)}),
        tmp_path / "embeddings.parquet",
    )

    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    is_similar = unit_vectors @ unit_vectors.T >= 0.9
    links = reference_components(ids, lambda i, j: is_similar[i, j])
    expected = [
        (vec_id, n_links, component, vec_id == component)
        for vec_id, (n_links, component) in zip(ids, links)
    ]
    assert sorted(
        map(tuple, near_duplicate_vectors(spark, str(tmp_path)).collect())
    ) == sorted(expected)


def test_skewed_leaf_points_are_compared_once_across_trees(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 50)
    rows = [
        (point, [leaf for leaf in range(30) if (point + leaf) % 7])
        for point in range(200)
    ] + [(200, [])]
    replicated = embedding_dedup.replicate_skewed_leaf_points(
        spark.createDataFrame(rows, "point long, crowded array<long>")
    )
    assert dict(replicated.groupBy("point").count().collect()) == dict.fromkeys(
        range(200), 4
    )


def test_anisotropic_vectors_split_evenly_with_high_recall(spark, written_plans):
    written_plans.clear()
    rng = np.random.default_rng(2)
    # These vectors have a pairwise cosine similarity of about 0.7.
    originals = rotate_to_cosine(np.repeat(np.eye(1, 64), 3000, axis=0), 0.7**0.5, rng)
    vectors = np.vstack([originals, rotate_to_cosine(originals[:1000], 0.901, rng)])
    embeddings = spark.createDataFrame(
        pa.table({"vec_id": np.arange(4000), "embedding": list(vectors)})
    )
    total_links = sum(
        row.n_links for row in link_similar_vectors(embeddings, leaf_size=128).collect()
    )
    assert (
        0.97 <= total_links / ((vectors @ vectors.T >= 0.9).sum() - len(vectors)) <= 1
    )

    (paths_dir,) = [
        output_dir for output_dir in written_plans if output_dir.endswith("/paths")
    ]
    assert (
        spark.read.parquet(paths_dir)
        .groupBy("tree", "node")
        .count()
        .agg({"count": "max"})
        .first()[0]
        < 512
    )


def test_comparisons_scale_subquadratically_for_anisotropic_vectors(spark):
    def count_comparisons(n_vectors):
        vectors = rotate_to_cosine(
            np.repeat(np.eye(1, 64), n_vectors, axis=0),
            0.7**0.5,
            np.random.default_rng(3),
        )
        ids = np.arange(n_vectors)
        points = spark.createDataFrame(
            pa.table({"point": ids, "fingerprint": ids, "vector": list(vectors)})
        )
        forest = embedding_dedup.build_lsh_forest(
            points, min_cosine=0.9, recall=0.99, leaf_size=64, spare_levels=4, seed=0
        )
        sizes = (
            forest.select(F.inline("leaves"))
            .groupBy("leaf")
            .count()
            .toArrow()["count"]
            .to_numpy()
        )
        assert sizes.max() <= 64
        return (sizes * (sizes - 1)).sum()

    # An all-pairs search would need 16x the comparisons for 4x the vectors.
    assert count_comparisons(8000) < 9 * count_comparisons(2000)


def test_prefilter_keeps_only_candidate_and_skewed_leaves(spark):
    rows = [
        (1, [127, 0], [(10, 1), (11, 1)]),
        (2, [127, 62], [(10, 1), (12, 1)]),
        (3, [0, 127], [(10, 1), (11, 1)]),
        (4, [-127, 0], [(10, 1), (13, 2)]),
    ]
    schema = (
        "point long, code array<byte>, leaves array<struct<leaf: long, n_blocks: long>>"
    )
    candidates = filter_candidate_leaves(
        spark.createDataFrame(rows, schema), min_cosine=0.9
    )
    assert dict(candidates.select("point", "leaves.leaf").collect()) == {
        1: [10],
        2: [10],
        4: [13],
    }


def test_quantization_error_does_not_drop_links(spark):
    # The cosine similarity is 0.902, but falls to 0.899 when the small components are rounded to zero.
    small_components = [0.49] * 2500
    rows = [(1, [127.0, 0.0, *small_components]), (2, [127.0, 62.0, *small_components])]
    linked = link_similar_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
        recall=0.9999,
    )
    assert sorted(map(tuple, linked.collect())) == [(1, 1, 1, True), (2, 1, 1, False)]


INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]
EDGE_CASES = [
    *(
        ((vec_id, vector), (vec_id, 0, vec_id, True))
        for vec_id, vector in enumerate(INVALID_VECTORS * 2, 100)
    ),
    ((3, [1.0, 0.0]), (3, 3, 1, False)),
    ((3, [1.0, 0.0]), (3, 3, 1, False)),
    ((2, [1e300, 1e298]), (2, 3, 1, False)),
    ((1, [1e-300, 0.0]), (1, 3, 1, True)),
    ((None, [1.0, 0.0]), (None, 0, None, True)),
    ((4, [1.0, 0.0, 0.0]), (4, 0, 4, True)),
    ((2, [-1.0, 0.0]), (2, 1, 1, False)),
    ((5, [-2.0, 0.0]), (5, 1, 1, False)),
]


@pytest.mark.parametrize("cases", [EDGE_CASES, []], ids=["odd", "empty"])
def test_edge_cases_and_empty_input(spark, cases):
    schema = (
        "vec_id long, embedding array<double>, id string, kept string, leaves string"
    )
    vectors = spark.createDataFrame([(*row, "a", "b", "c") for row, _ in cases], schema)
    assert Counter(map(tuple, link_similar_vectors(vectors).collect())) == Counter(
        expected for _, expected in cases
    )
