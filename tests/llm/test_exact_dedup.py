from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.documents import (
    make_huge_text,
    make_edge_case_documents,
    make_random_text,
    write_documents,
)
from tidegauge.llm.exact_dedup import (
    EQUAL_TEXT_GROUPS_SQL,
    exact_duplicates,
    mark_exact_duplicates,
    merge_filters,
    build_partial_filters,
)


def assert_equals_sql(spark, input_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{input_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(EQUAL_TEXT_GROUPS_SQL).fetchall()
    assert Counter(map(tuple, exact_duplicates(spark, input_dir).collect())) == Counter(
        expected
    )


def test_sample_corpus(spark, corpus_dir):
    assert_equals_sql(spark, corpus_dir)


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_edge_cases_and_empty_input(spark, tmp_path, rows):
    assert_equals_sql(spark, write_documents(tmp_path, rows))


def test_overwrites_conflicting_columns_and_preserves_others(spark):
    rows = [(1, "a", "x", "y", "z"), (2, "a", "x", "y", "z")]
    marked = mark_exact_duplicates(
        spark.createDataFrame(rows, ["doc_id", "text", "KEPT", "row", "a.b"])
    )
    assert marked.columns == [
        "doc_id",
        "text",
        "row",
        "a.b",
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    ]
    expected = [(1, "a", "y", "z", 2, 2, False), (2, "a", "y", "z", 2, 2, True)]
    assert sorted(row[:7] for row in marked.collect()) == expected


@pytest.mark.parametrize(
    "max_filter_bytes", [2**20, 4096], ids=["one-shard", "thirty-shards"]
)
def test_hot_key_is_salted_and_filter_sharding_preserves_results(
    spark, max_filter_bytes
):
    text = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    docs = spark.range(60_000, numPartitions=6).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    marked = mark_exact_duplicates(docs, max_filter_bytes=max_filter_bytes)

    groups = marked.groupBy("group_size").agg(
        F.count("*"), F.count_if("kept"), F.max("keep_id")
    )
    assert sorted(map(tuple, groups.collect())) == [
        (1, 40_000, 40_000, 59_999),
        (20_000, 20_000, 1, 59_997),
    ]

    candidates = spark.read.parquet(
        *[path for path in marked.inputFiles() if "/suspects/" in path]
    )
    assert 20_000 <= candidates.count() <= 20_600
    assert (
        candidates.groupBy("text_sha256", "salt").count().agg(F.max("count")).first()[0]
        <= 3334
    )


def test_distinguishes_huge_texts_differing_in_last_byte(spark, tmp_path):
    text = make_huge_text()
    rows = [
        {"doc_id": doc_id, "text": text + suffix} for doc_id, suffix in enumerate("aba")
    ]
    marked = exact_duplicates(spark, write_documents(tmp_path, rows))
    assert sorted(row[:4] for row in marked.collect()) == [
        (0, 2, 2, False),
        (1, 1, 1, True),
        (2, 2, 2, True),
    ]


def test_sharded_filter_matches_unsharded_on_edge_cases(spark, tmp_path):
    rows = make_edge_case_documents() + [
        {"doc_id": 100 + seed, "text": make_random_text(3, seed % 4500)}
        for seed in range(5000)
    ]
    docs = spark.read.parquet(
        f"{write_documents(tmp_path, rows)}/documents.parquet"
    ).repartition(5)
    unsharded = mark_exact_duplicates(docs)
    sharded = mark_exact_duplicates(docs, max_filter_bytes=4096)
    assert sharded.dtypes == unsharded.dtypes and Counter(sharded.collect()) == Counter(
        unsharded.collect()
    )
    assert_equals_sql(spark, tmp_path)


@pytest.mark.parametrize("n_rows", [40_000, 640_000])
def test_false_positive_rate_does_not_grow_with_table_size(spark, n_rows):
    docs = spark.range(n_rows).select(
        F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")
    )
    marked = mark_exact_duplicates(docs, max_filter_bytes=2**18)
    candidates = spark.read.parquet(
        *[path for path in marked.inputFiles() if "/suspects/" in path]
    )
    assert 0.003 < candidates.count() / n_rows < 0.007


def test_first_pass_shuffles_few_rows_per_partition(spark):
    text_hash = F.xxhash64(F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")))
    partial_filters = build_partial_filters(
        spark.range(90_000, numPartitions=6).select(text_hash.alias("text_hash")), 44, 4
    )
    # Each partition emits its 10,000 unique hashes once and the hot key's hash twice.
    assert tuple(
        partial_filters.agg(F.count("*"), F.sum(F.size("hashes"))).first()
    ) == (6 * 4, 6 * 10_002)

    plan = (
        merge_filters(partial_filters, 44, 4)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 2 and plan.index("Exchange") > plan.rindex(
        "Generate"
    )
