import shutil
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.documents import (
    make_huge_text,
    make_edge_case_documents,
    make_random_text,
    write_documents,
)

# Synthetic test documents: a toxic text and a near-duplicate of document 9.
INJECTED_DOCS = [
    {"doc_id": 30, "text": "You stupid idiot. I will kill you, moron.", "source": "a"},
    {"doc_id": 31, "text": f"{make_random_text(50, seed=3)} again", "source": "a"},
]


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents() + INJECTED_DOCS, []], ids=["odd", "empty"]
)
@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("toxicity", [30]),
        ("exact_dedup", [1, None, 4, 8]),
        ("jaccard_join", [5, 6, 31]),
    ],
)
def test_each_filter_drops_only_expected_rows(
    spark, corpus_dir, tmp_path, rows, name, dropped
):
    docs = spark.read.parquet(f"{write_documents(tmp_path, rows)}/documents.parquet")
    filtered = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir)
    assert filtered.dtypes == docs.dtypes
    before = Counter(docs.collect())
    after = Counter(filtered.collect())
    assert after <= before
    assert Counter(row.doc_id for row in (before - after).elements()) == Counter(
        dropped if rows else []
    )


def test_resampling_repeats_rows_and_all_copies_are_packed(spark, corpus_dir, tmp_path):
    docs = spark.read.parquet(
        f"{write_documents(tmp_path, make_edge_case_documents())}/documents.parquet"
    )
    mixed = corpus_pipeline.resample_by_source_weights(spark, docs, corpus_dir)
    assert mixed.dtypes == docs.dtypes
    # Source "b" has nearly all the words, so every other source is upsampled to three epochs.
    before, after = (
        Counter(row for row in df.collect() if row.source != "b")
        for df in (docs, mixed)
    )
    assert after == before + before + before

    pieces = corpus_pipeline.pack_tokens(spark, mixed, corpus_dir).collect()
    packed_counts = Counter(piece.doc_id for piece in pieces if piece.start == 0)
    assert packed_counts == Counter(row.doc_id for row in mixed.collect())


def test_pipeline_packs_deduplicated_documents(spark, corpus_dir, corpus):
    pieces = corpus_pipeline.run(spark, corpus_dir).drop("token_ids").collect()
    copy_counts = Counter(piece.doc_id for piece in pieces if piece.start == 0)
    texts = [
        document["text"] for document in corpus if document["doc_id"] in copy_counts
    ]
    assert (
        len(corpus) / 2 < len(texts) == len(set(texts))
        and 1 < max(copy_counts.values()) <= 3
    )
    assert sum(piece.length for piece in pieces) == sum(
        piece.doc_tokens for piece in pieces if piece.start == 0
    )


def test_pipeline_handles_empty_input(spark, corpus_dir, tmp_path):
    shutil.copyfile(f"{corpus_dir}/labels.parquet", tmp_path / "labels.parquet")
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).isEmpty()


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_each_stage_handles_huge_text_without_truncation(
    spark, corpus_dir, tmp_path, name
):
    rows = [{"doc_id": 1, "text": make_huge_text(), "source": "a"}]
    docs = spark.read.parquet(f"{write_documents(tmp_path, rows)}/documents.parquet")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir).collect()
    if name == "packing":
        assert (
            sum(piece.length for piece in result)
            == result[0].doc_tokens
            > len(rows[0]["text"].split())
        )
    else:
        assert result == docs.collect()


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.resample_by_source_weights, corpus_pipeline.pack_tokens]
)
def test_resampling_and_packing_handle_empty_input(spark, corpus_dir, tmp_path, stage):
    assert stage(
        spark,
        spark.read.parquet(f"{write_documents(tmp_path, [])}/documents.parquet"),
        corpus_dir,
    ).isEmpty()
