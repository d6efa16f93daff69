import re
from collections import Counter, defaultdict
from math import floor, log

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.documents import (
    make_huge_text,
    make_edge_case_documents,
    make_random_text,
    write_documents,
)
from tidegauge.llm import lexical_search
from tidegauge.llm.lexical_search import (
    BEST_MATCHES_SQL,
    benchmark_matches,
    build_item_indexes,
    search_documents,
)

ITEMS_SCHEMA = pa.schema(
    [("item_id", pa.int64()), ("text", pa.string()), ("score", pa.string())]
)


def reference_term_counts(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_bm25_search(documents, items, top=10, k1_tenths=8, b_percent=75):
    doc_stats = [
        (row["doc_id"], terms, terms.total())
        for row in documents
        if (terms := reference_term_counts(row["text"]))
    ]
    n_documents = len(doc_stats)
    n_terms = sum(length for *_, length in doc_stats)
    doc_freqs = Counter(term for _, terms, _ in doc_stats for term in terms)
    terms_by_item = defaultdict(Counter)
    for item_id, text in set(items):
        terms_by_item[item_id] += reference_term_counts(text)

    matches = Counter()
    for item_id, query_terms in terms_by_item.items():
        scores = []
        for doc_id, terms, length in doc_stats:
            length_norm = 100 - b_percent + b_percent * length * n_documents // n_terms
            score = 0
            for term in query_terms.keys() & terms.keys():
                idf = floor(
                    1000 * log((2 * n_documents + 2) / (2 * doc_freqs[term] + 1))
                )
                score += (
                    query_terms[term]
                    * idf
                    * (
                        10**9
                        * terms[term]
                        // (1000 * terms[term] + k1_tenths * length_norm)
                    )
                )
            scores += [(-score, doc_id is None, doc_id)] if score else []
        matches.update(
            (item_id, rank, row[2], -row[0])
            for rank, row in enumerate(sorted(scores)[:top], 1)
        )
    return matches


def test_sample_corpus_matches_reference_sql(spark, corpus_dir):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'")
    expected = connection.sql(BEST_MATCHES_SQL).fetchall()
    assert expected and sorted(
        map(tuple, benchmark_matches(spark, corpus_dir).collect())
    ) == sorted(expected)


EDGE_CASE_ITEMS = [
    (1, "ONE, one_two"),
    (2, None),
    (3, ""),
    (4, "nowhere"),
    (5, "Éa it's"),
    (5, "Éa it's"),
    (6, make_random_text(5, seed=1)),
    (6, make_random_text(5, seed=4)),
    (None, make_random_text(20_000, seed=5)),
    (7, "x" * 50_000),
]
EDGE_CASE_DOCS = [
    *make_edge_case_documents(),
    {"doc_id": None, "text": "one two"},
    {"doc_id": 12, "text": make_huge_text()},
]


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        (EDGE_CASE_DOCS, EDGE_CASE_ITEMS),
        (make_edge_case_documents()[:3], EDGE_CASE_ITEMS),
        ([], EDGE_CASE_ITEMS),
        (make_edge_case_documents(), []),
    ],
    ids=["odd", "no-terms", "no-documents", "no-items"],
)
def test_handles_edge_case_and_empty_tables(spark, tmp_path, rows, items):
    table = pa.Table.from_pylist(
        [{"item_id": item_id, "text": text} for item_id, text in items], ITEMS_SCHEMA
    )
    pq.write_table(table, tmp_path / "benchmark.parquet")
    result = benchmark_matches(spark, write_documents(tmp_path, rows)).collect()
    assert Counter(map(tuple, result)) == reference_bm25_search(rows, items)


def test_breaks_ties_between_duplicates_across_blocks_tasks_and_slices(
    spark, monkeypatch
):
    monkeypatch.setattr(lexical_search, "WORKING_CELLS", 40)
    monkeypatch.setattr(lexical_search, "MERGE_FAN_IN", 2)
    rows = [
        {
            "doc_id": (n * 7919) % 1009 - 500,
            "text": make_random_text(12, n if n % 3 else 0, n_types=60),
        }
        for n in range(600)
    ]
    items = [(f"item {n}", make_random_text(6, n, n_types=60)) for n in range(12)]
    queries = spark.createDataFrame(items, ["item_id", "text"])
    assert [len(index.item_ids) for index in build_item_indexes(queries, 3, 7000)] in (
        [6, 6],
        [7, 5],
    )

    docs = spark.createDataFrame(rows).repartition(5)
    result = search_documents(
        docs, queries, top=3, k1=1.2, b=0.5, max_index_bytes=7000
    ).collect()
    assert Counter(map(tuple, result)) == reference_bm25_search(
        rows, items, top=3, k1_tenths=12, b_percent=50
    )
