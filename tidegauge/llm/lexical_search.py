"""BM25 lexical search that indexes the queries instead of the corpus.

The corpus is far larger than the set of query items, so an inverted index is built over the items' terms and broadcast.
Each task streams its documents' term frequencies through the index and keeps a top-k heap of documents per item. The
heaps are merged at the end. Corpus texts and postings are never shuffled.

A term is a maximal run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Scores are integers, so
they do not depend on summation order.
"""

import heapq
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.llm.arrow_text import (
    iter_bounded_slices,
    normalise_term_text,
    split_words,
)
from tidegauge.llm.ordering import running_total
from tidegauge.sources.folders import create_scratch_dir

SLICE_BYTES = 2**22
# Number of scores, and of postings, that a task processes at a time.
WORKING_CELLS = 2**20
# Estimated size of one posting or heap entry, used to size an index.
ENTRY_BYTES = 128
MERGE_FAN_IN = 64

BEST_MATCHES_SQL = r"""
WITH document_terms AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9a-z\x{80}-\x{10FFFF}]+'
    )) AS term FROM documents
), item_terms AS (
    SELECT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9a-z\x{80}-\x{10FFFF}]+'
    )) AS term FROM benchmark
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_documents, count(*) AS n_terms FROM document_terms
), counts AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS n,
           count(*) OVER (PARTITION BY term) AS df
    FROM document_terms GROUP BY doc_id, term
), scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * n * n_documents // n_terms)))
    )::BIGINT AS score
    FROM item_terms JOIN counts USING (term), corpus GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


class ItemIndex(NamedTuple):
    """An inverted index over a block of items. The postings of term t lie between offsets t and t + 1."""

    item_ids: pa.Array
    terms: pa.Array
    offsets: np.ndarray
    items: np.ndarray
    repeats: np.ndarray


def build_item_indexes(
    items: DataFrame, top: int, max_bytes: int
) -> Iterator[ItemIndex]:
    """Yield inverted indexes covering every `item_id` and its `text`. Each is at most `max_bytes` plus one item."""
    spark = items.sparkSession

    def explode_terms(batches):
        for batch in iter_bounded_slices(batches, SLICE_BYTES):
            vocabulary, token_ids, offsets = split_words(
                normalise_term_text(batch["text"])
            )
            item_ids = batch["item_id"].take(
                np.repeat(np.arange(len(batch)), np.diff(offsets))
            )
            yield pa.record_batch(
                {"item_id": item_ids, "term": vocabulary.take(token_ids)}
            )

    id_type = items.schema["item_id"].dataType.simpleString()
    scratch_dir = create_scratch_dir(spark, "item-terms")
    terms = items.distinct().mapInArrow(
        explode_terms, f"item_id {id_type}, term string"
    )
    terms.groupBy("item_id", "term").agg(F.count("*").alias("repeats")).write.parquet(
        scratch_dir
    )
    postings = spark.read.parquet(scratch_dir)

    item_bytes = F.sum(F.octet_length("term") + ENTRY_BYTES) + top * ENTRY_BYTES
    item_sizes = postings.groupBy(F.col("item_id").alias("member")).agg(
        item_bytes.alias("size")
    )
    block = F.floor(F.col("total_before") / max_bytes).alias("block")
    item_blocks = running_total(item_sizes, ["member"], F.col("size")).select(
        "member", block
    )
    for (block_id,) in sorted(item_blocks.select("block").distinct().collect()):
        block_items = item_blocks.filter(F.col("block") == block_id)
        block_postings = postings.join(
            block_items, F.col("item_id").eqNullSafe(F.col("member")), "left_semi"
        ).toArrow()
        block_postings = block_postings.sort_by("term")
        terms = block_postings["term"].combine_chunks().dictionary_encode()
        item_ids = (
            block_postings["item_id"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        offsets = np.append(0, np.cumsum(np.bincount(terms.indices.to_numpy())))
        yield ItemIndex(
            item_ids.dictionary,
            terms.dictionary,
            offsets,
            item_ids.indices.to_numpy(),
            block_postings["repeats"].to_numpy(),
        )


def term_counts(
    texts: pa.Array, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's length in terms and a sparse (text, term, count) matrix over `terms`, sorted by text."""
    vocabulary, token_ids, offsets = split_words(normalise_term_text(texts))
    term_idx = pc.index_in(vocabulary, terms).fill_null(-1).to_numpy().take(token_ids)
    flat_idx = (
        np.repeat(np.arange(len(texts)) * len(terms), np.diff(offsets)) + term_idx
    )
    flat_idx, counts = np.unique(flat_idx[term_idx >= 0], return_counts=True)
    return np.diff(offsets), *np.divmod(flat_idx, len(terms)), counts


def corpus_statistics(texts: DataFrame, broadcast_index) -> tuple[int, int, np.ndarray]:
    """Return the number of texts with any terms, the total term count, and each indexed term's document frequency."""
    n_terms = len(broadcast_index.value.terms)

    def count_partition(batches):
        # The two corpus totals are stored after the per-term document frequencies.
        sums = np.zeros(n_terms + 2, np.int64)
        for batch in iter_bounded_slices(batches, SLICE_BYTES):
            lengths, _, term_idx, _ = term_counts(
                batch["text"], broadcast_index.value.terms
            )
            np.add.at(sums, term_idx, 1)
            sums[n_terms:] += np.count_nonzero(lengths), lengths.sum()
        yield pa.record_batch({"place": np.flatnonzero(sums), "count": sums[sums > 0]})

    counts = texts.select("text").mapInArrow(count_partition, "place long, count long")
    totals = counts.groupBy("place").agg(F.sum("count").alias("count")).toArrow()
    sums = np.zeros(n_terms + 2, np.int64)
    sums[totals["place"].to_numpy()] = totals["count"].to_numpy()
    return *sums[n_terms:].tolist(), sums[:n_terms]


def item_scores(
    index: ItemIndex,
    n_texts: int,
    text: np.ndarray,
    term: np.ndarray,
    impact: np.ndarray,
) -> np.ndarray:
    """Compute a text-by-item score matrix by adding each term's impact score to the items in its posting list."""
    scores = np.zeros((n_texts, len(index.item_ids)), np.int64)
    n_postings = index.offsets[term + 1] - index.offsets[term]
    chunk_starts = np.flatnonzero(
        np.diff(np.cumsum(n_postings) // WORKING_CELLS, prepend=-1)
    )
    for chunk in (slice(*bounds) for bounds in pairwise([*chunk_starts, len(term)])):
        counts = n_postings[chunk]
        posting_idx = np.repeat(
            index.offsets[term[chunk] + 1] - np.cumsum(counts), counts
        ) + np.arange(counts.sum())
        flat_idx = np.repeat(text[chunk] * scores.shape[1], counts) + index.items.take(
            posting_idx
        )
        np.add.at(
            scores.ravel(),
            flat_idx,
            np.repeat(impact[chunk], counts) * index.repeats.take(posting_idx),
        )
    return scores


class TopKHeaps:
    """One min-heap per item, holding the `top` highest-scoring documents seen so far."""

    def __init__(self, n_items: int, top: int) -> None:
        self.top = top
        self.heaps = [[] for _ in range(n_items)]
        self.least_score = np.ones(n_items, np.int64)

    def offer(self, doc_ids: list[int | None], scores: np.ndarray) -> None:
        """Update the heaps from a document-by-item score matrix. Per-item thresholds prune most candidates."""
        if len(scores) > self.top:
            np.maximum(
                self.least_score,
                np.partition(scores, -self.top, axis=0)[-self.top],
                out=self.least_score,
            )
        rows, items = np.nonzero(scores >= self.least_score)
        for row, item, score in zip(
            rows.tolist(), items.tolist(), scores[rows, items].tolist()
        ):
            heap, doc_id = self.heaps[item], doc_ids[row]
            push = heapq.heappush if len(heap) < self.top else heapq.heappushpop
            push(heap, (score, doc_id is not None, -(doc_id or 0)))
            if len(heap) == self.top:
                self.least_score[item] = max(self.least_score[item], heap[0][0])

    def to_batch(self, item_ids: pa.Array) -> pa.RecordBatch:
        entries = [entry for heap in self.heaps for entry in heap]
        return pa.record_batch(
            {
                "item_id": item_ids.take(
                    np.repeat(np.arange(len(item_ids)), list(map(len, self.heaps)))
                ),
                "doc_id": pa.array(
                    [
                        -negated_id if has_id else None
                        for _, has_id, negated_id in entries
                    ],
                    pa.int64(),
                ),
                "score": pa.array([score for score, _, _ in entries], pa.int64()),
            }
        )


def top_k_per_partition(
    texts: DataFrame, index: ItemIndex, top: int, k1: float, b: float, schema: str
) -> DataFrame:
    """Return each partition's top documents per indexed item. Scans the texts once for statistics and once to score."""
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)
    n_texts, n_terms, doc_freqs = corpus_statistics(texts, broadcast_index)
    idf = np.floor(1000 * np.log((2 * n_texts + 2) / (2 * doc_freqs + 1))).astype(
        np.int64
    )
    broadcast_idf = texts.sparkSession.sparkContext.broadcast(idf)
    k1_tenths = round(10 * k1)
    b_percent = round(100 * b)

    def score_partition(batches):
        item_index = broadcast_index.value
        heaps = TopKHeaps(len(item_index.item_ids), top)
        chunk_rows = max(1, WORKING_CELLS // len(item_index.item_ids))
        for batch in iter_bounded_slices(batches, SLICE_BYTES):
            for chunk in (
                batch.slice(start, chunk_rows)
                for start in range(0, len(batch), chunk_rows)
            ):
                lengths, text_idx, term_idx, tf = term_counts(
                    chunk["text"], item_index.terms
                )
                # Use Python ints: the product can overflow 64 bits on a large corpus, although the quotient fits.
                length_norm = np.array(
                    [
                        100 - b_percent + b_percent * n * n_texts // n_terms
                        for n in lengths.tolist()
                    ]
                )
                impact = broadcast_idf.value[term_idx] * (
                    10**9 * tf // (1000 * tf + k1_tenths * length_norm[text_idx])
                )
                heaps.offer(
                    chunk["doc_id"].to_pylist(),
                    item_scores(item_index, len(chunk), text_idx, term_idx, impact),
                )
        yield heaps.to_batch(item_index.item_ids)

    return texts.filter(F.lit(n_terms > 0)).mapInArrow(score_partition, schema)


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    max_index_bytes: int = 2**26,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Return each item's `top` documents with the highest positive BM25 `score`, and their 1-based `rank`.

    `k1` is rounded to one decimal place and `b` to two. A term's weight is 1000 times its inverse document frequency,
    rounded down, and counts once per occurrence in the item. Ties are broken by ascending integer document id. If the
    index would exceed `max_index_bytes`, the items are searched in blocks, each of which scans the documents twice.

    Texts are never truncated. Null or empty texts have no terms: such documents never match and are excluded from the
    corpus statistics, and such items return no results. Duplicate documents are counted and ranked separately, and null
    document ids rank last among ties. An item combines all distinct texts that share an id, including a null id. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    queries = items.select(
        F.col(item_id_col).alias("item_id"),
        F.coalesce(item_text_col, F.lit("")).alias("text"),
    )
    schema = f"item_id {queries.schema['item_id'].dataType.simpleString()}, doc_id long, score long"

    def select_top_k(hits: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("score"), F.asc_nulls_last("doc_id")
        )
        return hits.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= top
        )

    scratch_dir = create_scratch_dir(spark, "search-hits")
    spark.createDataFrame([], schema).write.parquet(scratch_dir)
    for index in build_item_indexes(queries, top, max_index_bytes):
        # Merge the heaps in two stages so that no single task receives the candidates from every partition.
        candidates = top_k_per_partition(texts, index, top, k1, b, schema)
        merged = select_top_k(
            candidates.withColumn("share", F.spark_partition_id() % MERGE_FAN_IN),
            "item_id",
            "share",
        )
        merged.drop("share", "rank").write.parquet(scratch_dir, mode="append")
    ranked = select_top_k(spark.read.schema(schema).parquet(scratch_dir), "item_id")
    return ranked.select(
        F.col("item_id").alias(item_id_col),
        "rank",
        F.col("doc_id").alias(id_col),
        "score",
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item, to detect test-set contamination in the corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return search_documents(
        docs,
        spark.read.parquet(f"{data_dir}/benchmark.parquet"),
        top=10,
        k1=0.8,
        b=0.75,
    )
