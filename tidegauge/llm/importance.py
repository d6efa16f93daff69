"""Importance resampling of a corpus towards a target distribution.

Corpus and target are each modelled as a bag of hashed word n-grams, and a document's weight is the mean log ratio of
the two models over its n-grams. Adding Gumbel noise and taking the top scores samples without replacement in
proportion to the exponentials of the weights (Xie et al., "Data selection for language models via importance
resampling", 2023).

N-grams are never materialised as strings. A text's words are joined by single spaces and scanned once to compute the
prefix CRC at every word boundary, from which the CRC of any n-gram is derived (see `prefix_crc`). A word is a maximal
sequence of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Weights and scores are fixed-point
integers: natural logarithms scaled by 1000.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.llm.arrow_text import (
    SPACE,
    iter_bounded_slices,
    get_bytes_and_offsets,
    normalise_term_text,
)
from tidegauge.llm.ordering import running_total
from tidegauge.llm.prefix_crc import compute_prefix_crcs, shift_crcs, build_shift_tables
from tidegauge.sources.folders import create_scratch_dir

SLICE_BYTES = 2**20
# Bucket counts are collected to the driver and their log ratios are broadcast, at eight bytes per bucket.
MAX_BUCKETS = 2**22


def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a byte buffer of space-terminated words, the offsets of those spaces, and the word count per text."""
    data, offsets = get_bytes_and_offsets(normalise_term_text(texts))
    data = np.insert(data, offsets[1:], SPACE)
    in_word = data != SPACE
    follows_word = np.append(False, in_word[:-1])
    word_ends = np.flatnonzero(follows_word & ~in_word)
    n_words = np.diff(np.searchsorted(word_ends, offsets + np.arange(len(offsets))))
    joined = data[in_word | follows_word]
    return joined, np.flatnonzero(joined == SPACE), n_words


def ngram_crcs(
    tables: np.ndarray, texts: pa.Array, max_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a flat array of n-gram CRCs and the n-gram count per text, for each n from 1 to `max_words`."""
    joined, ends, n_words = normalise(texts)
    starts = np.append(0, ends + 1)[:-1]
    start_crcs, end_crcs = compute_prefix_crcs(
        tables, joined, np.stack([starts, ends]).ravel()
    ).reshape(2, -1)
    words_left = np.repeat(np.cumsum(n_words), n_words) - np.arange(len(ends))
    for offset in range(max_words):
        first = np.flatnonzero(words_left > offset)
        last = first + offset
        yield end_crcs[last] ^ shift_crcs(
            tables, start_crcs[first], ends[last] - starts[first]
        ), np.maximum(n_words - offset, 0)


def count_ngram_buckets(texts: DataFrame, max_words: int, n_buckets: int) -> np.ndarray:
    """Count the n-grams in each hash bucket across all texts."""

    def count_partition(batches):
        tables = build_shift_tables()
        counts = np.zeros(n_buckets, np.int64)
        for batch in iter_bounded_slices(batches, SLICE_BYTES):
            for crcs, _ in ngram_crcs(tables, batch["text"], max_words):
                np.add.at(counts, (crcs % n_buckets).astype(np.intp), 1)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def compute_bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's target-to-corpus log probability ratio, with add-one smoothing, scaled by 1000."""
    numerator = (target_counts + 1.0) * float(corpus_counts.sum() + len(corpus_counts))
    denominator = (corpus_counts + 1.0) * float(
        target_counts.sum() + len(target_counts)
    )
    return np.floor(1000 * np.log(numerator / denominator)).astype(np.int64)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Return standard Gumbel noise scaled by 1000, derived deterministically from the seed and the id."""
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(
        2**32
    )
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def sample_by_importance(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    max_words: int = 2,
    n_buckets: int = 10_000,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
) -> DataFrame:
    """Score and sample `docs`, returning the id, `n_words`, `n_features`, `weight`, `score` and `rank` per input row.

    Features are all n-grams of up to `max_words` words. Of the documents with at least `min_words` words, `percent`
    percent (rounded down) are sampled and ranked from 1 by descending score, with ties broken by ascending id. All
    others have a null rank. The corpus is scanned twice, and only one narrow row per document is shuffled.

    Texts are never truncated. Null or empty text has no features and weight 0. Duplicate rows are counted separately
    and ranked consecutively, so the cutoff may fall between them. A null id gets the same noise as an empty id and
    sorts last in ties. Other columns are ignored. An empty target is treated as uniform over the buckets, and an empty
    corpus returns no rows.
    """
    if not 0 < n_buckets <= MAX_BUCKETS:
        raise ValueError(f"There must be between 1 and {MAX_BUCKETS} buckets")
    spark = docs.sparkSession
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    target_texts = target.select(F.coalesce(target_text_col, F.lit("")).alias("text"))
    counts = [
        count_ngram_buckets(df, max_words, n_buckets) for df in (texts, target_texts)
    ]
    log_ratios_bc = spark.sparkContext.broadcast(compute_bucket_log_ratios(*counts))

    def compute_weights(batches):
        tables = build_shift_tables()
        for batch in iter_bounded_slices(batches, SLICE_BYTES):
            log_ratio_sum = np.zeros(len(batch), np.int64)
            n_ngrams = []
            for crcs, n_per_text in ngram_crcs(tables, batch["text"], max_words):
                prefix_sums = np.append(
                    0, np.cumsum(log_ratios_bc.value.take(crcs % n_buckets))
                )
                log_ratio_sum += np.diff(prefix_sums[np.cumsum(n_per_text)], prepend=0)
                n_ngrams.append(n_per_text)
            n_features = sum(n_ngrams)
            weight = log_ratio_sum // np.maximum(n_features, 1)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_words": n_ngrams[0],
                    "n_features": n_features,
                    "weight": weight,
                }
            )

    id_type = texts.schema["id"].dataType.simpleString()
    weighted = texts.mapInArrow(
        compute_weights, f"id {id_type}, n_words long, n_features long, weight long"
    )
    weights_dir = create_scratch_dir(spark, "importance-weights")
    weighted.withColumn(
        "score", F.col("weight") + gumbel_noise(F.col("id"), seed)
    ).write.parquet(weights_dir)
    scored = spark.read.parquet(weights_dir)

    is_eligible = F.col("n_words") >= min_words
    sample_size = scored.filter(is_eligible).count() * percent // 100
    order = [F.desc("score"), F.asc_nulls_last("id"), "n_words"]
    ranked = running_total(scored, order, is_eligible.cast("long"))
    rank = F.when(
        is_eligible & (F.col("total_before") < sample_size), F.col("total_before") + 1
    ).cast("long")
    return ranked.select(
        F.col("id").alias(id_col),
        "n_words",
        "n_features",
        "weight",
        "score",
        rank.alias("rank"),
    )


def resample_documents(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", **options
) -> DataFrame:
    """Filter `docs` to the ids selected by `sample_by_importance` with the given options, keeping all columns."""
    sampled = sample_by_importance(docs, target, id_col=id_col, **options).filter(
        F.col("rank").isNotNull()
    )
    return docs.join(sampled.select(id_col), id_col, "left_semi")


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark, and its rank if in the 25 percent sample."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    ranked = sample_by_importance(
        docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), percent=25, seed=7
    )
    return ranked.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
