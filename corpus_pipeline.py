"""Pipeline that turns raw documents into packed training sequences.

Removes toxic documents, exact duplicates and near-duplicates, in that order. The remaining documents are resampled to
the target source weights, tokenised and packed. Each stage takes the Spark session, the previous stage's output and the
input table directory. All stages except the last preserve their input columns, regardless of column names. Every stage
handles texts of any length without truncation and returns an empty result for empty input.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.llm.exact_dedup import mark_exact_duplicates
from tidegauge.llm.jaccard_join import link_similar_texts
from tidegauge.llm.mixing import cycling_weights, mix_sources
from tidegauge.llm.packing import pack_sequences
from tidegauge.llm.toxicity import score_toxicity, train_toxicity_model
from tidegauge.sources.folders import cleanup_scratch_on_success, create_scratch_dir


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with a toxicity score below 0.5. Null and empty texts are kept; duplicate rows get the same score.

    The model is trained on the stored documents and their labels, excluding a 20% holdout set used for evaluation.
    """
    labelled_docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = train_toxicity_model(
        labelled_docs, labels.filter(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    )
    scored = score_toxicity(docs.select(F.struct("*").alias("document"), "text"), model)
    return scored.filter(F.col("score") < 0.5).select("document.*")


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping a single row with the largest id. Null and empty texts are treated as equal."""
    marked = mark_exact_duplicates(
        docs.select(F.struct("*").alias("document")), "document.doc_id", "document.text"
    )
    return marked.filter(F.col("kept")).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Rows with a null id or no words are kept. Rows that share an id are kept or dropped together.
    """
    components = link_similar_texts(docs, width=5, percent=75)
    duplicates = components.filter(F.col("doc_id") != F.col("component_id")).select(
        F.col("doc_id").alias("copy_id")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["copy_id"], "left_anti")


def resample_by_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the target source weights, emitting each document zero to three times.

    Null is treated as a separate source, null or empty texts count as zero words, and duplicate rows count separately.
    """
    wrapped = docs.select(F.struct("*").alias("document"), "doc_id", "text", "source")
    mixed = mix_sources(wrapped, cycling_weights(docs), budget_share=1.0, max_epochs=3)
    # Sort by hash to spread out a document's copies, so they are not packed into the same sequence.
    return (
        mixed.select(
            "document",
            F.posexplode(F.array_repeat("doc_id", "copies")).alias("epoch", "id"),
        )
        .sortWithinPartitions(F.xxhash64("id", "epoch"))
        .select("document.*")
    )


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all rows, including duplicates, and pack them into sequences of 2,048 tokens.

    Returns each piece with its token ids and sequence position. A null or empty text yields only the end-of-text token.
    """
    pieces = pack_sequences(
        docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", capacity=2048
    )
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("exact_dedup", drop_exact_duplicates),
    ("jaccard_join", drop_near_duplicates),
    ("source_mix", resample_by_source_weights),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, writing each result to shared storage for the next stage to read."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        output_dir = create_scratch_dir(spark, name)
        with cleanup_scratch_on_success():
            stage(spark, docs, sf_dir).write.parquet(output_dir)
        docs = spark.read.parquet(output_dir)
    return docs
