"""Mix sources to target weights using weighted sampling without replacement.

Each source gets a word budget, which is filled with as many full epochs as fit. The remainder is sampled following
Efraimidis and Spirakis (2006): each document gets an exponentially distributed key divided by its quality weight,
and documents are selected in key order until the budget is reached.

Only keys and sizes are sorted. This yields one cutoff key per source, which a second scan applies to the documents
as they are read.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.llm.ordering import running_total
from tidegauge.sources.folders import create_scratch_dir

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Symbols typical of navigation menus and spam.
MARKUP_PATTERN = r"[!#$%&*|](?:(?<=\|)|[!#$%&*]++)"
MIN_QUALITY = 0.05


def prose_quality(document: Column, words: Column) -> Column:
    """Score quality as 1 minus the noise per word, counting pipes, symbol runs and consecutive duplicate words."""
    repeats = F.filter(words, lambda word, index: word == F.get(words, index + 1))
    return 1 - F.try_divide(
        F.regexp_count(document["text"], F.lit(MARKUP_PATTERN)) + F.size(repeats),
        F.size(words),
    )


def allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add a `target` word count to each source, based on its `source_size` and `weight`.

    The budget is allocated in proportion to weight. Each target is capped at `max_epochs` times the source size, and
    the excess is redistributed until no source exceeds its cap. Each iteration runs one aggregation over the sources.
    """
    cap = F.col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_below_cap = F.col("weight") * words_per_weight < cap
        totals = sources.agg(
            (
                F.sum("source_size") * budget_share
                - F.sum(F.when(is_below_cap, 0).otherwise(cap))
            ).alias("words"),
            F.sum(F.when(is_below_cap, F.col("weight"))).alias("weight"),
        ).first()
        if not totals.weight or totals.words / totals.weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, cap)
            )
        words_per_weight = totals.words / totals.weight


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    quality_fn: Callable[[Column, Column], Column] = prose_quality,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    keep_text: bool = True,
) -> DataFrame:
    """Return every row of `docs` with `size` (word count), `source_size`, `target`, `copies` and words `taken`.

    `docs` has `doc_id`, `text` and `source`, and `weights` has one (`source`, `weight`) row per source. `quality_fn`
    computes a document's sampling weight from its row and words. The mix contains `budget_share` times the corpus word
    count, or less if every source reaches `max_epochs`. Each source is within half a document of its target. The
    result is deterministic for given rows and seed, regardless of partitioning. If `keep_text` is false, `text` is
    dropped from the result and scanned only once.

    Documents of any length are counted in full and never split.
    A null source is treated as a separate source, and a source without a positive weight contributes nothing. Null or
    empty text has size 0. Quality scores that are null or below `MIN_QUALITY` are set to `MIN_QUALITY`. Duplicate rows
    get the same sampling key and are selected or skipped together, like one long document. The five output columns
    replace input columns of the same name, and empty input returns an empty result.
    """
    spark = docs.sparkSession
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row.doc_id", "row.text"), 12)
        + 0.5
    ) / 2.0**52
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("source_key")
    tokenised = docs.select(
        F.struct("*").alias("row"),
        source_key,
        F.regexp_extract_all(
            F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN), 0
        ).alias("words"),
    )
    quality_weight = F.greatest(
        quality_fn(F.col("row"), F.col("words")), F.lit(MIN_QUALITY)
    )
    keyed_docs = tokenised.select(
        F.col("row")
        .dropFields("size", "source_size", "target", "copies", "taken")
        .alias("row"),
        "source_key",
        F.size("words").cast("long").alias("size"),
        (-F.log(uniform) / quality_weight).alias("key"),
    )
    if not keep_text:
        # These rows are narrow, so materialising them is cheaper than tokenising the text again.
        keyed_docs_dir = create_scratch_dir(spark, "drawn")
        keyed_docs.withColumn("row", F.col("row").dropFields("text")).write.parquet(
            keyed_docs_dir
        )
        keyed_docs = spark.read.parquet(keyed_docs_dir)

    # Use one global sort across all sources to avoid skew: a dominant source is spread over many tasks.
    key_sizes = keyed_docs.groupBy("source_key", "key").agg(F.sum("size").alias("size"))
    key_sizes = running_total(key_sizes, ["source_key.source", "key"], F.col("size"))

    sources_dir = create_scratch_dir(spark, "sources")
    (
        key_sizes.groupBy("source_key")
        .agg(
            F.sum("size").alias("source_size"),
            F.min("total_before").alias("source_start"),
        )
        .join(weights.select(source_key, "weight"), "source_key", "left")
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
        .write.parquet(sources_dir)
    )
    budgets = allocate_budget(
        spark.read.parquet(sources_dir), budget_share, max_epochs
    ).withColumn(
        "epochs",
        F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).cast("int"),
    )

    # The final, partial epoch includes a document if its midpoint is within the budget left after the full epochs.
    midpoint = F.col("total_before") - F.col("source_start") + F.col("size") / 2
    cutoffs = (
        key_sizes.join(budgets, "source_key")
        .filter(midpoint < F.col("target") - F.col("epochs") * F.col("source_size"))
        .groupBy("source_key")
        .agg(F.max("key").alias("last_key"))
    )
    plan_dir = create_scratch_dir(spark, "mix-plan")
    budgets.join(cutoffs, "source_key", "left").write.parquet(plan_dir)

    # Spark has size statistics for the written mix plan, so it broadcasts a small one and otherwise uses a skew join.
    copies = F.col("epochs") + F.when(F.col("key") <= F.col("last_key"), 1).otherwise(0)
    return keyed_docs.join(spark.read.parquet(plan_dir), "source_key", "left").select(
        "row.*",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def cycling_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1.0, 2.0, 3.0)
) -> DataFrame:
    """Assign the weights in `cycle` round-robin to the sources, sorted by code point with nulls last."""
    sources = running_total(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], F.lit(1)
    )
    return sources.select(
        "source", F.lit(list(cycle))[F.col("total_before") % len(cycle)].alias("weight")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of copies of each document in a corpus-sized mix, weighted towards clean prose."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", "source"
    )
    mixed = mix_sources(docs, cycling_weights(docs), prose_quality, keep_text=False)
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )
