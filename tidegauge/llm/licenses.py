"""License detection as an exact set-similarity join between text blocks and license notices.

A block matches a notice if it contains enough of the notice's distinct words, in any order, so a notice is detected
even when it is rewrapped, commented out, interrupted or slightly reworded. Words are ordered by ascending corpus
frequency, and three filters prune candidate pairs that cannot match (Xiao et al., "Efficient similarity
joins for near duplicate detection", 2008):

* prefix: the prefixes of the two sets must share a word;
* length: the block must have enough vocabulary words to reach the minimum overlap;
* positional: enough words must follow the first shared word in both sets.

The filters produce no false negatives, and every remaining candidate pair is verified.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.sources.folders import create_scratch_dir

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# License names, matched as exact word sequences, mapped to their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# (label, notice) pairs with the standard wording used to grant or cite each license.
NOTICES = (
    ("agpl", "under the terms of the GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    ("cc-by", "licensed under a Creative Commons Attribution License"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "under CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 Public Domain Dedication"),
    ("gpl", "licensed under the GNU General Public License"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def extract_words(text: Column) -> Column:
    """Split text into runs of digits, letters and non-ASCII characters, lowercasing ASCII letters only."""
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def find_phrase_positions(words: Column, phrase: str, label: str) -> Column:
    """Return the `start` and `label` of every exact occurrence of `phrase` in `words`."""
    terms = phrase.split()

    def match_at(word, start):
        is_match = (word == terms[0]) & (
            F.slice(words, start + 1, len(terms)) == F.lit(terms)
        )
        return F.when(
            is_match,
            F.struct(start.cast("long").alias("start"), F.lit(label).alias("label")),
        )

    return F.when(
        F.array_contains(words, terms[0]), F.array_compact(F.transform(words, match_at))
    ).otherwise(F.array())


def containment_join(
    blocks: DataFrame, templates: DataFrame, sorted_vocabulary: Sequence[str]
) -> DataFrame:
    """Return the (block, template) pairs whose `overlap` is at least the template's minimum overlap, `needs`.

    `blocks.block_words` and `templates.template_words` must hold distinct words from `sorted_vocabulary`, which is
    ordered by ascending frequency. The templates are broadcast, so they must be a fixed list.
    """
    word_order = F.lit(list(sorted_vocabulary))
    template_size = F.size("template_words")
    block_size = F.size("block_words")
    prefixes = templates.withColumn(
        "template_words", F.array_intersect(word_order, "template_words")
    ).select(
        "*",
        F.posexplode(
            F.slice("template_words", 1, template_size - F.col("needs") + 1)
        ).alias("rank", "word"),
    )
    prefix_words, min_overlap = prefixes.agg(
        F.collect_set("word"), F.min("needs")
    ).first()

    # Most blocks share no word with any template prefix, so filter them out before sorting their words.
    probes = (
        blocks.filter(
            F.exists("block_words", lambda word: word.isin(prefix_words))
            & (block_size >= min_overlap)
        )
        .withColumn("block_words", F.array_intersect(word_order, "block_words"))
        .select(
            "*",
            F.posexplode(F.slice("block_words", 1, block_size - min_overlap + 1)).alias(
                "block_rank", "word"
            ),
        )
    )
    length_filter = block_size >= F.col("needs")
    positional_filter = F.least(
        block_size - F.col("block_rank"), template_size - F.col("rank")
    ) >= F.col("needs")
    shared_words = F.array_intersect("template_words", "block_words")
    return (
        probes.join(F.broadcast(prefixes), "word")
        .filter(length_filter & positional_filter)
        .filter(
            (F.get(shared_words, 0) == F.col("word"))
            & (F.size(shared_words) >= F.col("needs"))
        )
        .withColumn("overlap", F.size(shared_words))
    )


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    phrases: Mapping[str, str] = PHRASES,
    min_percent: int = 90,
    stride: int = 40,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per input row with its id, `n_words`, phrase occurrences (`places`) and notice `matches`.

    Blocks are sliding windows that start every `stride` words. The block length is set per notice: the notice length
    rounded up to a multiple of `stride`, plus one stride. Any passage as long as the notice therefore fits in one
    block, and a long notice does not loosen the matching of a short one. A block matches if it contains at least
    `min_percent` of a notice's distinct words. Each match has the block's `start`, the notice's `label` and the
    `containment`. Word positions are zero-based.

    Null or empty text yields no words or matches, and long text is never truncated. The id is only passed through,
    so it may be null or duplicated. Other columns are ignored, and empty input returns an empty result.
    """
    spark = docs.sparkSession
    entries = F.array(
        *[
            F.struct(F.lit(label).alias("label"), F.lit(text).alias("notice"))
            for label, text in notices
        ]
    )
    templates = (
        spark.range(1, numPartitions=1)
        .select(F.inline(entries))
        .withColumn("words", extract_words(F.col("notice")))
        .select(
            "label",
            F.array_distinct("words").alias("template_words"),
            (F.greatest(F.ceil(F.size("words") / stride), F.lit(1)) + 1).alias("span"),
        )
        .withColumn(
            "needs", F.ceil(F.size("template_words") * min_percent / 100).cast("int")
        )
    )
    template_rows = templates.collect()
    vocabulary = sorted(
        {word for template in template_rows for word in template.template_words}
    )

    # Scan the text once, splitting it into chunks of `stride` words and keeping only words that appear in a notice.
    words = F.col("words")
    chunks = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(stride)),
        lambda start: F.filter(
            F.slice(words, start, stride), lambda word: word.isin(vocabulary)
        ),
    )
    phrase_positions = F.concat(
        *[
            find_phrase_positions(words, phrase, label)
            for phrase, label in phrases.items()
        ]
    )
    scratch_dir = create_scratch_dir(spark, "license-words")
    (
        docs.select(
            F.col(id_col).alias("id"), extract_words(F.col(text_col)).alias("words")
        )
        .select(
            "id",
            F.monotonically_increasing_id().alias("row_number"),
            F.size(words).cast("long").alias("n_words"),
            F.sort_array(phrase_positions).alias("places"),
            chunks.alias("stretches"),
        )
        .write.parquet(scratch_dir)
    )
    scanned = spark.read.parquet(scratch_dir)

    frequency = dict(
        scanned.select(F.explode(F.flatten("stretches")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    sorted_vocabulary = sorted(vocabulary, key=lambda word: frequency.get(word, 0))

    # Each block consists of `span` consecutive chunks.
    pairs_by_span = []
    for span in sorted({template.span for template in template_rows}):
        block_words = F.transform(
            "stretches",
            lambda _, index: F.array_distinct(
                F.flatten(F.slice("stretches", index + 1, span))
            ),
        )
        blocks = scanned.select(
            "row_number", F.posexplode(block_words).alias("block", "block_words")
        )
        pairs_by_span.append(
            containment_join(
                blocks, templates.filter(F.col("span") == span), sorted_vocabulary
            )
        )
    match = F.struct(
        (F.col("block").cast("long") * stride).alias("start"),
        "label",
        (F.col("overlap") / F.size("template_words")).alias("containment"),
    )
    matches = (
        reduce(DataFrame.unionByName, pairs_by_span)
        .groupBy("row_number")
        .agg(F.sort_array(F.collect_list(match)).alias("matches"))
    )
    return scanned.join(matches, "row_number", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        "places",
        F.coalesce("matches", F.array()).alias("matches"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document names or quotes.

    `base_labels` covers phrase matches only, while `labels` also includes notice matches. The score is 1 if a phrase
    matches, otherwise the highest containment of a matched notice, or 0 if nothing matches.
    """
    scan_results = scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return scan_results.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        F.array_join(
            F.sort_array(F.array_union("places.label", "matches.label")), ","
        ).alias("labels"),
        F.greatest(
            (F.size("places") > 0).cast("double"), F.array_max("matches.containment")
        ).alias("score"),
    )
