"""Toxicity scoring based on clauses matched by a weighted finite-state grammar (see `abuse_grammar`).

A clause's severity is the sum of the arc weights along its path. Labelled documents are used in three ways. First,
Spark mines them for additional insults, insult stems and harm verbs in any language, and for built-in insults to
downgrade. Second, they are used to fit the arc weights. Third, they calibrate the mapping from a document's severity
to its probability of being toxic.
"""

import re
from collections.abc import Mapping, Sequence
from math import log
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.llm.abuse_grammar import (
    LEXICON,
    PRIOR_SEVERITIES,
    TOKEN_PATTERN,
    compile_grammar,
)
from tidegauge.llm.arrow_text import BATCH_BYTES_OPTION
from tidegauge.sources.folders import create_scratch_dir

BATCH_BYTES = 2**22
STEM_LENGTHS = range(4, 9)
# A learned term with this suffix is a harm verb: it occurred between an intent word and the addressee.
OBJECT_SUFFIX = " you"
VERB_OBJECT_PATTERN = r"\b(?:ll|going to|gonna|shall|will) ([\p{L}\p{N}]+ you)\b"
# Minimum number of clean texts that must contain a built-in insult before it can be downgraded.
MIN_CLEAN_USES = 10

# Without labels, the toxicity threshold is a severity of about 1.4: two insults, or one targeted insult.
PRIOR_COEFFICIENTS = (-4.0, 4.5, 0.0)
PRIOR_VARIANCE = 10.0
LOG_SEVERITY_VARIANCE = 0.25


class ToxicityModel(NamedTuple):
    """Parameters learned from labels. A term is an insult, an insult stem (ending in `*`), or a harm verb."""

    terms: Sequence[str] = ()
    # Built-in insults that are downgraded to count only when targeted at someone.
    overruled: Sequence[str] = ()
    severities: Mapping[str, float] = PRIOR_SEVERITIES
    coefficients: Sequence[float] = PRIOR_COEFFICIENTS


def extract_matched_clauses(text: Column, model: ToxicityModel) -> Column:
    """Return the matched clauses, each with its `start`, `end`, most severe `kind`, all `kinds` and `severity`.

    Positions are zero-based character offsets.
    """
    arcs = compile_grammar(model.severities)
    kind_order = list(PRIOR_SEVERITIES)
    stems = tuple(term.removesuffix("*") for term in model.terms if term.endswith("*"))
    token_to_symbol = {
        term.removesuffix(OBJECT_SUFFIX): (
            "harm" if term.endswith(OBJECT_SUFFIX) else "slight"
        )
        for term in model.terms
    }
    token_to_symbol |= {
        word: symbol for symbol, words in LEXICON.items() for word in words.split()
    }
    token_to_symbol |= dict.fromkeys(model.overruled, "mild") | {"\n": "end"}
    trigger_words = {
        word
        for word, symbol in token_to_symbol.items()
        if symbol in ("slur", "slight", "mild", "harm")
    }
    has_stem = re.compile("|".join(map(re.escape, stems)) or "(?!)").search

    def find_clauses(text):
        lowercased = text.lower()
        if trigger_words.isdisjoint(TOKEN_PATTERN.findall(lowercased)) and not has_stem(
            lowercased
        ):
            return []
        clauses = []
        state = 0
        start = None
        kinds = []
        severity = 0.0
        for match in TOKEN_PATTERN.finditer(text + "\n"):
            token = match[0].lower().replace("’", "'")
            symbol = token_to_symbol.get(token) or (
                "slight" if token[:-1].startswith(stems) else "other"
            )
            state, kind, weight = arcs[state][symbol]
            start = match.start() if start is None else start
            severity = severity + weight
            if kind:
                kinds.append(kind)
            if symbol == "end":
                if kinds:
                    clause_fields = {
                        "kind": max(kinds, key=kind_order.index),
                        "kinds": kinds,
                        "severity": severity,
                    }
                    clauses.append(
                        {"start": start, "end": match.start(), **clause_fields}
                    )
                start, kinds, severity = None, [], 0.0
        return clauses

    @F.pandas_udf(
        "array<struct<start: long, end: long, kind: string, kinds: array<string>, severity: double>>"
    )
    def find_clauses_udf(texts: pd.Series) -> pd.Series:
        return texts.map(find_clauses)

    return find_clauses_udf(F.make_valid_utf8(F.coalesce(text, F.lit(""))))


def log_length(clauses: Column, text: Column) -> Column:
    """Return the log-length calibration feature, or zero for a text with no matched clauses."""
    return F.when(F.size(clauses) > 0, F.log1p(F.octet_length(text) / 1000)).otherwise(
        0.0
    )


def learn_terms(sample_df: DataFrame) -> tuple[list[str], list[str]]:
    """Return the terms that best predict the `toxic` label in the sample, and the built-in insults to downgrade.

    Terms are selected greedily, scoring only the toxic texts that earlier terms do not yet cover. Selection stops when
    the highest gain is no more than the best of all terms would reach by chance. This excludes the benign words of a
    heavily duplicated toxic text. A built-in insult is downgraded if it is no more frequent in toxic than clean texts.
    """
    matches = [
        F.regexp_extract_all(F.lower("text"), F.lit(pattern), 1)
        for pattern in (r"([\p{L}\p{N}]+)", VERB_OBJECT_PATTERN)
    ]
    words = F.array_distinct(F.concat(*matches))
    occurrences_df = sample_df.select("id", "toxic", F.explode(words).alias("word"))
    stemmable_length = F.when(~F.col("word").endswith(OBJECT_SUFFIX), F.length("word"))
    stems = [
        F.when(stemmable_length > n, F.concat(F.substring("word", 1, n), F.lit("*")))
        for n in STEM_LENGTHS
    ]
    term = F.explode(F.array("word", *stems))

    scratch_dir = create_scratch_dir(sample_df.sparkSession, "terms")
    (
        occurrences_df.groupBy("word")
        .agg(
            F.count_if("toxic").alias("in_toxic"),
            F.count_if(~F.col("toxic")).alias("in_clean"),
        )
        .withColumn("term", term)
        .where(F.col("term").isNotNull())
        .groupBy("term")
        .agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
        .write.parquet(scratch_dir)
    )
    term_counts_df = sample_df.sparkSession.read.parquet(scratch_dir)
    is_word = ~F.col("term").endswith("*")
    n_terms, n_clean_words, n_toxic_words = term_counts_df.agg(
        F.count("*"),
        *[
            F.zeroifnull(F.sum(F.when(is_word, F.col(name))))
            for name in ("in_clean", "in_toxic")
        ],
    ).first()
    is_built_in = F.col("term").isin(f"{LEXICON['slur']} {LEXICON['slight']}".split())
    is_benign = F.col("in_toxic") <= F.col("in_clean") * (
        n_toxic_words / max(n_clean_words, 1)
    )
    benign_df = term_counts_df.where(
        is_built_in & is_benign & (F.col("in_clean") >= MIN_CLEAN_USES)
    )
    downgraded_terms = sorted(row.term for row in benign_df.collect())

    candidates_df = term_counts_df.where(F.col("in_toxic") > F.col("in_clean") + 2)
    postings = (
        occurrences_df.where(F.col("toxic"))
        .withColumn("term", term)
        .join(candidates_df, "term")
        .groupBy("term", "in_clean")
        .agg(F.collect_list("id").alias("ids"))
        .orderBy(is_word.desc(), F.length("term").desc(), "term")
        .toArrow()
    )
    if not n_clean_words or not len(postings):
        return [], downgraded_terms

    doc_lengths = (
        sample_df.where(F.col("toxic"))
        .select("id", F.size(words).alias("n_words"))
        .toArrow()
        .sort_by("id")
    )
    doc_ids = postings["ids"].combine_chunks()
    term_indices = doc_ids.value_parent_indices().to_numpy()
    doc_indices = np.searchsorted(
        doc_lengths["id"].to_numpy(), doc_ids.flatten().to_numpy()
    )
    candidate_terms = postings["term"].to_pylist()
    clean_counts = postings["in_clean"].to_numpy()
    prefixes = np.array(
        [candidate.removesuffix("*") for candidate in candidate_terms], object
    )

    selected_terms = []
    is_eligible = np.ones(len(candidate_terms), bool)
    coverage_counts = np.zeros(len(doc_lengths), int)
    while (is_uncovered := coverage_counts < 2).any():
        n_toxic_words = doc_lengths["n_words"].to_numpy()[is_uncovered].sum() + 1
        base_rate = n_toxic_words / (n_toxic_words + n_clean_words)
        toxic_counts = np.bincount(term_indices, is_uncovered[doc_indices])
        toxic_rate = (toxic_counts + 0.5) / (toxic_counts + clean_counts + 1)
        gain = toxic_counts * np.log(toxic_rate / base_rate) + clean_counts * np.log(
            (1 - toxic_rate) / (1 - base_rate)
        )
        gain[~is_eligible | (toxic_rate <= max(0.5, base_rate))] = 0
        if gain.max() <= log(n_terms):
            break
        # Pick the most specific term with near-maximal gain: a verb with its object, then a word, then the longest stem.
        best_idx = np.argmax(gain >= 0.9 * gain.max())
        selected_terms.append(candidate_terms[best_idx])
        np.add.at(coverage_counts, doc_indices[term_indices == best_idx], 1)
        # Exclude longer and shorter stems so that one word cannot count twice towards a text's coverage.
        prefix = prefixes[best_idx]
        is_eligible &= ~pc.starts_with(postings["term"], prefix).to_numpy()
        is_eligible &= ~np.isin(
            prefixes, [prefix[:length] for length in range(1, len(prefix))]
        )
    return selected_terms, downgraded_terms


def fit_weights(
    counts: np.ndarray, log_lengths: np.ndarray, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the calibration coefficients and severities from per-text counts of each kind of abuse.

    Uses logistic regression with damped Gauss-Newton steps, regularised towards the priors. A kind that occurs in no
    text keeps its prior severity.
    """
    weights = prior = np.append(
        PRIOR_COEFFICIENTS, np.log(list(PRIOR_SEVERITIES.values()))
    )
    precision = 1 / np.repeat(
        [PRIOR_VARIANCE, LOG_SEVERITY_VARIANCE], [3, len(PRIOR_SEVERITIES)]
    )
    for _ in range(200):
        contributions = counts * np.exp(weights[3:])
        severity = contributions.sum(axis=1)
        features = np.column_stack(
            [np.ones(len(counts)), np.log1p(severity), log_lengths]
        )
        predicted = (1 + np.tanh(features @ weights[:3] / 2)) / 2
        jacobian = np.column_stack(
            [features, weights[1] * contributions / (1 + severity[:, None])]
        )
        gradient = jacobian.T @ (predicted - is_toxic) + precision * (weights - prior)
        step = np.linalg.solve(
            jacobian.T * (predicted * (1 - predicted)) @ jacobian + np.diag(precision),
            gradient,
        )
        weights = weights - step / max(2, np.abs(step).max())
    return weights[:3], np.exp(weights[3:])


def train_toxicity_model(
    docs_df: DataFrame, labels_df: DataFrame, sample_rows: int = 20_000
) -> ToxicityModel:
    """Train on a deterministic random sample of at most `sample_rows` labelled documents, without truncating them.

    `docs_df` has `doc_id` and `text`, and `labels_df` has `doc_id` and `toxic` (0 or 1). Rows with a null label, id or
    text are ignored. Rows are deduplicated by id, keeping the maximum text and the maximum label. If the sample lacks
    toxic or clean texts, the model falls back to the built-in lexicon with the prior weights.
    """
    spark = docs_df.sparkSession
    sampled_labels_df = (
        labels_df.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_rows)
    )
    scratch_dir = create_scratch_dir(spark, "labelled-sample")
    (
        docs_df.select("doc_id", "text")
        .where(F.col("text").isNotNull())
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy(F.xxhash64("doc_id").alias("id"), "toxic")
        .agg(F.max("text").alias("text"))
        .write.parquet(scratch_dir)
    )
    sample_df = spark.read.parquet(scratch_dir)
    if sample_df.select("toxic").distinct().count() < 2:
        return ToxicityModel()
    model = ToxicityModel(*learn_terms(sample_df))

    kinds = F.flatten("clauses.kinds")
    counts = [
        F.size(kinds) - F.size(F.array_remove(kinds, kind)) for kind in PRIOR_SEVERITIES
    ]
    clauses_df = sample_df.withColumn(
        "clauses", extract_matched_clauses(F.col("text"), model)
    )
    examples = sorted(
        clauses_df.select(
            "id", "toxic", log_length(F.col("clauses"), F.col("text")), *counts
        ).collect()
    )
    examples = np.array([row[1:] for row in examples], np.float64)
    (intercept, *slopes), severities = fit_weights(
        examples[:, 2:], examples[:, 1], examples[:, 0]
    )
    # Cap the intercept so that a text with no matched clauses is never rejected, regardless of class balance.
    coefficients = [float(value) for value in (min(intercept, -1.0), *slopes)]
    return model._replace(
        severities=dict(zip(PRIOR_SEVERITIES, severities.tolist())),
        coefficients=coefficients,
    )


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add the matched `clauses` and a `score`, the probability that the text is toxic, to every row of `docs_df`.

    The score depends only on the full, untruncated text, so duplicate rows are kept and get the same score.
    A null or empty text has no clauses, and a text without clauses scores below 0.5. Existing `clauses` and `score`
    columns are overwritten, and an empty input gives an empty result.
    """
    docs_df.sparkSession.conf.set(BATCH_BYTES_OPTION, BATCH_BYTES)
    severity = F.aggregate(
        "clauses", F.lit(0.0), lambda acc, clause: acc + clause.severity
    )
    features = [
        F.lit(1.0),
        F.log1p(severity),
        log_length(F.col("clauses"), F.col(text_col)),
    ]
    log_odds = sum(
        coefficient * value for coefficient, value in zip(model.coefficients, features)
    )
    clauses_df = docs_df.withColumn(
        "clauses", extract_matched_clauses(F.col(text_col), model)
    )
    return clauses_df.withColumn("score", 1 / (1 + F.exp(-log_odds)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the labels of a 20% holdout set."""
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = train_toxicity_model(docs_df, labels_df.where(~is_held_out))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted,
        F.size("clauses").alias("n_clauses"),
    )
