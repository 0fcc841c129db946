"""Score document quality with a small set of interpretable rules over full-text statistics.

The rules are learned from labelled documents; see ``rules``. Scoring is a single Spark expression and needs
neither a Python UDF nor a shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    endswith,
    get,
    greatest,
    length,
    lit,
    regexp_replace,
    rtrim,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from stubmill.llm.corpus import fold, let, read_table, split_on_whitespace
from stubmill.llm.rules import RuleEnsemble, fit_rules

SAMPLE_ROWS = 20_000
QUALITY_THRESHOLD = 0.3
FOLDS, HELD_OUT_FOLD = 5, 0

# Each statistic is the fraction of a text's characters that match the character class.
CHARACTER_CLASSES = {
    "capital_share": r"\p{Lu}",
    "digit_share": r"\p{N}",
    "stop_share": r"[.,;:。，]",
    "exclamation_share": r"[!?]",
    "symbol_share": r"""[^\s.,;:。，!?'"()\-\p{L}\p{M}\p{N}]""",
}


def _ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / greatest(denominator, lit(1))


def _duplicate_ratio(items: Column) -> Column:
    return let(
        items,
        lambda array: _ratio(size(array) - size(array_distinct(array)), size(array)),
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of length, character and repetition statistics. All are 0 for null or empty text."""
    text = coalesce(text, lit(""))

    def compute_features(parsed: Column) -> Column:
        num_chars = parsed["chars"]
        words = parsed["words"]
        lines = parsed["lines"]
        non_lowercase = parsed["marks"]

        def count_chars(pattern: str) -> Column:
            return length(non_lowercase) - length(
                regexp_replace(non_lowercase, pattern, "")
            )

        bigrams = transform(
            words, lambda word, index: xxhash64(word, get(words, index + 1))
        )
        terminated_lines = F.filter(
            lines, lambda line: endswith(rtrim(line, lit(" \r")), lit("."))
        )
        features = {
            "words": size(words),
            "word_length": _ratio(num_chars - count_chars(r"\s+"), size(words)),
            "words_per_line": _ratio(size(words), size(lines)),
            "small_letter_share": _ratio(num_chars - length(non_lowercase), num_chars),
            **{
                name: _ratio(count_chars(pattern), num_chars)
                for name, pattern in CHARACTER_CLASSES.items()
            },
            "repeated_word_share": _duplicate_ratio(words),
            "repeated_pair_share": _duplicate_ratio(bigrams),
            "repeated_line_share": _duplicate_ratio(
                transform(lines, lambda line: xxhash64(line))
            ),
            "ended_line_share": _ratio(size(terminated_lines), size(lines)),
        }
        return struct(
            *(value.cast("double").alias(name) for name, value in features.items())
        )

    parsed = struct(
        length(text).alias("chars"),
        transform(split_on_whitespace(text), lambda word: xxhash64(word)).alias(
            "words"
        ),
        array_remove(split(text, "\n"), "").alias("lines"),
        # Strip lowercase and caseless letters so the other classes are counted on a much shorter string.
        regexp_replace(text, r"[\p{Ll}\p{Lo}]+", "").alias("marks"),
    )
    return let(parsed, compute_features)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> RuleEnsemble:
    """Train a model to predict ``quality`` in ``labels`` from ``text`` in ``docs``, joined on ``doc_id``.

    At most ``sample_rows`` documents are sampled by hash, and only their statistics are collected. Labels
    that are null, not 0 or 1, or match no document are ignored. If an id has several labels, the lowest is
    used. Without labels, every text scores 0.5.
    """
    sample_key = xxhash64("doc_id")
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    sampled_labels = (
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(sample_key)
        .limit(sample_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    doc_features = labelled_docs.select(
        "doc_id", "label", text_statistics(col("text")).alias("figures")
    )
    deduplicated = doc_features.groupBy("doc_id", "label").agg(
        F.min("figures").alias("figures")
    )
    sample = (
        deduplicated.select("doc_id", "label", "figures.*").toArrow().sort_by("doc_id")
    )
    features = {name: sample[name].to_numpy() for name in sample.column_names[2:]}
    return fit_rules(features, sample["label"].to_numpy().astype(np.float64))


def quality_score(model: RuleEnsemble, text: Column) -> Column:
    """Return the probability that a text is high quality. Scoring is deterministic and treats null as empty."""
    return let(text_statistics(text), model.probability)


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``threshold``, unchanged."""
    return docs.filter(quality_score(model, col("text")) >= threshold)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model with one fifth of the labels held out, then score every document."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = fold(FOLDS) == HELD_OUT_FOLD
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        quality_score(model, col("text")).alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )
