"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword of +1/-1 bits. Every bit splits the languages into two classes and has its own
binary classifier over hashed byte n-grams. A text is assigned the language whose codeword has the lowest loss
under loss-weighted decoding (Escalera, Pujol and Radeva, 2010), which tolerates a few misclassified bits.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    broadcast,
    col,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from stubmill.llm.batches import flatten, map_batches, rebatch_by_size, ship_package
from stubmill.llm.corpus import fold, read_table, sanitize_utf8
from stubmill.operators.scratch import materialize, release
from stubmill.session import create_local_df

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 5_000
MAX_LANGUAGES = 256
MIN_SCORE_MARGIN = 0.05
FOLDS, HELD_OUT_FOLD = 4, 2

_NGRAM_ORDERS = (2, 3, 4)
_BUCKET_BITS = 16
_WINDOW_BYTES = 1 << 15
_SMOOTHING = 1e-6
# Weights are quantized to integers so that a text's sums do not depend on how rows are batched.
_WEIGHT_SCALE = 256
_SHARPNESS = 4.0
_LETTER_PATTERN = r"\p{L}"
_SPACE = ord(" ")
_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)
_PREDICTION_SCHEMA = "lang string, score double, ambiguous boolean"


def generate_codewords(num_languages: int) -> np.ndarray:
    """Return one codeword per language: an exhaustive code for up to six, else the best-separated random code."""
    if num_languages <= 6:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return ((splits >> np.arange(num_languages)[:, None]) & 1) * 2 - 1
    balanced_code = np.tile(
        np.arange(num_languages)[:, None] % 2 * 2 - 1,
        math.ceil(10 * math.log2(num_languages)),
    )
    rng = np.random.default_rng(0)
    candidate_codes = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        candidate_codes,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Hash the n-grams of lowercased texts in fixed-size byte windows, regardless of text length.

    Yields the slice of texts overlapping the window, their start offsets in it, and a row of buckets per n-gram
    order. Non-letter ASCII is treated as a space, and n-grams starting with two spaces map to the ignored bucket 0.
    """
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    data, offsets = flatten(pc.binary_join_element_wise(" ", lowercased, "  ", ""))
    for start in range(0, len(data), _WINDOW_BYTES):
        size = min(_WINDOW_BYTES, len(data) - start)
        letters = np.append(
            _LETTERS_ONLY[data[start : start + size + 3]], np.full(3, _SPACE, np.uint8)
        )
        four_grams = np.ndarray(size, "<u4", letters, strides=1).copy()
        ngrams = np.stack(
            [four_grams & np.uint32(256**order - 1) for order in _NGRAM_ORDERS]
        )
        buckets = (ngrams * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BUCKET_BITS)
        buckets *= (four_grams & np.uint32(0xFFFF)) != _SPACE * 0x101
        rows = slice(
            offsets.searchsorted(start, "right") - 1, offsets.searchsorted(start + size)
        )
        yield rows, np.maximum(offsets[rows] - start, 0), buckets


@dataclass(frozen=True)
class LanguageModel:
    """ECOC language classifier.

    ``code`` and ``trust`` (per-bit accuracy) have shape (languages, bits); ``weights`` has shape (buckets, bits).
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    scale: np.ndarray
    trust: np.ndarray

    @classmethod
    def from_counts(cls, languages: list[str], counts: np.ndarray) -> LanguageModel:
        """Fit one binary classifier per bit, weighting each n-gram by its log-odds between the two classes.

        The threshold lies midway between the closest languages of opposite classes, and margins are scaled so
        that the class means are 2 apart.
        """
        code = generate_codewords(len(languages))
        freqs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        weights = np.zeros((counts.shape[1], code.shape[1]), np.int32)
        bias = np.zeros(code.shape[1])
        scale = np.ones(code.shape[1])
        for bit, is_positive in enumerate(code.T > 0):
            odds = (freqs[is_positive].mean(axis=0) + _SMOOTHING) / (
                freqs[~is_positive].mean(axis=0) + _SMOOTHING
            )
            weights[:, bit] = np.round(_WEIGHT_SCALE * np.log(odds))
            means = freqs @ weights[:, bit]
            bias[bit] = (means[is_positive].min() + means[~is_positive].max()) / 2
            scale[bit] = max(
                (means[is_positive].mean() - means[~is_positive].mean()) / 2, 1.0
            )
        return cls(languages, code, weights, bias, scale, np.ones(code.shape))

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each classifier's margin for each text. The sign is the predicted bit."""
        sums = np.zeros((len(texts), self.code.shape[1]), np.int64)
        ngram_counts = np.zeros(len(texts), np.int64)
        for rows, offsets, buckets in _hash_ngrams(texts):
            byte_weights = sum(
                self.weights.take(order_buckets, axis=0) for order_buckets in buckets
            )
            sums[rows] += np.add.reduceat(byte_weights, offsets, dtype=np.int32)
            ngram_counts[rows] += np.add.reduceat(
                np.count_nonzero(buckets, axis=0), offsets
            )
        return (sums / np.maximum(ngram_counts, 1)[:, None] - self.bias) / self.scale

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return each codeword's exponential loss, weighting bits by their accuracy for that language."""
        bit_weights = self.trust / self.trust.sum(axis=1, keepdims=True)
        margins = np.clip(margins, -2, 2)
        return (
            np.exp(-margins) @ (bit_weights * (self.code > 0)).T
            + np.exp(margins) @ (bit_weights * (self.code < 0)).T
        )

    def decide(
        self, texts: pa.Array, min_margin: float = MIN_SCORE_MARGIN
    ) -> pa.StructArray:
        is_valid = (
            pc.match_substring_regex(texts, _LETTER_PATTERN)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        is_valid = is_valid & bool(self.languages)
        labels = np.zeros(len(texts), np.int64)
        score = np.ones(len(texts))
        ambiguous = np.zeros(len(texts), bool)
        if len(self.languages) > 1:
            losses = self.losses(self.margins(texts))
            labels, (best_loss, second_loss) = (
                losses.argmin(axis=1),
                np.sort(losses, axis=1)[:, :2].T,
            )
            score = 1 / np.exp(_SHARPNESS * (best_loss[:, None] - losses)).sum(axis=1)
            ambiguous = second_loss - best_loss < min_margin * (second_loss + best_loss)
        langs = pa.array([UNDETERMINED, *self.languages]).take((labels + 1) * is_valid)
        return pa.StructArray.from_arrays(
            [langs, score * is_valid, ambiguous | ~is_valid],
            ["lang", "score", "ambiguous"],
        )

    def predict(self, text: Column, min_margin: float = MIN_SCORE_MARGIN) -> Column:
        """Classify the full text, returning a struct of ``lang``, a ``score`` from 0 to 1 and an ``ambiguous`` flag.

        A prediction is ambiguous if the two lowest losses differ by less than ``min_margin`` times their sum. Ties
        are broken alphabetically. If the text is null or has no letters, or the model has no languages, the
        result is "und", ambiguous, with score 0. Invalid UTF-8 bytes are treated as U+FFFD.
        """
        ship_package(SparkSession.active())

        def predict_batch(texts: pa.Array) -> pa.Array:
            batches = rebatch_by_size([pa.record_batch({"text": texts})], "text")
            return pa.concat_arrays(
                [self.decide(batch["text"], min_margin) for batch in batches]
            )

        return arrow_udf(predict_batch, _PREDICTION_SCHEMA)(make_valid_utf8(text))


def _count_ngrams(sample_df: DataFrame, num_languages: int) -> np.ndarray:
    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            for label in batch["label"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["label"], label))
                histogram = sum(
                    np.bincount(buckets.ravel(), minlength=1 << _BUCKET_BITS)
                    for *_, buckets in _hash_ngrams(texts)
                )
                used_buckets = np.flatnonzero(histogram[1:]) + 1
                yield pa.record_batch(
                    {
                        "cell": (label << _BUCKET_BITS) + used_buckets,
                        "seen": histogram[used_buckets],
                    }
                )

    cell_counts = (
        map_batches(sample_df, count_buckets, "cell bigint, seen bigint")
        .groupBy("cell")
        .sum("seen")
        .toArrow()
    )
    counts = np.zeros((num_languages, 1 << _BUCKET_BITS))
    counts.flat[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
    return counts


def _bit_accuracy(sample_df: DataFrame, model: LanguageModel) -> np.ndarray:
    """Return the Laplace-smoothed accuracy of each bit's classifier for each language."""
    num_bits = model.code.shape[1]

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            labels = batch["label"].to_numpy()
            is_correct = model.margins(batch["text"]) * model.code[labels] > 0
            yield pa.record_batch(
                {
                    "cell": (labels[:, None] * num_bits + np.arange(num_bits)).ravel(),
                    "hit": is_correct.ravel(),
                }
            )

    hits_df = map_batches(sample_df, evaluate_batches, "cell bigint, hit boolean")
    accuracy = np.full(model.code.shape, 0.5)
    for cell, hit_rate in (
        hits_df.groupBy("cell")
        .agg(expr("(count_if(hit) + 1) / (count(*) + 2)"))
        .collect()
    ):
        accuracy.flat[cell] = hit_rate
    return accuracy


def fit_language_model(
    docs_df: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE
) -> LanguageModel:
    """Fit a model on the full ``text`` and ``lang`` of about ``sample_per_language`` hash-sampled rows per language.

    Rows with no language or no letters are ignored, and empty input gives a model with no languages. Only counts
    per language and bucket are collected to the driver. Raises ``ValueError`` for more than 256 languages.
    """
    labelled_df = docs_df.select("doc_id", "text", "lang").filter(
        col("lang") != UNDETERMINED
    )
    lang_counts = sorted(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    rates = [(lang, sample_per_language / count) for lang, count in lang_counts]
    sample_df = labelled_df.join(
        broadcast(
            create_local_df(docs_df.sparkSession, rates, "lang string, rate double")
        ),
        "lang",
    )
    sample_df = sample_df.filter(
        pmod(xxhash64("doc_id", "text"), lit(1 << 40)) < col("rate") * (1 << 40)
    )
    materialized_df = materialize(
        sample_df.filter(col("text").rlike(_LETTER_PATTERN)).select(
            "lang", sanitize_utf8("text")
        )
    )
    languages = sorted(
        lang for (lang,) in materialized_df.select("lang").distinct().collect()
    )
    label = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    train_df = materialized_df.select(label.alias("label"), "text")
    model = LanguageModel.from_counts(
        languages, _count_ngrams(train_df, len(languages))
    )
    if len(languages) > 1:
        model = replace(model, trust=_bit_accuracy(train_df, model))
    release(materialized_df)
    return model


def filter_by_language(
    docs_df: DataFrame, model: LanguageModel, languages: Collection[str] | None = None
) -> DataFrame:
    """Return, unchanged, the rows whose text is unambiguously in one of ``languages`` (default: any in the model).

    If the model has no languages and ``languages`` is not given, every row whose text contains a letter is kept.
    """
    if not model.languages and languages is None:
        return docs_df.filter(col("text").rlike(_LETTER_PATTERN))
    pred = model.predict(col("text"))
    return docs_df.filter(
        ~pred["ambiguous"]
        if languages is None
        else ~pred["ambiguous"] & pred["lang"].isin(*languages)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of the documents from training."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = fold(FOLDS) == HELD_OUT_FOLD
    model = fit_language_model(docs_df.filter(~is_held_out))
    predictions_df = docs_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        model.predict(col("text")).alias("found"),
    )
    return predictions_df.selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "found.ambiguous",
    )
