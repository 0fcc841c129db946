"""Document fingerprints based on FracMinHash sketches, using only native Spark expressions.

A sketch is the sorted set of shingle hashes that fall in the lowest ``1 / scale`` of the hash range
(Irber et al., "FracMinHash", 2022). A shared passage contributes the same hashes regardless of document
size, so sketches can be merged by union and a short text can be detected within a much longer one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_prepend,
    array_union,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from stubmill.llm.corpus import let, split_on_whitespace
from stubmill.operators.joins import lookup

SHINGLE_WORDS = 5
SCALE = 8


def compute_sketch(
    text: Column, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of the full text as ascending 63-bit hashes, normalizing case and whitespace.

    Text with fewer than ``shingle_words`` words is treated as one shingle. Null or empty text yields an empty
    sketch, and short text may too if no hash falls under the threshold.
    """

    def sample_shingle_hashes(words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return shiftrightunsigned(
                xxhash64(
                    *(get(words, start + offset) for offset in range(shingle_words))
                ),
                1,
            )

        hashes = transform(
            sequence(lit(0), greatest(size(words) - shingle_words, lit(0))),
            hash_shingle,
        )
        sampled_hashes = F.filter(hashes, lambda value: value <= (2**63 - 1) // scale)
        return when(size(words) > 0, sampled_hashes).otherwise(array())

    word_hashes = transform(
        split_on_whitespace(lower(text)), lambda word: xxhash64(word)
    )
    return sort_array(array_distinct(let(word_hashes, sample_shingle_hashes)))


def union_sketches(left: Column, right: Column) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    return sort_array(array_union(left, right))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of shingles in ``query`` that are also in ``reference``; null if ``query`` is empty."""
    return try_divide(size(array_intersect(query, reference)), size(query))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles; null if both sketches are empty."""
    intersection_size = size(array_intersect(left, right))
    return let(
        intersection_size,
        lambda overlap: try_divide(overlap, size(left) + size(right) - overlap),
    )


def fingerprint(
    text: Column, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return a ``sketch`` and a full-text ``digest``, which detects exact duplicates even if the sketch is empty."""
    digest = xxhash64(coalesce(text, lit("")))
    return struct(
        digest.alias("digest"),
        compute_sketch(text, scale, shingle_words).alias("sketch"),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return 1 for matching digests, otherwise the estimated Jaccard similarity, or 0 if both sketches are empty."""
    estimate = coalesce(jaccard_similarity(left["sketch"], right["sketch"]), lit(0.0))
    return when(left["digest"] == right["digest"], 1.0).otherwise(estimate)


def fingerprint_to_hex(fingerprint_col: Column) -> Column:
    """Format a fingerprint as hexadecimal: the digest followed by each sketch hash, 16 digits each."""
    hashes = array_prepend(fingerprint_col["sketch"], fingerprint_col["digest"])
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def fingerprint_documents(
    docs: DataFrame, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from ``text``. Null text is treated as empty.

    Rows are processed independently, so duplicate rows get identical fingerprints and no shuffle is needed.
    """
    return docs.withColumn(
        "fingerprint", fingerprint(col("text"), scale, shingle_words)
    )


def merge_sketches_by_group(
    fingerprinted: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge sketches per group or globally. Return one row per ``hash``, since a sketch grows with its group."""
    return fingerprinted.select(
        *group_cols, explode("fingerprint.sketch").alias("hash")
    ).distinct()


def compute_document_containment(
    fingerprinted: DataFrame, merged_sketch: DataFrame
) -> DataFrame:
    """Compute each ``doc_id``'s ``containment`` in a merged sketch of any size; null if its own sketch is empty.

    ``fingerprinted`` is scanned twice, so it should be materialized. Rows with the same id are aggregated together.
    """
    hashes = fingerprinted.select(
        "doc_id", explode_outer("fingerprint.sketch").alias("hash")
    )
    matched = lookup(
        hashes,
        merged_sketch.select("hash").distinct().withColumn("found", lit(True)),
        "hash",
    )
    return matched.groupBy("doc_id").agg(
        try_divide(count("found"), count("hash")).alias("containment")
    )
