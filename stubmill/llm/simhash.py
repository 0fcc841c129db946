"""Detect near-duplicate documents with SimHash and pigeonhole blocking.

If two fingerprints differ in at most d bits and are split into d + 1 blocks, at least one block must match.
Distinct fingerprints are therefore bucketed by block, and Hamming distance is verified only within buckets.
An oversized bucket, caused by a large duplicate cluster or simply a large corpus, is split the same way on
the bits that still vary within it, unless its members are already in one component. No connectivity is lost,
and the size of any bucket a task holds is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    lower,
    lpad,
    size,
    struct,
)
from xxhash import xxh64_intdigest

from stubmill.llm.batches import map_batches, rebatch_by_size
from stubmill.llm.corpus import ROW_KEY, with_row_key, let, read_table, row_key_columns
from stubmill.operators.graphs import connected_components
from stubmill.operators.joins import lookup
from stubmill.operators.ordering import top_n_per_group
from stubmill.operators.scratch import materialize, materialize_with_metrics
from stubmill.session import create_local_df

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_BUCKET_ROWS = 1024
LINKS_PER_TASK = 1_000_000
SEED = 42

_HASHES_PER_STEP = 1 << 15
_EDGE_SCHEMA = "one bigint, other bigint"


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of UTF-8 text as a signed integer: the bitwise majority of its word shingle hashes.

    Lowercasing and whitespace splitting are ASCII-only. Text shorter than one shingle is treated as a single
    shingle, and text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_STEP):
        bits = np.unpackbits(
            hashes[start : start + _HASHES_PER_STEP].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            fingerprints = [
                simhash(text or b"", shingle_words)
                for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    keyed_docs = docs.select(
        col("doc_id").cast("bigint"), *row_key_columns(), col("text").cast("binary")
    )
    return materialize(
        map_batches(
            keyed_docs,
            fingerprint_partition,
            "doc_id bigint, id_hash bigint, text_hash bigint, fingerprint bigint",
        )
    )


def _union_and_compress(
    parent: np.ndarray, roots: np.ndarray, smaller_roots: np.ndarray
) -> np.ndarray:
    """Merge ``roots`` into ``smaller_roots`` in a union-find forest, then apply full path compression."""
    np.minimum.at(parent, roots, smaller_roots)
    while (parent[parent] != parent).any():
        parent = parent[parent]
    return parent


def _roots_to_edges(nodes: np.ndarray, parent: np.ndarray) -> np.ndarray:
    return np.stack([nodes, nodes[parent]])[:, parent != np.arange(len(nodes))]


def _contract_edges(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Reduce edges to a spanning forest that connects each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([one, other]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        parent = _union_and_compress(
            parent, endpoints.max(axis=0), endpoints.min(axis=0)
        )
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return _roots_to_edges(nodes, parent)


def _contract_adjacency_matrix(bucket: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Like ``_contract_edges``, but for an adjacency matrix, as duplicate clusters have too many edges to list."""
    parent = np.arange(len(bucket), dtype=np.min_scalar_type(len(bucket)))
    while (
        (min_roots := np.where(adjacency, parent, len(bucket)).min(axis=1)) != parent
    ).any():
        parent = _union_and_compress(parent.copy(), parent, min_roots)
    return _roots_to_edges(bucket, parent)


def _verified(members: DataFrame, max_distance: int) -> DataFrame:
    """Return edges connecting each bucket's fingerprints within ``max_distance``, always fewer than its members."""

    def verify_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["members"].values.to_numpy()
            edges = [np.empty((2, 0), np.int64)]
            for start, stop in pairwise(batch["members"].offsets.to_pylist()):
                bucket = np.sort(fingerprints[start:stop])
                adjacency = (
                    np.bitwise_count((bucket[:, None] ^ bucket).view(np.uint64))
                    <= max_distance
                )
                if np.count_nonzero(adjacency) > len(bucket):
                    edges.append(_contract_adjacency_matrix(bucket, adjacency))
            yield pa.record_batch(list(np.hstack(edges)), ["one", "other"])

    buckets = members.groupBy("bucket").agg(
        collect_list("fingerprint").alias("members")
    )
    return map_batches(
        buckets.filter(size("members") > 1).select("members"),
        verify_buckets,
        _EDGE_SCHEMA,
    )


def _block_masks(varying_bits: Column, num_blocks: int) -> Column:
    """Distribute the set bits of ``varying_bits`` round-robin across ``num_blocks`` masks."""
    all_bits = array(*(lit(value) for value in (np.int64(1) << np.arange(64)).tolist()))

    def build_mask(bits: Column, block: int) -> Column:
        block_bits = F.filter(bits, lambda _, index: index % num_blocks == block)
        return aggregate(
            block_bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    set_bits = F.filter(all_bits, lambda bit: varying_bits.bitwiseAND(bit) != 0)
    return let(
        set_bits,
        lambda bits: array(*(build_mask(bits, block) for block in range(num_blocks))),
    )


def _find_oversized_buckets(
    bucketed: DataFrame, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Return oversized buckets and how to split them. ``joined`` flags those already within one component."""
    buckets = bucketed.groupBy("bucket").agg(
        count("*").alias("size"),
        expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
        expr("min(`group`) = max(`group`) AS joined"),
    )
    # Sub-buckets are assigned by hash, so target a size six standard deviations below the limit.
    target_rows = max(max_bucket_rows - 6 * max_bucket_rows**0.5, 0.01)
    # A bucket with at most max_distance varying bits cannot be split, but is small anyway.
    return buckets.filter(
        (col("size") > max_bucket_rows) & (bit_count("varying") > max_distance)
    ).select(
        "bucket",
        "joined",
        ceil(col("size") / target_rows).alias("parts"),
        _block_masks(col("varying"), max_distance + 1).alias("masks"),
    )


def _with_group(df: DataFrame, components: DataFrame) -> DataFrame:
    with_component = lookup(
        df, components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    return with_component.withColumn(
        "group", coalesce("component", "fingerprint")
    ).drop("component")


def find_hamming_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Map each distinct ``fingerprint``, as ``node``, to the minimum of its ``component`` under ``max_distance``."""
    if not 0 <= max_distance <= 10:
        raise ValueError(
            "Blocks of a 64-bit fingerprint separate nothing beyond a distance of 10."
        )
    num_blocks = max_distance + 1
    masks = array(
        *(
            lit(int((np.int64(1) << np.arange(block, 64, num_blocks)).sum()))
            for block in range(num_blocks)
        )
    )
    members = fingerprints.withColumns(
        {"group": col("fingerprint"), "bucket": lit(0), "masks": masks}
    )
    components = create_local_df(fingerprints.sparkSession, [], _EDGE_SCHEMA)
    while True:
        bucketed = members.withColumn("mask", explode("masks"))
        bucketed = bucketed.select(
            "fingerprint",
            "group",
            expr("xxhash64(bucket, mask, fingerprint & mask) AS bucket"),
        )
        unresolved_count = expr("count_if(NOT joined) AS open")
        oversized, metrics = materialize_with_metrics(
            _find_oversized_buckets(bucketed, max_distance, max_bucket_rows),
            unresolved_count,
        )
        candidates = materialize(
            lookup(bucketed, oversized, "bucket").filter("joined IS NOT TRUE")
        )
        # Salt oversized buckets. Searching the sub-buckets connects most of a duplicate cluster before it is split.
        salted = candidates.withColumn(
            "bucket",
            expr("xxhash64(bucket, pmod(xxhash64(bucket, fingerprint), parts))"),
        )
        components = _compute_components(
            _verified(salted, max_distance).union(components).distinct()
        )
        if not metrics["open"]:
            return components
        members = _with_group(candidates.filter("NOT joined"), components)


def _compute_components(edges: DataFrame) -> DataFrame:
    """Find connected components, first contracting bounded chunks of edges locally to save most distributed passes."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            chunk = pa.Table.from_batches(
                [first_batch, *islice(batches, LINKS_PER_TASK // first_batch.num_rows)]
            )
            yield pa.record_batch(
                list(
                    _contract_edges(chunk["one"].to_numpy(), chunk["other"].to_numpy())
                ),
                ["one", "other"],
            )

    materialized, metrics = materialize_with_metrics(edges, count("*").alias("links"))
    contracted = map_batches(
        materialized.coalesce(metrics["links"] // LINKS_PER_TASK + 1),
        contract_partition,
        _EDGE_SCHEMA,
    )
    return connected_components(contracted, "one", "other")


def _group_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Return each row's id, row key and ``fingerprint``, with its component's smallest fingerprint as ``group``."""
    fingerprinted = _compute_fingerprints(docs, shingle_words)
    unique_fingerprints = materialize(fingerprinted.select("fingerprint").distinct())
    return _with_group(
        fingerprinted,
        find_hamming_components(unique_fingerprints, max_distance, max_bucket_rows),
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null, empty and blank texts have fingerprint 0 and are matched like any other; long texts are not
    truncated. Every input row produces one output row, including duplicates. Rows with a null id still connect
    others, but ``component_id`` is null only if all ids in the component are. Other columns are ignored, and
    ``max_bucket_rows`` affects performance but never the result.
    """
    grouped_docs = materialize(
        _group_documents(docs, shingle_words, max_distance, max_bucket_rows).drop(
            *ROW_KEY
        )
    )
    groups = grouped_docs.groupBy("group").agg(
        F.min("doc_id").alias("least"), count("*").alias("size")
    )
    with_min_id = lookup(
        grouped_docs, materialize(groups.filter("size > 1").drop("size")), "group"
    )
    return with_min_id.selectExpr(
        "doc_id", "fingerprint", "coalesce(least, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group: the one with the smallest id, unchanged.

    Null ids sort last, and ties are broken by text hash.
    """
    min_key = F.min(struct(col("doc_id").isNull(), "doc_id", *ROW_KEY)).alias("first")
    canonical_keys = (
        _group_documents(docs, shingle_words, max_distance, max_bucket_rows)
        .groupBy("group")
        .agg(min_key)
    )
    deduplicated = top_n_per_group(with_row_key(docs), ROW_KEY, ["doc.doc_id"], 1)
    return deduplicated.join(
        canonical_keys.select("first.id_hash", "first.text_hash"), ROW_KEY, "semi"
    ).select("doc.*")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest document id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
