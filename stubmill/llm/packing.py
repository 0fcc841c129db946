"""Pack tokenized documents into as few training sequences as possible, splitting only those that are too long.

Only the histogram of chunk lengths is collected to the driver. ``patterns`` builds a packing plan from it, and
Spark assigns the chunks to sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from stubmill.llm.batches import unflatten, flatten, map_batches, lengths_to_offsets
from stubmill.llm.corpus import read_table, sanitize_utf8
from stubmill.llm.patterns import PackingPattern, plan_patterns
from stubmill.llm.tokens import (
    TOKEN,
    WORD_VOCABULARY,
    DocumentEncoder,
    resolve_vocabulary_path,
)
from stubmill.operators.ordering import add_row_numbers
from stubmill.operators.scratch import materialize, release
from stubmill.session import create_local_df

SEQUENCE_TOKENS = 2048
END_ID = 0


def tokenize_and_chunk(
    docs_df: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the ids into chunks of ``capacity`` plus any remainder.

    Returns ``doc_id``, the zero-based chunk index ``piece``, its ``start`` in the document, ``length`` and ``ids``.
    A null or empty text yields one chunk containing only ``end_id``. Each row is a separate document, regardless
    of its id; other columns are ignored. Invalid UTF-8 bytes are treated as U+FFFD.
    """
    encoder = docs_df.sparkSession.sparkContext.broadcast(
        DocumentEncoder(tokenizer_file, end_id)
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in encoder.value.encode(batches):
            token_ids, doc_offsets = flatten(batch["ids"], TOKEN)
            chunk_counts = -(np.diff(doc_offsets) // -capacity)
            doc_idx = np.arange(batch.num_rows).repeat(chunk_counts)
            chunk_idx = (
                np.arange(len(doc_idx)) - lengths_to_offsets(chunk_counts)[doc_idx]
            )
            chunk_offsets = np.append(
                doc_offsets[doc_idx] + chunk_idx * capacity, len(token_ids)
            )
            columns = [
                batch["doc_id"].take(doc_idx),
                chunk_idx.astype(np.int32),
                chunk_idx * capacity,
                np.diff(chunk_offsets),
            ]
            yield pa.record_batch(
                [*columns, unflatten(token_ids, chunk_offsets)],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(
        docs_df.select(col("doc_id").cast("bigint"), sanitize_utf8("text")),
        chunk_batches,
        schema,
    )


def _build_slots(spark: SparkSession, plan: list[PackingPattern]) -> DataFrame:
    """Return one row per pattern part, with the range of row numbers it covers when chunks are sorted by length."""
    parts, num_sequences = [], 0
    for pattern in plan:
        offset = 0
        for length, per_sequence in pattern.parts:
            parts.append(
                (
                    length,
                    per_sequence,
                    num_sequences,
                    offset,
                    per_sequence * pattern.repeats,
                )
            )
            offset += per_sequence * length
        num_sequences += pattern.repeats
    rows, num_assigned = [], 0
    for *part, num_chunks in sorted(parts):
        rows.append((*part, num_assigned + 1, num_assigned + num_chunks))
        num_assigned += num_chunks
    column_names = [
        "length",
        "per_sequence",
        "first_sequence",
        "first_offset",
        "first_position",
        "last_position",
    ]
    return create_local_df(
        spark, rows, ", ".join(f"{name} bigint" for name in column_names)
    )


def pack(chunks_df: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    ``chunks_df`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns are passed
    through, but existing ``sequence_id`` and ``offset`` columns are overwritten. Chunks of equal length are
    assigned in id order, and duplicate rows each get their own slot. Empty input produces no sequences.
    """
    materialized_df = materialize(chunks_df.select("length", struct("*").alias("row")))
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, count in materialized_df.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}.")
        histogram[length] = count
    # Safe to broadcast: a plan has at most a few patterns per length, so its size is bounded by the capacity.
    slots_df = broadcast(_build_slots(chunks_df.sparkSession, plan_patterns(histogram)))
    numbered_df = add_row_numbers(
        materialized_df, ["length", "row.doc_id", "row.piece"]
    )
    release(materialized_df)
    assigned_df = numbered_df.join(slots_df, "length").filter(
        "position BETWEEN first_position AND last_position"
    )
    return assigned_df.select(
        col("row").dropFields("sequence_id", "offset").alias("row"),
        expr("first_sequence + (position - first_position) DIV per_sequence").alias(
            "sequence_id"
        ),
        expr(
            "first_offset + (position - first_position) % per_sequence * length"
        ).alias("offset"),
    ).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed chunks into one row per sequence, with their ``offsets`` and ``doc_ids``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.offset").alias("offsets"),
            col("pieces.doc_id").alias("doc_ids"),
        )
    )


def compute_packing_layout(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's sequence and offset, replacing its token ids with a checksum to avoid shuffling them."""
    chunks_df = tokenize_and_chunk(
        docs_df, resolve_vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
    )
    return pack(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def build_training_sequences(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the sequences described by ``compute_packing_layout``, including their token ids."""
    return assemble_sequences(
        pack(
            tokenize_and_chunk(
                docs_df, resolve_vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
            )
        )
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return each chunk's sequence and offset."""
    return compute_packing_layout(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
