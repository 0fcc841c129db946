"""Store a tokenized corpus as shard files, each a compressed wavelet matrix over the token ids of whole documents.

A single file supports document retrieval, range reads, token counts and token position lookups. The layout
is little-endian:

    header      "STUBWM01"; counts of bit planes, tokens, documents and non-null ids: unsigned 64-bit each
    Zstandard   document ids, then per-document token counts: signed 64-bit; then the bit planes

Documents with a null id come last. Each plane's rank directory is rebuilt on read.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    crc32,
    spark_partition_id,
    xxhash64,
)

from stubmill.files import HadoopFileSystem, get_arrow_file_system
from stubmill.llm.batches import (
    unflatten,
    flatten,
    map_batches,
    lengths_to_offsets,
    rebatch_by_size,
)
from stubmill.llm.corpus import read_table, sanitize_utf8
from stubmill.llm.tokens import (
    TOKEN,
    WORD_VOCABULARY,
    DocumentEncoder,
    resolve_vocabulary_path,
)
from stubmill.llm.wavelet import WaveletMatrix
from stubmill.operators.scratch import materialize, release
from stubmill.operators.sizing import get_shuffle_partitions
from stubmill.session import create_local_df, new_scratch_path

SHARD_TOKENS = 1 << 23
END_ID = 2

_MAGIC = b"STUBWM01"
_HEADER = struct.Struct("<8s4Q")
_MANIFEST_SCHEMA = "file string, start bigint, n_tokens bigint, n_documents bigint"
_SPAN_TOKENS = 1 << 16


@dataclass(frozen=True)
class Shard:
    """The contents of one shard file: document ids, their token offsets, and the tokens."""

    doc_ids: pa.Int64Array
    offsets: np.ndarray
    tokens: WaveletMatrix

    def write(self, path: str) -> None:
        num_docs = len(self.doc_ids)
        num_non_null = len(self.doc_ids) - self.doc_ids.null_count
        header = _HEADER.pack(
            _MAGIC, len(self.tokens.packed), self.tokens.length, num_docs, num_non_null
        )
        doc_table = np.concatenate(
            [self.doc_ids.fill_null(0).to_numpy(), np.diff(self.offsets)]
        ).astype("<i8")
        fs, fs_path = get_arrow_file_system(path)
        with fs.open_output_stream(fs_path) as file:
            file.write(header)
            file.write(
                zstandard.ZstdCompressor(write_checksum=True).compress(
                    b"".join([doc_table, self.tokens.packed])
                )
            )

    @classmethod
    def read(cls, path: str) -> Shard:
        fs, fs_path = get_arrow_file_system(path)
        with fs.open_input_file(fs_path) as file:
            magic, num_planes, num_tokens, num_docs, num_non_null = _HEADER.unpack(
                file.read(_HEADER.size)
            )
            if magic != _MAGIC:
                raise ValueError(f"{path} is no token shard.")
            body = zstandard.decompress(file.read())
        doc_ids, lengths = np.frombuffer(body, "<i8", 2 * num_docs).reshape(2, num_docs)
        matrix = WaveletMatrix(
            np.frombuffer(body, np.uint8, offset=16 * num_docs).reshape(num_planes, -1),
            num_tokens,
        )
        return cls(
            pa.array(doc_ids, mask=np.arange(num_docs) >= num_non_null),
            lengths_to_offsets(lengths),
            matrix,
        )


_ShardMapper = Callable[[Shard, int], Iterable[pa.RecordBatch]]


class TokenStore:
    """The shards in ``folder``, exposed as a single token stream with zero-based positions.

    Only files listed in the Parquet table ``manifest`` belong to the store. The manifest is written last and
    lists only the output of successful tasks, so readers never see partial output from a lost executor.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = HadoopFileSystem(spark, str(folder)).absolute(str(folder))

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_file: str | Path,
        end_id: int = END_ID,
        shard_tokens: int = SHARD_TOKENS,
    ) -> TokenStore:
        """Tokenize each ``text``, append ``end_id``, and write the documents to a new store in ``doc_id`` order.

        Null or empty text is encoded as just ``end_id``. A document longer than ``shard_tokens`` gets its own
        shard. Rows with duplicate ids are all written, ordered by text hash, and null ids sort last. Empty
        input produces a store with no shards. Invalid UTF-8 is replaced with U+FFFD, and other columns are
        ignored.
        """
        spark = docs.sparkSession
        store = cls(spark, folder)
        root = store.folder
        fs = HadoopFileSystem(spark, store.folder)
        if fs.exists(f"{root}/manifest"):
            raise FileExistsError(f"{root} already holds a token store.")
        fs.make_folder(root)
        encoder = spark.sparkContext.broadcast(DocumentEncoder(tokenizer_file, end_id))

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            start = 0
            for batch in rebatch_by_size(
                encoder.value.encode(batches), "ids", shard_tokens * TOKEN.itemsize
            ):
                (ids, offsets), file_name = (
                    flatten(batch["ids"], TOKEN),
                    f"{uuid.uuid4().hex}.wm",
                )
                Shard(batch["doc_id"], offsets, WaveletMatrix.build(ids)).write(
                    f"{root}/{file_name}"
                )
                entry = {
                    "file": file_name,
                    "start": start,
                    "n_tokens": len(ids),
                    "n_documents": batch.num_rows,
                }
                yield pa.RecordBatch.from_pylist([entry])
                start += len(ids)

        sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
        texts = docs.select(col("doc_id").cast("bigint"), "text")
        sorted_docs = texts.repartitionByRange(
            get_shuffle_partitions(spark), *sort_keys
        ).sortWithinPartitions(*sort_keys)
        shards = map_batches(
            sorted_docs.select("doc_id", sanitize_utf8("text")),
            write_partition,
            _MANIFEST_SCHEMA,
        )
        written_shards = materialize(shards.withColumn("part", spark_partition_id()))
        store._publish(written_shards)
        release(written_shards)
        return store

    def _publish(self, shards: DataFrame) -> None:
        """Convert partition-relative shard offsets to global offsets and write the manifest."""
        totals = sorted(shards.groupBy("part").sum("n_tokens").collect())
        offsets = zip(
            (partition for partition, _ in totals),
            accumulate((total for _, total in totals), initial=0),
        )
        with_offsets = shards.join(
            broadcast(create_local_df(self.spark, offsets, "part int, earlier bigint")),
            "part",
        )
        manifest = with_offsets.selectExpr(
            "file", "earlier + start AS start", "n_tokens", "n_documents"
        )
        manifest.write.parquet(f"{self.folder}/manifest")

    def manifest(self) -> DataFrame:
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    def _ask(self, shards: DataFrame, mapper: _ShardMapper, schema: str) -> DataFrame:
        """Read each shard on an executor and call ``mapper`` with the shard and its global start offset."""
        root = self.folder

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entry in batch.to_pylist():
                    yield from mapper(
                        Shard.read(f"{root}/{entry['file']}"), entry["start"]
                    )

        return map_batches(
            shards.repartition(get_shuffle_partitions(self.spark)),
            map_partition,
            schema,
        )

    def documents(self) -> DataFrame:
        """Return the ``doc_id``, ``start``, ``n_tokens`` and ``ids`` of every document."""

        def decode_documents(
            shard: Shard, shard_start: int
        ) -> Iterator[pa.RecordBatch]:
            columns = {
                "doc_id": shard.doc_ids,
                "start": shard_start + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "ids": unflatten(shard.tokens.decode().astype(TOKEN), shard.offsets),
            }
            return rebatch_by_size([pa.record_batch(columns)], "ids")

        return self._ask(
            self.manifest(),
            decode_documents,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def span(self, start: int, stop: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in ``[start, stop)``, reading only the overlapping shards."""

        def read_span(shard: Shard, shard_start: int) -> Iterator[pa.RecordBatch]:
            local_stop = min(stop - shard_start, shard.tokens.length)
            for batch_start in range(
                max(start - shard_start, 0), local_stop, _SPAN_TOKENS
            ):
                positions = np.arange(
                    batch_start, min(batch_start + _SPAN_TOKENS, local_stop)
                )
                yield pa.record_batch(
                    {
                        "position": shard_start + positions,
                        "token": shard.tokens.access(positions),
                    }
                )

        overlapping = self.manifest().filter(
            (col("start") < stop) & (col("start") + col("n_tokens") > start)
        )
        return self._ask(overlapping, read_span, "position bigint, token bigint")

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each given ``token`` without decoding any shard."""
        unique_tokens = sorted(set(tokens))

        def count_tokens(shard: Shard, _: int) -> Iterator[pa.RecordBatch]:
            token_counts = np.array(
                [shard.tokens.count(token) for token in unique_tokens], np.int64
            )
            yield pa.record_batch(
                {
                    "token": np.array(unique_tokens, np.int64),
                    "occurrences": token_counts,
                }
            )

        shard_counts = self._ask(
            self.manifest(), count_tokens, "token bigint, occurrences bigint"
        )
        return shard_counts.groupBy("token").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and ``offset`` within that document."""

        def locate_token(shard: Shard, shard_start: int) -> Iterator[pa.RecordBatch]:
            for positions in shard.tokens.locate(token):
                doc_indices = shard.offsets.searchsorted(positions, "right") - 1
                columns = [
                    shard_start + positions,
                    shard.doc_ids.take(doc_indices),
                    positions - shard.offsets[doc_indices],
                ]
                yield pa.record_batch(columns, ["position", "doc_id", "offset"])

        return self._ask(
            self.manifest(),
            locate_token,
            "position bigint, doc_id bigint, offset bigint",
        )


def sharded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token shards in the shared scratch folder, then read back a summary of each document."""
    docs = read_table(spark, data_dir, "documents")
    store = TokenStore.write(
        docs,
        new_scratch_path(spark, "tokens"),
        resolve_vocabulary_path(WORD_VOCABULARY, tokenizer_dir),
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
