"""Helpers for running NumPy code in Spark tasks over size-bounded Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from urllib.parse import quote
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from stubmill.files import HadoopFileSystem
from stubmill.session import new_scratch_path

BATCH_BYTES = 4 << 20

_PACKAGE = Path(__file__).parents[1]
_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on executors, even when it runs from a checkout only the driver has."""
    context = spark.sparkContext
    if context in _SHIPPED_CONTEXTS or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'code')}.zip"
    fs = HadoopFileSystem(spark, path)
    fs.create(path, zip_buffer.getvalue())
    context.addPyFile(quote(fs.absolute(path), safe="/:@"))
    _SHIPPED_CONTEXTS.add(context)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""

    def map_and_release_memory(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Python workers are reused across tasks, and Arrow's pool would otherwise retain unused memory.
        for batch in func(batches):
            yield batch
            pa.default_memory_pool().release_unused()

    ship_package(df.sparkSession)
    return df.mapInArrow(map_and_release_memory, schema)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, with at most ``max_bytes`` in ``column``. An oversized row gets its own batch."""
    buffered, remaining_bytes = [], max_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        start = 0
        while start < batch.num_rows:
            stop = max(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes, "right"))
                - 1,
                start if buffered else start + 1,
            )
            buffered.append(batch[start:stop])
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if start < batch.num_rows:
                full_batch = pa.concat_batches(buffered)
                buffered = []
                remaining_bytes = max_bytes
                yield full_batch
    if buffered:
        yield pa.concat_batches(buffered)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten(
    array: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """View string or binary values as a flat ``dtype`` array plus row offsets. Nulls are treated as empty."""
    array = array.cast(pa.binary()).fill_null(b"")
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(array) + 1, 4 * array.offset).astype(
        np.int64
    )
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def unflatten(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Invert ``flatten``: return one binary value per segment of ``values``, without copying the data."""
    if values.nbytes >= 1 << 31:
        raise OverflowError("A single row takes over 2 GB.")
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def concat_by_offsets(parts: pa.Array, offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate the binary values between each pair of consecutive ``offsets``."""
    data, part_offsets = flatten(parts)
    return unflatten(data, part_offsets[offsets])
