"""Utilities for running NumPy and Arrow code on executors in size-bounded chunks."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from daybook.session import get_shared_folder
from daybook.sources.files import FileSystem

# Bytes of text a task processes at once. Intermediate arrays use roughly 20x as much memory.
CHUNK_BYTES = 4 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_WORKER_ARCHIVE_NAME = "daybook-workers.zip"
_WORKER_SETUP_LOCK = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it without installing it.

    Also limits Arrow batches to ``CHUNK_BYTES``, unless the session already sets a limit.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, CHUNK_BYTES)
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _WORKER_SETUP_LOCK:
        if not package_dir.is_dir() or any(
            name.endswith(_WORKER_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        archive_path = (
            f"{get_shared_folder(spark)}/library-{uuid.uuid4()}/{_WORKER_ARCHIVE_NAME}"
        )
        FileSystem(spark, archive_path).write(archive_path, buffer.getvalue())
        sc.addPyFile(archive_path)


def release_memory() -> None:
    """Release unused Arrow pool memory, which a reused worker would otherwise hold while idle."""
    pa.default_memory_pool().release_unused()


def map_chunks(
    spark: SparkSession,
    values: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a string or binary column as an Arrow UDF, one chunk of rows at a time."""
    prepare_workers(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch, chunk_bytes):
                yield func(batch[chunk])
        release_memory()

    return F.arrow_udf(process_batches, result_type)(values)


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` each. An oversized value gets its own chunk."""
    return split_by_budget(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def split_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices that each cost at most ``budget`` or contain a single item."""
    cumulative = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(np.searchsorted(cumulative, cumulative[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive offsets."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )
