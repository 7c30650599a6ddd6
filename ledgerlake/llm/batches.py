"""Arrow batches inside tasks: slices of bounded size and a helper to map over them."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per application, so that their Python can import it."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = Path(__file__).resolve().parents[1]
        archive = Path(tempfile.mkdtemp(prefix="ledgerlake-package-")) / package.name
        context.addPyFile(shutil.make_archive(str(archive), "zip", package.parent, package.name))
        _shipped.add(context.applicationId)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` whose texts add up to about ``max_bytes``; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // max_bytes
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for begin, end in zip(edges, edges[1:]):
        if end > begin:
            yield batch.slice(begin, end - begin)


def map_slices(
    df: DataFrame,
    column: str,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: T.StructType | str,
    max_bytes: int = 1 << 20,
) -> DataFrame:
    """Apply ``function`` to slices of at most about ``max_bytes`` of text, so that memory stays bounded."""

    ship_package(df.sparkSession)

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, column, max_bytes):
                yield function(rows)

    return df.mapInArrow(over, schema)


def schema_of(df: DataFrame, kept: list[str], added: str) -> T.StructType:
    """The fields ``kept`` of ``df`` followed by the fields that the text ``added`` declares."""
    return T.StructType([df.schema[name] for name in kept] + T.DataType.fromDDL(added).fields)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column end to end, and where each text begins (one more: the end); null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def as_bytes(numbers: np.ndarray) -> bytes:
    """Whole numbers that are never negative in as few bytes as they need; the first byte says how many each takes."""
    numbers = numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))
    return bytes([numbers.itemsize]) + numbers.tobytes()


def as_numbers(data: bytes) -> np.ndarray:
    """What ``as_bytes`` wrote."""
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype(np.int64)
