"""Clusters of vectors around centroids, with the dimensions dealt out to tasks.

Lloyd's algorithm on whole numbers, so results are exact and the same in every
run.  Vectors are cut into blocks of columns, and a task holds one block of many
vectors.  In each round it works out its part of all distances from its slice of
the centroids; the parts are added up by key, and the nearest centroid is taken.
Which centroid a vector belongs to goes back to the blocks, and each of them adds
up its own next slice.  Only the centroids and each task's sums pass through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.batches import as_bytes, as_numbers, ship_package
from ledgerlake.storage import new_run_folder, write_parquet

#: Vectors that go through the work together.
GROUP = 1024
#: Whole numbers below this are exact in floating point.
EXACT = 2.0**53


def part_distances(block: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of vectors (rows) to centroids (columns) in one block of dimensions."""
    most = max(int(np.abs(block).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    kind = np.float64 if 4 * block.shape[1] * most**2 < EXACT else np.int64
    rows, points = block.astype(kind), centroids.astype(kind)
    return ((rows * rows).sum(axis=1)[:, None] - 2 * (rows @ points.T) + (points * points).sum(axis=1)).astype(np.int64)


def part_sums(block: np.ndarray, nearest: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of vectors of each centroid, and the sums of their components in one block of dimensions."""
    sums = [np.bincount(nearest, column, k) for column in block.T]
    return np.bincount(nearest, minlength=k), np.stack(sums, axis=1).astype(np.int64)


def column_blocks(vectors: DataFrame, id_col: str, vector_col: str, size: int, scale: int, width: int) -> DataFrame:
    """Whole-number vectors in groups, one row for each group and block of columns; the ids stand beside the first block."""
    ids = T.StructField("ids", T.ArrayType(vectors.schema[id_col].dataType))
    schema = T.StructType([*T.DataType.fromDDL("group long, part int, data binary").fields, ids])
    most = math.isqrt(2**61 // size)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = TaskContext.get().partitionId() << 32
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column(1)), size), False))
            cells = pc.list_flatten(batch.column(1)).cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
            usable = np.isfinite(cells).all(axis=1)
            names, cells = batch.column(0).filter(pa.array(usable, pa.bool_())), np.floor(cells[usable] * scale)
            if np.abs(cells).max(initial=0) > most:
                raise ValueError(f"{vector_col} has components above {most / scale}, whose distances do not fit into 64 bits")
            for begin in range(0, len(cells), GROUP):
                rows = cells[begin : begin + GROUP].astype("<i4" if np.abs(cells).max() >= 2**15 else "<i2")
                data = [bytes([rows.itemsize]) + rows[:, first : first + width].tobytes() for first in range(0, size, width)]
                parts, some = len(data), names.slice(begin, GROUP)
                beside = pa.ListArray.from_arrays(pa.array([0, *[len(some)] * parts], pa.int32()), some)
                columns = [pa.array([group] * parts, pa.int64()), pa.array(range(parts), pa.int32()), pa.array(data, pa.binary()), beside]
                yield pa.record_batch(columns, schema.names)
                group += 1

    return vectors.select(id_col, vector_col).mapInArrow(cut, schema)


def first_centroids(vectors: DataFrame, id_col: str, vector_col: str, size: int, scale: int, k: int, seed: int) -> np.ndarray:
    """The ``k`` usable vectors whose ids have the smallest hashes, as whole numbers."""
    cell = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = (F.size(vector_col) == size) & F.forall(vector_col, cell)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    rows = vectors.where(usable).orderBy(order.asc_nulls_last(), vector_col).select(vector_col).limit(k).collect()
    return np.floor(np.array([row[0] for row in rows], np.float64).reshape(-1, size) * scale).astype(np.int64)


def summed_distances(blocks: RDD, centroids: np.ndarray, width: int, partitions: int) -> RDD:
    """Distances of all vectors of each group to all centroids, added up over the blocks of columns."""
    slices = blocks.context.broadcast([centroids[:, first : first + width] for first in range(0, centroids.shape[1], width)])
    parts = blocks.map(lambda item: (item[0][1], as_bytes(part_distances(item[1], slices.value[item[0][0]]))))
    summed = parts.reduceByKey(lambda a, b: as_bytes(as_numbers(a) + as_numbers(b)), partitions)
    return summed.mapValues(lambda data: as_numbers(data).reshape(-1, len(centroids)))


def next_centroids(blocks: RDD, summed: RDD, centroids: np.ndarray, width: int, partitions: int) -> np.ndarray:
    """Each block's own new slice: the mean of the nearest vectors, rounded down; a centroid without any stays."""
    k, parts = len(centroids), range(-(-centroids.shape[1] // width))
    nearest = summed.mapValues(lambda found: as_bytes(found.argmin(axis=1)))
    # Only these few bytes a vector move; the blocks lie where their keys belong already.
    nearest = nearest.flatMap(lambda item: [((part, item[0]), item[1]) for part in parts]).partitionBy(partitions)

    def sums(items: Iterator[tuple[tuple[int, int], bytes | np.ndarray]]) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
        waiting, found = {}, {}
        for key, value in items:
            if key not in waiting:
                waiting[key] = value
                continue
            numbers, block = sorted((waiting.pop(key), value), key=lambda side: isinstance(side, np.ndarray))
            counts, total = part_sums(block, as_numbers(numbers), k)
            before = found.get(key[0], (0, 0))
            found[key[0]] = before[0] + counts, before[1] + total
        yield from found.items()

    # The numbers come first in each task, so blocks need not wait for them.  Both sides go through Python once.
    sizes, totals = np.zeros((k, 1), np.int64), np.zeros_like(centroids)
    for part, (counts, total) in nearest.union(blocks).mapPartitions(sums).collect():
        sizes[:, 0] += counts if part == 0 else 0
        totals[:, part * width : (part + 1) * width] += total
    return np.where(sizes > 0, totals // np.maximum(sizes, 1), centroids)


def cluster_vectors(
    vectors: DataFrame,
    k: int = 8,
    rounds: int = 10,
    size: int = 64,
    scale: int = 1024,
    seed: int = 3,
    width: int = 32,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """One row per usable vector: its id, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid``.

    Usable vectors have exactly ``size`` components, none of them null or not finite;
    others are left out.  Components are multiplied by ``scale`` and rounded down.
    The first centroids are the ``k`` vectors whose ids have the smallest hashes with
    ``seed``, or all where there are fewer.  Vectors as near to two centroids belong to
    the one with the smaller number.  Rows with the same id are vectors of their own,
    and a table without usable vectors gives an empty one.  ``width`` is the number of
    dimensions that a task works on.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = new_run_folder(spark, "vector-clusters")
    centroids = first_centroids(vectors, id_col, vector_col, size, scale, k, seed)
    groups = write_parquet(column_blocks(vectors, id_col, vector_col, size, scale, width), f"{folder}/blocks")
    rows = groups.select("part", "group", "data").rdd
    partitions = max(rows.getNumPartitions(), spark.sparkContext.defaultParallelism)

    def block(row: T.Row) -> tuple[tuple[int, int], np.ndarray]:
        return (row.part, row.group), np.frombuffer(row.data, f"<i{row.data[0]}", offset=1).reshape(-1, min(width, size - row.part * width))

    parts = rows.map(block)
    blocks = parts.partitionBy(partitions)
    for _ in range(rounds if len(centroids) else 0):
        moved = next_centroids(blocks, summed_distances(parts, centroids, width, partitions), centroids, width, partitions)
        if (moved == centroids).all():
            break  # further rounds would change nothing
        centroids = moved
    last = summed_distances(parts, centroids, width, partitions) if len(centroids) else spark.sparkContext.emptyRDD()
    last = last.map(lambda item: (item[0], bytearray(as_bytes(item[1].argmin(axis=1))), bytearray(as_bytes(item[1].min(axis=1)))))
    last = spark.createDataFrame(last, "group long, nearest binary, distances binary")

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                names = batch.column("ids").slice(row, 1).flatten()
                nearest, found = (as_numbers(batch.column(name)[row].as_py()) for name in ("nearest", "distances"))
                yield pa.record_batch([names, pa.array(nearest, pa.int32()), pa.array(found, pa.int64())], [id_col, "cluster", "distance"])

    schema = T.StructType([vectors.schema[id_col], *T.DataType.fromDDL("cluster int, distance long").fields])
    found = groups.where("part = 0").select("group", "ids").join(last, "group").select("ids", "nearest", "distances").mapInArrow(unpacked, schema)
    found = write_parquet(found, f"{folder}/clusters")
    sums = {row.cluster: row.total for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = [(number, sums.get(number, 0), sum(sums.values()), [int(x) for x in point]) for number, point in enumerate(centroids)]
    about = spark.createDataFrame(about, "number int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(about), F.col("cluster") == F.col("number")).drop("number")
