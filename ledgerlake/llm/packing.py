"""Packing documents into training sequences by non-negative least squares.

Documents are cut into pieces no longer than the window.  Only the number of
pieces of each length matters for a good packing: combinations of up to three
lengths that fill the window exactly are listed, non-negative least squares finds
how often to use each so that together they use up the pieces, the numbers are
rounded down, and what is left is packed greedily, longest first.  This plan has a
size that depends on the window alone; Spark then deals the pieces out by their
rank among those of the same length.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import map_slices, schema_of
from ledgerlake.llm.running import running_total, salt
from ledgerlake.llm.vocabulary import token_ids
from ledgerlake.storage import new_run_folder, write_parquet

#: Parts into which the pieces of one length are dealt to be ranked.
PARTS = 1024


def cut_documents(
    docs: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids of every document, then ``end_id``, in pieces of at most ``window`` ids.

    Returns the document's id, ``start``, ``length``, ``ids`` (little-endian 32-bit
    numbers) and ``doc_tokens``.  A null or empty text has the end id alone.
    """
    name = os.path.basename(tokenizer)
    docs.sparkSession.sparkContext.addFile(tokenizer)
    end, width = np.array([end_id], "<u4").tobytes(), 4 * window

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        vocabulary = token_ids(name)
        rows, starts, pieces, totals = [], [], [], []
        for row, text in enumerate(batch.column(text_col).to_pylist()):
            ids = vocabulary.encode(text or "") + end
            for begin in range(0, len(ids), width):
                rows.append(row)
                starts.append(begin // 4)
                pieces.append(ids[begin : begin + width])
                totals.append(len(ids) // 4)
        lengths = pa.array([len(piece) // 4 for piece in pieces], pa.int64())
        columns = [batch.column(id_col).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), lengths]
        return pa.record_batch(
            [*columns, pa.array(pieces, pa.binary()), pa.array(totals, pa.int64())], [id_col, "start", "length", "ids", "doc_tokens"]
        )

    schema = schema_of(docs, [id_col], "start long, length long, ids binary, doc_tokens long")
    return map_slices(docs.select(id_col, text_col), text_col, cut, schema)


def fillings(lengths: np.ndarray, window: int) -> np.ndarray:
    """All ways to fill the window with one, two or three of ``lengths``; 0 stands for an unused place."""
    there = np.zeros(window + 1, bool)
    there[lengths] = True
    there[0] = True
    a, b = np.meshgrid(np.arange(window + 1), np.arange(window + 1), indexing="ij")
    c = window - a - b
    usable = (a >= b) & (b >= c) & (c >= 0) & there[a] & there[b] & there[np.maximum(c, 0)]
    return np.stack([a[usable], b[usable], c[usable]], axis=1)


def repeat_counts(ways: np.ndarray, wanted: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares: how often to use each way so that the lengths used come close to ``wanted``."""
    used = lambda x: np.bincount(ways.ravel(), np.repeat(x, ways.shape[1]), len(wanted)) * (np.arange(len(wanted)) > 0)
    back = lambda r: r[ways].sum(axis=1)
    probe = np.ones(len(ways))
    for _ in range(20):
        probe = back(used(probe))
        probe /= np.linalg.norm(probe)
    step = 1 / (1.1 * np.linalg.norm(back(used(probe))))
    x = ahead = np.zeros(len(ways))
    pace = 1.0
    for _ in range(steps):
        moved = np.maximum(0, ahead - step * back(used(ahead) - wanted))
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, x, pace = moved + (pace - 1) / faster * (moved - x), moved, faster
    return x


def plan_packing(counts: dict[int, int], window: int) -> list[tuple[list[int], int]]:
    """Lengths to put into one sequence, and how many such sequences, so that every piece is used exactly once."""
    left = np.zeros(window + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    plan = []

    def use(lengths: list[int], times: int) -> None:
        plan.append((lengths, times))
        for length in lengths:
            left[length] -= times

    if left[window]:
        use([window], int(left[window]))
    if left.any():
        ways = fillings(np.flatnonzero(left), window)
        if len(ways):
            often = repeat_counts(ways, left.astype(float))
            for k in np.argsort(-often, kind="stable"):
                if often[k] < 1:
                    break
                lengths = [int(length) for length in ways[k] if length]
                most = min(int(left[length]) // lengths.count(length) for length in lengths)
                if min(int(often[k]), most):
                    use(lengths, min(int(often[k]), most))
    while left.any():
        spare, space, lengths = left.copy(), window, []
        while (fitting := np.flatnonzero(spare[: space + 1])).size:
            lengths.append(int(fitting[-1]))
            spare[lengths[-1]] -= 1
            space -= lengths[-1]
        use(lengths, min(int(left[length]) // lengths.count(length) for length in set(lengths)))
    return plan


def pack_pieces(pieces: DataFrame, order: list[str], window: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` from 1 to ``window``.

    Each piece lies in one sequence, and the pieces of a sequence follow each other
    without a gap from 0.  ``order`` names the columns that tell pieces apart.
    ``pieces`` is read several times, so pass a written table.  An empty table stays empty.
    """
    spark = pieces.sparkSession
    counts = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    places, taken, sequences = [], dict.fromkeys(counts, 0), 0
    for lengths, times in plan_packing(counts, window):
        offset = 0
        for length in lengths:
            places.append((length, taken[length], taken[length] + times, sequences, offset))
            taken[length] += times
            offset += length
        sequences += times
    # At most a few rows for each length of the window, whatever the input.
    table = spark.createDataFrame(places, "place_length long, first long, past long, first_sequence long, offset long")
    ranked = pieces.withColumn("_one", F.lit(1)).withColumn("_part", salt(*order, parts=PARTS))
    ranked = running_total(ranked, ["length"], ["_part"], order, "_one", "_rank")
    here = (F.col("length") == F.col("place_length")) & (F.col("_rank") >= F.col("first")) & (F.col("_rank") < F.col("past"))
    placed = ranked.join(F.broadcast(table), here)
    return placed.withColumn("sequence_id", F.col("first_sequence") + F.col("_rank") - F.col("first")).select(
        *pieces.columns, "sequence_id", "offset"
    )


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every piece of every document with its ids and its place: ``sequence_id`` and ``offset``."""
    folder = new_run_folder(docs.sparkSession, "packing")
    # Token ids take a good part of the disk; unlike the usual codec, this one shortens frequent values.
    pieces = write_parquet(cut_documents(docs, tokenizer, window, 0, id_col, text_col), folder, compression="zstd")
    return pack_pieces(pieces, [id_col, "start"], window)
