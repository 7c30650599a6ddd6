"""Document fingerprints from content-defined chunks.

A gear hash runs over the bytes of a text and depends on the last 32 of them
only.  Chunks end where it has certain bits clear, so a change moves the
boundaries near it and no others.  Normalised boundaries keep chunk lengths close
together: more bits must be clear before the usual length than after it.  The
fingerprint is the set of chunk digests with their lengths, and the share of a
text's length whose chunks another text has too measures containment.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import map_slices, schema_of, ship_package

SHORTEST, USUAL, LONGEST = 24, 64, 256
#: Bits that must be clear at a boundary before and after the usual length.
STRICT, LOOSE = np.uint32(0x7F << 25), np.uint32(0x1F << 27)

#: Documents are compared in ranges of their ids: so many at least, and one more for each ``RANGE_BYTES`` of text.
RANGES, RANGE_BYTES = 256, 1 << 30

_GEAR = np.random.default_rng(13).integers(0, 1 << 32, 256, dtype=np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At every byte, the gear hash of the 32 bytes up to it: the sums of ever longer runs are put together."""
    hashes = _GEAR[data]
    for width in (1, 2, 4, 8, 16):
        longer = hashes.copy()
        longer[width:] += hashes[:-width] << np.uint32(width)
        hashes = longer
    return hashes


def chunk_ends(data: np.ndarray) -> list[int]:
    """Where the chunks of a text end."""
    hashes = gear_hashes(data)
    loose = np.flatnonzero((hashes & LOOSE) == 0)
    strict = loose[(hashes[loose] & STRICT) == 0].tolist()
    loose, end, ends = loose.tolist(), 0, []
    while end < len(data):
        usual, last = end + USUAL, min(end + LONGEST, len(data))
        k = bisect_left(strict, end + SHORTEST)
        if k < len(strict) and strict[k] < min(usual, last):
            end = strict[k] + 1
        else:
            k = bisect_left(loose, usual)
            end = loose[k] + 1 if k < len(loose) and loose[k] < last else last
        ends.append(end)
    return ends


def chunk_lengths(text: str | None) -> dict[str, int]:
    """Digest and length of each distinct chunk of a text; none for a null or empty one."""
    data = (text or "").encode("utf-8")
    if not data:
        return {}
    chunks, begin = {}, 0
    for end in chunk_ends(np.frombuffer(data, np.uint8)):
        chunks[hashlib.blake2b(data[begin:end], digest_size=6).hexdigest()] = end - begin
        begin = end
    return chunks


def written(chunks: dict[str, int]) -> str:
    """A fingerprint as text: every digest with its length in hexadecimal, in order."""
    return " ".join(f"{digest}{chunks[digest]:x}" for digest in sorted(chunks))


def containment(chunks: dict[str, int], other: dict[str, int]) -> float:
    """The share of a text's chunks, by length, that the other text has too; 1 if both are empty, 0 if one is."""
    if not chunks or not other:
        return float(not chunks and not other)
    return sum(length for digest, length in chunks.items() if digest in other) / sum(chunks.values())


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``fingerprint``, which is empty for a null or empty text."""

    def marked(batch: pa.RecordBatch) -> pa.RecordBatch:
        marks = [written(chunk_lengths(text)) for text in batch.column(text_col).to_pylist()]
        return pa.record_batch([batch.column(id_col), pa.array(marks, pa.string())], [id_col, "fingerprint"])

    return map_slices(docs.select(id_col, text_col), text_col, marked, schema_of(docs, [id_col], "fingerprint string"))


def ranges_with_next(docs: DataFrame, id_col: str, text_col: str, ranges: int) -> DataFrame:
    """Documents dealt to ranges of their ids, highest first, each range followed by the first document of the next.

    ``range`` is the range and ``guest`` marks that extra row; the last range is
    followed by the very first document.  Texts are moved once.
    """
    value = F.coalesce(F.col(id_col).cast("double"), F.lit(-1.7e308))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), value.alias("value"))
    shares = [k / ranges for k in range(1, ranges)]
    edges = rows.where("id is not null").approxQuantile("value", shares, 0.1 / ranges) if shares else []
    splits = [-float("inf"), *sorted(set(edges)), float("inf")]
    dealt = Bucketizer(splits=splits, inputCol="value", outputCol="range").transform(rows) if len(splits) > 2 else rows.withColumn("range", F.lit(0.0))
    firsts = dealt.groupBy("range").agg(F.max("id").alias("first")).orderBy(F.desc("range")).collect()  # one row a range
    hosts = [(following.first, host.range) for host, following in zip(firsts, [*firsts[1:], *firsts[:1]])]
    guests = docs.sparkSession.createDataFrame(hosts, schema_of(rows, ["id"], "host double")).withColumnRenamed("id", "first")
    visiting = dealt.join(F.broadcast(guests), F.col("id").eqNullSafe(F.col("first")))
    own = dealt.select("range", "id", "text", F.lit(False).alias("guest"))
    return own.unionByName(visiting.select(F.col("host").alias("range"), "id", "text", F.lit(True).alias("guest")))


def edited(text: str, following: str) -> str:
    """``text`` with its second half replaced by as much of the start of the following text as there is."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranges: int | None = None) -> DataFrame:
    """Fingerprint every document and its edited text, and measure how much of it the edited and the next text hold.

    The next document is the one with the next lower id (after the lowest: the
    highest).  The edited text has its second half replaced by the start of the
    next document.  Returned are the id, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    Null texts count as empty, null ids come last, and rows with equal ids follow
    each other in the order of their texts.  The number of ``ranges`` that tasks work
    on follows from the bytes of all texts unless it is given.
    """
    ship_package(docs.sparkSession)
    if ranges is None:
        ranges = RANGES + (docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // RANGE_BYTES
    rows = ranges_with_next(docs, id_col, text_col, ranges)
    rows = rows.repartition("range").sortWithinPartitions("range", "guest", F.desc("id"), "text")
    names = [id_col, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    schema = schema_of(docs, [id_col], "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, done = None, []
        for batch in batches:
            kind = batch.schema.field("id").type
            columns = (batch.column(name) for name in ("range", "id", "text", "guest"))
            for place, number, text, guest in zip(*columns):
                place, text, guest = place.as_py(), text.as_py() or "", guest.as_py()
                chunks = chunk_lengths(text)
                if waiting and waiting[0] == place:
                    _, before, own, own_chunks = waiting
                    changed = edited(own, text)
                    changed_chunks = chunk_lengths(changed)
                    digest = hashlib.sha256(changed.encode("utf-8")).hexdigest()
                    done.append((
                        before, len(own), digest, written(own_chunks), written(changed_chunks),
                        containment(own_chunks, changed_chunks), containment(own_chunks, chunks),
                    ))
                waiting = None if guest else (place, number.as_py(), text, chunks)
                if len(done) >= 500:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), kinds(kind))], names)
                    done = []
        if done:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), kinds(kind))], names)

    def kinds(kind: pa.DataType) -> list[pa.DataType]:
        return [kind, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]

    return rows.mapInArrow(compared, schema)
