"""Near-duplicate documents by SetSketch registers.

A document's set of five-word shingles is summed up by registers: each holds the
exponent, in a fixed base, of the least of exponentially distributed hash values
of the set's members.  Registers of two parts of a set merge by maximum, and two
sets agree in a register about as often as they share members.  Runs of
registers serve as bucket keys; documents that meet in a bucket are weighed by
the likelihood of all their registers, and those that may be similar are
compared on their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import map_slices, schema_of
from ledgerlake.llm.components import connected_components
from ledgerlake.llm.shingles import shingle_sets
from ledgerlake.storage import new_run_folder, write_parquet

#: Similarity (intersection over union, in percent) from which documents are linked.
THRESHOLD = 75
#: Two sets at the threshold share no bucket once in 200,000 times: (1 - 0.75^4)^32.
BANDS, BAND_ROWS = 32, 4
REGISTERS = BANDS * BAND_ROWS
#: Base of the registers and the rate of the exponential hash values.
REGISTER_BASE, RATE = 1.001, 20.0
#: Pairs whose most likely similarity is lower than this (over five standard errors below the threshold) are not compared.
LIKELY = 0.55
#: Weight of the documents that a task compares at once; one weighs its number of shingles plus ``EACH``.
BLOCK, EACH = 1 << 20, 512
#: Ids are sent to every task if they take at most so many bytes there; one takes its length plus ``EACH_ID``.
SENT, EACH_ID = 64 << 20, 48

_RNG = np.random.default_rng(11)
_SEEDS = _RNG.integers(0, 1 << 63, REGISTERS, dtype=np.uint64)
_FACTORS = _RNG.integers(0, 1 << 62, REGISTERS, dtype=np.uint64) * np.uint64(4) + np.uint64(1)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """A row of registers for each set; the row of an empty set is all zeros."""
    registers = np.zeros((len(sets), REGISTERS), np.uint16)
    filled = np.array([len(s) > 0 for s in sets], bool)
    if filled.any():
        members = np.concatenate([s for s in sets if len(s)])
        starts = np.concatenate([[0], np.cumsum([len(s) for s in sets if len(s)])[:-1]])
        least = np.empty((len(starts), REGISTERS), np.uint64)
        for k in range(REGISTERS):
            least[:, k] = np.minimum.reduceat((members ^ _SEEDS[k]) * _FACTORS[k], starts)
        waits = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / RATE
        registers[filled] = np.clip(np.floor(1 - np.log(waits) / np.log(REGISTER_BASE)), 0, 65535).astype(np.uint16)
    return registers


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Registers of the union of two sets."""
    return np.maximum(a, b)


def likely_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely similarity of each pair of sets, from all registers (rows) and the sets' sizes together.

    A register is larger for one set, larger for the other, or equal; for a given
    similarity each has a known chance, and the similarity that makes the seen
    counts most likely is looked up on a grid.
    """
    above, below = (a > b).sum(axis=-1)[..., None], (a < b).sum(axis=-1)[..., None]
    share = (n_a / np.maximum(n_a + n_b, 1))[..., None]
    grid = np.linspace(0, 1, 101) * np.minimum(share, 1 - share) / np.maximum(np.maximum(share, 1 - share), 1e-12)
    chance = lambda x: np.clip(-np.log1p(-np.clip(x, 0, 1) * (REGISTER_BASE - 1) / REGISTER_BASE) / np.log(REGISTER_BASE), 1e-12, 1)
    more, less = chance(share - (1 - share) * grid), chance(1 - share - share * grid)
    equal = np.clip(1 - more - less, 1e-12, 1)
    odds = above * np.log(more) + below * np.log(less) + (a.shape[-1] - above - below) * np.log(equal)
    return np.take_along_axis(grid, odds.argmax(axis=-1)[..., None], axis=-1)[..., 0]


def sketch_documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``n_shingles``, a digest that only equal sets share, registers and bucket keys of every document."""

    def sketched(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch.column("text"))
        registers = sketches(sets)
        digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
        return pa.record_batch(
            [
                batch.column("id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array([r.tobytes() for r in registers], pa.binary()),
            ],
            ["id", "n_shingles", "digest", "registers"],
        )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_slices(rows, "text", sketched, schema_of(rows, ["id"], "n_shingles long, digest binary, registers binary"))


def with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose ``id`` is one of ``ids``.

    Few ids go to the texts.  Texts are shuffled to the ids only where these take
    more than ``SENT`` bytes.
    """
    weight = ids.agg(F.sum(F.octet_length(F.col("id").cast("string")) + EACH_ID)).first()[0] or 0
    return rows.join(F.broadcast(ids) if weight <= SENT else ids, "id", "left_semi")


def full_sets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` and the full sorted set of shingles (``members``) of every document."""

    def listed(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch.column("text"))
        ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        values = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
        return pa.record_batch([batch.column("id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))], ["id", "members"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_slices(rows, "text", listed, schema_of(rows, ["id"], "members array<long>"))


def likely_pairs(pairs: DataFrame) -> DataFrame:
    """Of pairs with both sides' registers and sizes, the ids of those that may be similar."""

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 2000):
                rows = batch.slice(begin, 2000)
                side = lambda name: np.frombuffer(b"".join(rows.column(name).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                size = lambda name: rows.column(name).to_numpy().astype(float)
                near = likely_similarity(side("registers_a"), side("registers_b"), size("n_a"), size("n_b")) >= LIKELY
                yield rows.select(["a", "b"]).filter(pa.array(near))

    return pairs.mapInArrow(likely, schema_of(pairs, ["a", "b"], "_ int")[:2])


def similar(n_a: Column, n_b: Column, shared: Column) -> Column:
    """True for set sizes and an intersection that reach the threshold."""
    return shared * 100 >= (n_a + n_b - shared) * THRESHOLD


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of pairs ``a``, ``b``, those whose full sets reach the threshold."""
    left = sets.select(F.col("id").alias("a"), F.col("members").alias("members_a"))
    right = sets.select(F.col("id").alias("b"), F.col("members").alias("members_b"))
    both = pairs.join(right, "b").join(left, "a")
    shared = F.size(F.array_intersect("members_a", "members_b"))
    return both.where(similar(F.size("members_a"), F.size("members_b"), shared)).select("a", "b")


def links_in_blocks(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """All remaining links inside groups, one link for each two components that meet.

    ``rows`` has ``head`` (the group), ``id``, ``component``, ``n`` (the set's size) and
    ``registers``; ``sets`` has the ``members`` of each id.  A group is cut into blocks
    of about the weight ``BLOCK``, and a task compares one block with itself or with
    another.  It returns fewer links than it has rows.
    """
    counts = rows.groupBy("head").agg(F.ceil(F.sum(F.col("n") + EACH) / BLOCK).cast("int").alias("blocks"))
    dealt = rows.join(counts, "head").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = dealt.withColumn("other", other).select(
        "head", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"),
        "own", "id", "component", "registers",
    ).join(sets, "id")
    schema = schema_of(dealt.select(F.col("id").alias("a"), F.col("id").alias("b")), ["a", "b"], "_ int")[:2]

    def linked(table: pa.Table) -> pa.Table:
        ids, parts, own = (table.column(name).to_pylist() for name in ("id", "component", "own"))
        registers = np.frombuffer(b"".join(table.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
        sets = [s.values.to_numpy().view(np.uint64) for s in table.column("members").combine_chunks()]
        sizes = np.array([len(s) for s in sets], float)
        above = {part: part for part in parts}

        def top(part):
            while above[part] != part:
                above[part] = part = above[above[part]]
            return part

        apart = table.column("first")[0].as_py() != table.column("second")[0].as_py()
        found = []
        for k in range(1, len(ids)):
            # About as many registers are equal as the sets are similar; the likelihood is worked out only where that is near enough.
            some = np.flatnonzero((registers[:k] == registers[k]).sum(axis=1) >= LIKELY * REGISTERS)
            near = likely_similarity(registers[some], registers[k][None, :], sizes[some], np.full(len(some), sizes[k])) >= LIKELY
            for j in some[near]:
                if (apart and own[j] == own[k]) or top(parts[j]) == top(parts[k]):
                    continue
                shared = len(np.intersect1d(sets[j], sets[k], assume_unique=True))
                if shared * 100 >= (sizes[j] + sizes[k] - shared) * THRESHOLD:
                    above[top(parts[j])] = top(parts[k])
                    found.append((ids[j], ids[k]))
        kind = table.schema.field("id").type
        return pa.table([pa.array([a for a, _ in found], kind), pa.array([b for _, b in found], kind)], ["a", "b"])

    return dealt.groupBy("head", "first", "second").applyInArrow(linked, schema)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets' similarity is 0.75 or more.  The component
    id is the smallest id that links reach, and only the document that has it is
    kept.  A null or empty text, or one without words, is linked with nothing and
    kept.  Rows that share an id count as one document.  A null id is never kept.

    Documents with equal sets count once in all that follows.  In every bucket the
    document with the smallest id is compared with the others; buckets that still
    hold several components are then compared, in blocks, so groups of any
    size lose no link and no task gets a whole group.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "near-duplicates")
    every = write_parquet(sketch_documents(docs, id_col, text_col), f"{folder}/sketches")
    distinct = every.where("n_shingles > 0 and id is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("registers").alias("registers")
    )
    distinct = write_parquet(distinct, f"{folder}/distinct")
    # Registers are 16-bit numbers, so a run of them is a slice of bytes.
    keys = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda k: F.xxhash64(k, F.substring("registers", k * (2 * BAND_ROWS) + 1, F.lit(2 * BAND_ROWS))),
    )
    buckets = distinct.select("id", F.explode(keys).alias("bucket"))
    heads = buckets.groupBy("bucket").agg(F.min("id").alias("head"), F.count("*").alias("n_rows")).where("n_rows > 1")
    met = write_parquet(buckets.join(heads, "bucket"), f"{folder}/met")
    side = lambda s: distinct.select(F.col("id").alias(s), F.col("n").alias(f"n_{s}"), F.col("registers").alias(f"registers_{s}"))
    pairs = met.select(F.col("head").alias("a"), F.col("id").alias("b")).where("a != b").distinct()
    pairs = write_parquet(likely_pairs(pairs.join(side("b"), "b").join(side("a"), "a")), f"{folder}/pairs")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    meant = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = write_parquet(full_sets(with_ids(rows, meant), "id", "text").dropDuplicates(["id"]), f"{folder}/sets")
    links = write_parquet(confirmed(pairs, sets), f"{folder}/links")
    parts = connected_components(links)

    # Buckets of three or more in which documents other than the first one may still be linked.
    placed = met.where("n_rows > 2").join(parts.withColumnRenamed("node", "id"), "id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    # Close copies meet in many buckets; those with the same first document are compared as one group, each document once.
    rest = placed.join(mixed.select("bucket"), "bucket", "left_semi").select("head", "id", "component").distinct()
    rest = rest.join(distinct.select("id", "n", "registers"), "id")
    rest = write_parquet(rest, f"{folder}/rest")
    if not rest.isEmpty():
        meant = rest.select("id").distinct()
        texts = full_sets(with_ids(rows, meant), "id", "text").dropDuplicates(["id"])
        more = links_in_blocks(rest, texts)
        more = write_parquet(more, f"{folder}/more")
        if not more.isEmpty():
            parts = connected_components(links.unionByName(more))

    named = distinct.join(parts.withColumnRenamed("node", "id"), "id", "left")
    named = named.select("digest", F.coalesce("component", "id").alias("component_id"))
    found = every.drop("registers").join(named, "digest", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id"))
    return found.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )
