"""Resharding: even out shards of documents while moving as few bytes as possible.

Old shards and new capacities form a small network.  Keeping a byte costs nothing
and moving it costs one, so a minimum-cost flow tells how much each old shard keeps
and how much it hands to which other.  Shards consist of blocks of documents; whole
blocks follow the flow, and only a block at the edge of a transfer is split.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.flow import min_cost_flow
from ledgerlake.llm.running import salt
from ledgerlake.storage import new_run_folder, write_parquet

#: Blocks of a shard by the checksum of the text, and parts of a block by the id, so that copies of one text can be split.
BLOCKS, PARTS = 64, 16


def transfers(old_sizes: dict[int, int], capacities: list[int]) -> dict[int, list[tuple[int, int]]]:
    """For each old shard, the new shards and how many bytes each gets, the same shard first."""
    arcs = [("start", f"old {shard}", size, 0) for shard, size in old_sizes.items()]
    arcs += [(f"new {shard}", "end", capacity, 0) for shard, capacity in enumerate(capacities)]
    across = [(old, new) for old in sorted(old_sizes) for new in range(len(capacities))]
    arcs += [(f"old {old}", f"new {new}", old_sizes[old], int(old != new)) for old, new in across]
    moved: dict[int, list[tuple[int, int]]] = {old: [] for old in old_sizes}
    for (old, new), amount in zip(across, min_cost_flow(arcs, "start", "end")[-len(across) :] if across else []):
        if amount:
            moved[old].append((new, amount))
    return {old: sorted(parts, key=lambda part: (part[0] != old, part[0])) for old, parts in moved.items()}


def block_plan(blocks: list[tuple[int, int, int, int]], moved: dict[int, list[tuple[int, int]]]) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Old shard, block, part, the bytes from and up to which it goes, and the new shard, for blocks given with their sizes."""
    for old, parts in moved.items():
        parts = list(parts)
        for _, block, part, size in sorted(row for row in blocks if row[0] == old):
            begin = 0
            while begin < size:
                new, room = parts[0]
                end = min(size, begin + room)
                yield old, block, part, begin, end, new
                parts[0] = (new, room - (end - begin))
                begin = end
                if parts[0][1] == 0 and len(parts) > 1:
                    parts.pop(0)


def reshard(docs: DataFrame, shards: int, shard_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``size``, ``text_crc32``, ``old_shard``, ``shard`` and ``slot``.

    ``docs`` says in ``shard_col`` where each document lies now (null counts as
    shard 0); afterwards the ``shards`` shards hold the same number of bytes, but for
    part of a document at the edges.  A document's size is its text's UTF-8 bytes
    and one more.  Slots number the documents of a shard from 0 without a gap.
    Documents with equal texts stay together unless a shard ends between them.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "sharding")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.coalesce(F.col(shard_col), F.lit(0)).cast("int").alias("old"),
    )
    rows = rows.withColumn("block", F.shiftright("text_crc32", 16).bitwiseAND(F.lit(BLOCKS - 1)).cast("int"))
    rows = write_parquet(rows.withColumn("part", salt("id", parts=PARTS)), f"{folder}/rows")
    # A row for each part of a block: their number depends on the shards alone.
    blocks = [tuple(row) for row in rows.groupBy("old", "block", "part").agg(F.sum("size")).collect()]
    total, old_sizes = sum(row[3] for row in blocks), {}
    for old, _, _, size in blocks:
        old_sizes[old] = old_sizes.get(old, 0) + size
    capacities = [total * (k + 1) // shards - total * k // shards for k in range(shards)]
    plan = [(*row, number) for number, row in enumerate(block_plan(blocks, transfers(old_sizes, capacities)))]
    plan_rows = spark.createDataFrame(plan, "old int, block int, part int, begin long, end long, shard int, number int")

    in_part = Window.partitionBy("old", "block", "part").orderBy("text_crc32", "id", "size")
    middle = F.sum("size").over(in_part.rowsBetween(Window.unboundedPreceding, 0)) - F.expr("size div 2") - 1
    ranked = rows.withColumns({"middle": middle, "rank": F.row_number().over(in_part)})
    here = (F.col("middle") >= F.col("begin")) & (F.col("middle") < F.col("end"))
    placed = ranked.join(F.broadcast(plan_rows), ["old", "block", "part"]).where(here)
    placed = write_parquet(placed.select("id", "size", "text_crc32", "old", "shard", "number", "rank"), f"{folder}/placed")
    starts, filled = [], [0] * shards
    numbered = placed.groupBy("number", "shard").agg(F.min("rank").alias("first"), F.count("*").alias("n")).collect()
    for row in sorted(numbered):
        starts.append((row.number, filled[row.shard] - row.first))
        filled[row.shard] += row.n
    slots = F.broadcast(spark.createDataFrame(starts, "number int, start long"))
    return placed.join(slots, "number").select(
        F.col("id").alias(id_col), "size", "text_crc32", F.col("old").alias("old_shard"), "shard", (F.col("start") + F.col("rank")).alias("slot")
    )


def row_keys(docs: DataFrame) -> DataFrame:
    """``docs``, which must be read from files, with the file and place of each row as its key in ``row``.

    Unlike ids, these keys are never null or repeated, and they stay the same however often the files are read.
    """
    return docs.withColumn("row", F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")))


def rewrite_shards(docs: DataFrame, placed: DataFrame, folder: str, key_col: str) -> DataFrame:
    """Write every shard that gained or lost documents to ``folder``, one subfolder a shard; return all documents.

    ``placed`` comes from ``reshard`` with the same key, which must tell rows apart (see
    ``row_keys``).  The returned documents have ``old_shard``, ``shard`` and ``slot``.  Those
    of rewritten shards are read from the new files; shards that stay as they are need
    none.
    """
    ends = placed.where("old_shard != shard").select(F.explode(F.array("old_shard", "shard")).alias("shard"))
    touched = F.col("shard").isin(sorted(row.shard for row in ends.distinct().collect()))
    places = placed.select(key_col, "old_shard", "shard", "slot")
    rows = docs.drop("old_shard", "shard", "slot").join(places, key_col)
    moved = rows.where(touched)
    moved.write.partitionBy("shard").parquet(folder)
    written = docs.sparkSession.read.schema(moved.schema).parquet(folder)
    # Where every shard was rewritten, the old files need not be read again.
    return written if placed.where(~touched).isEmpty() else written.unionByName(rows.where(~touched))
