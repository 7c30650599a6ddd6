"""Connected components of a graph of links, found by Spark joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.storage import new_run_folder, write_parquet


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node but the smallest ones themselves.

    Links are rewritten until each node points straight at the smallest node of
    its component: in turn every node hands its larger neighbours, then its
    smaller ones, to the smallest that it knows.  Each pass writes its links to
    the session's shared folder, which also cuts the lineage.
    """
    folder = new_run_folder(links.sparkSession, "components")
    ends = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where("node != to").distinct()
    now, mark, done = write_parquet(ends, f"{folder}/0"), None, False
    passes = 0
    while not done:
        passes += 1
        both = now.unionByName(now.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("least"))
        larger = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        larger = larger.where("node != to").distinct()
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "node")
        ends = smaller.where("to != least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        ends = ends.unionByName(least.withColumnRenamed("least", "to")).distinct()
        now = write_parquet(ends, f"{folder}/{passes}")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(20,0)"))).first()
        done, mark = seen == mark, seen
    return now.select("node", F.col("to").alias("component"))
