"""Mixing sources of documents to target weights.

Documents may belong to several sources at once.  They are added up by the set of
sources that they belong to, and a minimum-cost flow routes the words of these
sets to the sources' quotas.  A set's first use is free and each further one costs
more, so nothing is repeated as long as fresh text is left.  Documents are then
chosen in a fixed pseudo-random order until the flow of their set is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.flow import min_cost_flow
from ledgerlake.llm.quality_rules import BREAKS
from ledgerlake.llm.running import running_total, salt
from ledgerlake.storage import new_run_folder, write_parquet

WEIGHTS = (3, 1, 2)
#: Parts into which the documents of one set of sources are dealt to be added up.
PARTS = 1024


def source_targets(sizes: dict[str | None, int], budget: float, most: float, weights: tuple[float, ...] = WEIGHTS) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in the order of their names (null last) have ``weights`` in turn and
    share ``budget``.  No target is above ``most`` times its source's size; what is
    over is shared out again by weight.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    targets: dict[str | None, float] = {}
    while len(targets) < len(names):
        left = [name for name in names if name not in targets]
        share = max(0.0, budget - sum(targets.values())) / sum(weight[name] for name in left)
        full = [name for name in left if share * weight[name] > most * sizes[name]]
        targets |= {name: most * sizes[name] for name in full} if full else {name: share * weight[name] for name in left}
    return targets


def routed(sets: list[tuple[tuple, int]], targets: dict[str | None, float], most: int) -> list[int]:
    """Words to take from each set of sources: quotas are met with as little repetition as possible."""
    arcs = [("start", f"set {k}", size, use) for k, (_, size) in enumerate(sets) for use in range(most)]
    arcs += [(f"set {k}", f"source {name!r}", most * size, 0) for k, (names, size) in enumerate(sets) for name in names]
    arcs += [(f"source {name!r}", "end", round(target), 0) for name, target in targets.items()]
    flows = min_cost_flow(arcs, "start", "end")
    return [sum(flows[k * most : (k + 1) * most]) for k in range(len(sets))]


def n_words(text_col: str) -> Column:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return F.size(F.array_remove(F.split(text, f"{BREAKS}+"), "")).cast("long")


def mix_sources(
    docs: DataFrame, sources: Column, share: float = 1.5, most: int = 2, seed: int = 17, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``sources``, ``size`` in words, ``source_size``, ``target`` and ``taken``.

    ``sources`` is an array of the names that a document belongs to; null is a name
    too, and a document without any is never taken.  All targets add up to ``share``
    times the words of all documents, and no document is taken more than ``most``
    times.  ``taken`` counts its words in the mix with repeats; of the last document
    chosen for a set of sources only a part counts, so that targets are met exactly.
    ``source_size`` and ``target`` are those of the first source.  The choice depends
    on ids and ``seed`` alone.  The number of different sets of sources must be small
    enough for the driver.
    """
    spark = docs.sparkSession
    sources = F.coalesce(F.array_sort(F.array_distinct(sources)), F.array().cast("array<string>"))
    rows = docs.select(F.col(id_col).alias("id"), sources.alias("sources"), n_words(text_col).alias("size"))
    rows = rows.withColumns({"order": F.xxhash64(F.lit(seed), "id"), "part": salt("id", parts=PARTS)})
    rows = write_parquet(rows, new_run_folder(spark, "mixing"))
    sets = [(tuple(row.sources), row.size) for row in rows.groupBy("sources").agg(F.sum("size").alias("size")).collect()]
    sets.sort(key=repr)
    sizes: dict[str | None, int] = {}
    for names, size in sets:
        for name in names:
            sizes[name] = sizes.get(name, 0) + size
    targets = source_targets(sizes, share * sum(size for _, size in sets), most)
    plan = []
    for (names, size), words in zip(sets, routed(sets, targets, most)):
        uses, rest = divmod(words, size) if size else (0, 0)
        target = float(targets[names[0]]) if names else None
        plan.append((list(names), uses, rest, sizes[names[0]] if names else None, target))
    table = spark.createDataFrame(plan, "names array<string>, uses long, rest long, source_size long, target double")
    before = running_total(rows, ["sources"], ["part"], ["order", "id", "size"], "size", "before")
    chosen = before.join(F.broadcast(table), F.col("sources") == F.col("names"), "left")
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("before")))
    return chosen.select(
        F.col("id").alias(id_col), "sources", "size", "source_size", "target", (F.col("size") * F.col("uses") + part).alias("taken")
    )


def mixed_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` as the mix takes them: left out, once, or repeated, always whole.

    A document of which the mix takes a part is taken whole if that part is at least
    half of it, and left out otherwise.  Rows that share an id are copies of one
    document, and the mix takes as many words from them as from all copies together.
    """
    amounts = mix.where("taken > 0").groupBy(F.col(id_col).alias("_id")).agg(F.max("size").alias("_size"), F.sum("taken").alias("_taken"))
    amounts = amounts.select("_id", F.round(F.col("_taken") / F.col("_size")).cast("int").alias("_times")).where("_times > 0")
    rows = docs.join(amounts, docs[id_col].eqNullSafe(amounts["_id"])).dropDuplicates(["_id"])
    return rows.withColumn("_times", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*docs.columns)
