"""Groups of rows with similar figures.

Centres are the only thing that passes through the driver: every round assigns
all rows to their nearest centre in one projection and takes the means in one
aggregation, so the table may be of any size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import ident
from ..storage import write_parquet

#: Centres that move less than this no longer change who belongs to them.
STILL = 1e-9


def standardised(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` less their mean, in population standard deviations; a constant column becomes 0.  Rows with a null are left out."""
    df = df.dropna(subset=list(columns))
    figures = [f(c).alias(f"{name}_{c}") for c in columns for name, f in (("mean", F.avg), ("std", F.stddev_pop), ("low", F.min), ("high", F.max))]
    about = df.agg(*figures).first()
    scaled = {
        c: (F.col(c) - about[f"mean_{c}"]) / about[f"std_{c}"] if about[f"low_{c}"] != about[f"high_{c}"] else F.lit(0.0) for c in columns
    }
    return df.withColumns(scaled)


def nearest(centres: Sequence[Sequence[float]], columns: Sequence[str]) -> Column:
    """Distance and number of the nearest centre, the first of equally near ones."""
    distance = lambda centre: "sqrt(" + " + ".join(f"power({ident(c)} - ({x!r}D), 2)" for c, x in zip(columns, centre)) + ")"
    each = ", ".join(f"named_struct('distance', {distance(centre)}, 'cluster', {k})" for k, centre in enumerate(centres))
    return F.expr(f"array_min(array({each}))")


def settled_clusters(df: DataFrame, columns: Sequence[str], k: int, folder: str, rounds: int = 300) -> DataFrame:
    """Split rows into ``k`` clusters, or as many as there are different points, and add ``cluster`` and ``distance``.

    Every row belongs to the centre nearest to it, every centre is the mean of its
    rows, and no cluster is empty.  The first centres lie far apart.  ``columns`` hold
    no nulls; rows are landed in ``folder``, a new one.
    """
    rows = write_parquet(df, folder)
    farthest = lambda centres: rows.withColumn("at", nearest(centres, columns)).orderBy(F.desc("at.distance"), *columns).first()
    first = rows.orderBy(*columns).first()
    centres = [[first[c] for c in columns]] if first else []
    while centres and len(centres) < k and (row := farthest(centres))["at"]["distance"] > 0:
        centres.append([row[c] for c in columns])
    if not centres:
        return rows.select("*", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    for _ in range(rounds):
        means = rows.groupBy(nearest(centres, columns)["cluster"].alias("cluster")).agg(*[F.avg(c).alias(c) for c in columns]).collect()
        moved = {row["cluster"]: [row[c] for c in columns] for row in means}
        for empty in set(range(len(centres))) - set(moved):
            row = farthest(list(moved.values()))
            moved[empty] = [row[c] for c in columns]
        before, centres = centres, [moved[number] for number in range(len(centres))]
        if max(map(math.dist, before, centres)) < STILL:
            at = nearest(centres, columns)
            return rows.select("*", at["cluster"].alias("cluster"), at["distance"].alias("distance"))
    raise RuntimeError(f"clusters did not settle in {rounds} rounds")
