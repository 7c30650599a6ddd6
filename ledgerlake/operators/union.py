"""Bag union of many frames.

Each ``unionByName`` analyses the plan built so far, so a left-deep chain of
n unions costs quadratic driver time; pairing frames as a balanced tree keeps
it near n log n.  The result is the same bag of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    if not frames:
        raise ValueError("nothing to union")
    level = list(frames)
    while len(level) > 1:
        level = [level[i].unionByName(level[i + 1]) if i + 1 < len(level) else level[i]
                 for i in range(0, len(level), 2)]
    return level[0]
