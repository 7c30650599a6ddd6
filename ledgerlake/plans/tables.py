"""Lazy access to the layers of one source folder: raw, normalised and loaded rows.

"Loaded rows" are the rows a full reload writes, before the constraint gate:
normalised, orphans removed, first row per business key in source order.
All frames are lazy plans; building one runs no job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ..operators.normalise import normalise_table
from ..operators.reconcile import keep_first, key_groups, non_orphans, parent_ids
from ..sources.parquet import read_raw, table_path
from ..storage import exists
from ..tables import SPECS, TableSpec


class SourceTables:
    def __init__(self, spark: SparkSession, root: str, aliases: Mapping[str, str] | DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.aliases = aliases
        self._memo: dict[tuple[str, str], DataFrame] = {}

    def _get(self, layer: str, name: str, build) -> DataFrame:
        key = (layer, name)
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    @staticmethod
    def spec(name: str) -> TableSpec:
        return SPECS[name]

    def has(self, name: str) -> bool:
        return exists(self.spark, table_path(self.root, name))

    def raw(self, name: str) -> DataFrame:
        return self._get("raw", name, lambda: read_raw(self.spark, self.root, name))

    def normalised(self, name: str) -> DataFrame:
        return self._get("norm", name, lambda: normalise_table(self.raw(name), SPECS[name], self.aliases))

    def parents(self) -> DataFrame:
        return self._get("parents", "companies", lambda: parent_ids(self.normalised("companies")))

    def non_orphans(self, name: str) -> DataFrame:
        if name == "companies":
            return self.normalised(name)
        return self._get("kept", name, lambda: non_orphans(self.normalised(name), self.parents()))

    def groups(self, name: str) -> DataFrame:
        keys = SPECS[name].business_key
        return self._get("groups", name, lambda: key_groups(self.non_orphans(name), keys))

    def loaded(self, name: str, *wanted: str) -> DataFrame:
        """Rows a full reload writes for ``name`` (constraint gate not applied), with the ``wanted`` columns or all.

        Name the columns where several are read from a large table: their rows' source
        positions are then compared once for all of them.
        """
        columns = wanted or None
        return self._get(f"loaded {wanted}", name, lambda: keep_first(self.non_orphans(name), SPECS[name].business_key, columns))

    def validation(self, name: str) -> DataFrame:
        """Normalised rows plus the raw text of statement measures, as the quality rules read them."""
        return self._get(
            "validation", name,
            lambda: normalise_table(self.raw(name), SPECS[name], self.aliases, keep_raw_measures=True),
        )
