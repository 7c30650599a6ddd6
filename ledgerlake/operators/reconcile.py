"""Reconciliation before a load: orphan quarantine, keep-first de-duplication,
conflict detection and the constraint gate.

Design notes for large inputs:

* Orphans are found with a semi/anti join against the distinct parent ids;
  Spark broadcasts the parent side only when its measured size is below the
  broadcast threshold and falls back to a shuffle join otherwise.
* De-duplication is a grouped aggregation (``min_by`` over source order), not a
  window: partial aggregation combines rows map-side, so a business key holding
  a large share of all rows never has to sit whole in one task.
* Conflict detection rides on the same aggregation (min and max of the content
  struct differ exactly when a group holds two different contents).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import MISSING, digest_sql, ident, lit
from ..tables import SOURCE_COLUMNS, TableSpec
from .normalise import normalised_id
from .union import union_all

INVALID_FOREIGN_KEY = "INVALID_FOREIGN_KEY"
CONFLICTING_DUPLICATE = "CONFLICTING_DUPLICATE"


def parent_ids(companies: DataFrame) -> DataFrame:
    """Distinct normalised company ids; ``MISSING`` is never a parent."""
    return companies.select(F.col("id").alias("company_id")).where(F.col("company_id") != MISSING).distinct()


def non_orphans(df: DataFrame, parents: DataFrame) -> DataFrame:
    return df.join(parents, "company_id", "left_semi")


def orphans(df: DataFrame, parents: DataFrame) -> DataFrame:
    return df.join(parents, "company_id", "left_anti")


def flag_orphans(df: DataFrame, parents: DataFrame, flag: str = "is_orphan") -> DataFrame:
    """All rows with a boolean orphan flag (one join instead of a semi plus an anti join)."""
    marked = parents.withColumn("__is_parent", F.lit(True))
    return df.join(marked, "company_id", "left").select(
        *df.columns, F.col("__is_parent").isNull().alias(flag)
    )


def orphan_report(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Quarantine rows: table_name, company_id, source_id, issue."""
    return df.select(
        F.lit(spec.name).alias("table_name"),
        F.col("company_id"),
        normalised_id(spec).alias("source_id"),
        F.lit(INVALID_FOREIGN_KEY).alias("issue"),
    )


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Equi-join on ``keys`` where null matches null (a null key part is a value of its own)."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys]
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*[f"__r_{k}" for k in keys])


def content_columns(df: DataFrame) -> list[str]:
    """Columns that make up a row's content: all but the id and the lineage columns."""
    return [c for c in df.columns if c != "id" and c not in SOURCE_COLUMNS]


def source_order() -> Column:
    return F.struct(F.col("source_file"), F.col("source_row"))


def key_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per business key: the first row in source order, the group size and a conflict flag."""
    content = content_columns(df)
    return df.groupBy(*keys).agg(
        F.min_by(F.struct(*df.columns), source_order()).alias("kept"),
        F.count(F.lit(1)).alias("group_rows"),
        (~F.min(F.struct(*content)).eqNullSafe(F.max(F.struct(*content)))).alias("conflicting"),
    )


def keep_first(df: DataFrame, keys: Sequence[str], wanted: Sequence[str] | None = None) -> DataFrame:
    """First row per business key in source order (``source_file``, then ``source_row``).

    With ``wanted`` only these columns are returned, taken together, so the source
    position is shuffled once.  Without it each column is an aggregate of its own
    beside the plain keys, so Spark reads only the columns that a query uses.  Either
    way filters on keys apply before the grouping.  Rows with the same source position
    must be copies of each other.
    """
    if not keys:
        return df if wanted is None else df.select(*wanted)
    if wanted is not None and set(wanted) - set(keys):
        first = F.min_by(F.struct(*[c for c in wanted if c not in keys]), source_order()).alias("first")
        return df.groupBy(*keys).agg(first).select(*[c if c in keys else f"first.{c}" for c in wanted])
    firsts = [F.min_by(c, source_order()).alias(c) for c in df.columns if c not in keys]
    grouped = df.groupBy(*keys).agg(*firsts) if firsts else df.select(*keys).distinct()
    return grouped.select(*df.columns)


def conflict_rows(df: DataFrame, keys: Sequence[str], groups: DataFrame | None = None) -> DataFrame:
    """Every row of a key whose rows disagree in content, the kept row included."""
    groups = key_groups(df, keys) if groups is None else groups
    bad = groups.where("conflicting").select(*keys)
    return join_null_safe(df, bad, keys, "left_semi")


def key_text(spec: TableSpec, prefix: str = "") -> list[Column]:
    """Business-key parts as text: ``key_1`` and ``key_2`` (dates as ``YYYY-MM-DD``)."""
    parts = [F.col(f"{prefix}{k}").cast("string") for k in spec.business_key]
    while len(parts) < 2:
        parts.append(F.lit(None).cast("string"))
    return [parts[0].alias("key_1"), parts[1].alias("key_2")]


def conflict_report(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """table_name, key_1, key_2, source_id, issue for conflicting rows."""
    return rows.select(
        F.lit(spec.name).alias("table_name"),
        *key_text(spec),
        normalised_id(spec).alias("source_id"),
        F.lit(CONFLICTING_DUPLICATE).alias("issue"),
    )


def kept_report(groups: DataFrame, spec: TableSpec) -> DataFrame:
    """table_name, key_1, key_2, kept_id, source_file, source_row per business key."""
    kid = F.col("kept.id")
    kept_id = kid if spec.id_type == "string" else F.coalesce(kid.cast("string"), F.lit(MISSING))
    return groups.select(
        F.lit(spec.name).alias("table_name"),
        *key_text(spec, "kept."),
        kept_id.alias("kept_id"),
        F.col("kept.source_file").alias("source_file"),
        F.col("kept.source_row").alias("source_row"),
    )


# --------------------------------------------------------------------------- constraint gate

GATE_CHECKS = ("PRIMARY KEY", "NOT NULL", "UNIQUE", "FOREIGN KEY")


#: What a row of ``gate_keys`` holds: an id, no id, or a business key.
ID, NO_ID, KEY = range(3)


def gate_keys(rows: DataFrame, spec: TableSpec, loaded_parents: DataFrame | None, number: int) -> DataFrame:
    """What the gate has to count: one row for the id of each row to be written, one for its business key.

    The id's row also says how many required cells are null and whether the company
    is unknown, so all checks come from one pass over ``rows``.  Most keys are held in
    memory until they are counted, so they are numbers only: ``part`` is three times the
    ``number`` of the table plus the kind of key, ``a`` and ``b`` are the key's digest.
    """
    with_company = loaded_parents is not None and spec.has_company
    rows = flag_orphans(rows, loaded_parents, "__unknown") if with_company else rows.withColumn("__unknown", F.lit(False))
    nulls = " + ".join(["0", *[f"CAST({ident(c)} IS NULL AS BIGINT)" for c in spec.required if c in rows.columns]])

    def key(part: str, columns: Sequence[str], null_cells: str, unknown: str) -> str:
        digest = digest_sql(columns, spec.name)
        return f"named_struct('part', {part}, 'a', {digest}.a, 'b', {digest}.b, 'null_cells', {null_cells}, 'unknown', {unknown})"

    first = 3 * number
    keys = [key(f"CASE WHEN id IS NULL THEN {first + NO_ID} ELSE {first + ID} END", ["id"], nulls, "CAST(`__unknown` AS BIGINT)")]
    if spec.business_key:
        keys.append(key(f"{first + KEY}", spec.business_key, "0L", "0L"))
    return rows.select(F.expr(f"inline(array({', '.join(keys)}))"))


def gate_counts(tables: Sequence[tuple[DataFrame, TableSpec]], loaded_parents: DataFrame | None) -> DataFrame:
    """Constraint checks of the rows about to be written, a row of counts for each table.

    ``loaded_parents`` are the company ids as stored; ``None`` means the check
    does not apply, an empty frame means no company is stored.  The keys of all
    tables are grouped once.
    """
    spark = tables[0][0].sparkSession
    keys = union_all([gate_keys(rows, spec, loaded_parents, number) for number, (rows, spec) in enumerate(tables)])
    groups = keys.groupBy("part", "a", "b").agg(
        F.count(F.lit(1)).alias("n"), F.sum("null_cells").alias("null_cells"), F.sum("unknown").alias("unknown")
    )
    kind = F.col("part") % 3
    violations = {
        "pk_violations": F.when((kind == NO_ID) | ((kind == ID) & (F.col("n") > 1)), F.col("n")),
        "not_null_violations": F.col("null_cells"),
        "unique_violations": F.when((kind == KEY) & (F.col("n") > 1), F.col("n")),
        "fk_violations": F.col("unknown"),
    }
    counts = groups.groupBy(F.expr("part div 3").alias("number")).agg(*[F.sum(v).alias(name) for name, v in violations.items()])
    names = spark.createDataFrame([(number, spec.name) for number, (_, spec) in enumerate(tables)], "number long, table_name string")
    counts = names.join(counts, "number", "left").fillna(0)  # a table without rows breaks no constraint
    failed = F.lit(None).cast("string")
    for check, name in reversed(list(zip(GATE_CHECKS, violations))):
        failed = F.when(F.col(name) > 0, F.lit(check)).otherwise(failed)
    return counts.select("table_name", *violations, failed.isNull().alias("passed"), failed.alias("failed_check"))
