"""Running data-quality failure counts while statement sheets arrive as a stream.

Profit-and-loss, balance-sheet and cash-flow rows arrive as streams; companies is a
static table.  Rules over single rows are judged as the rows arrive.  For rules over
several rows (duplicate keys, exact copies, coverage) the stream keeps a state for each
key: whether it was seen, and for a company its first few periods.  From it follows by
how much each count changes, so a batch costs as much as its own rows, however many came
before it.  Counts may fall as well as rise between batches, since a company's coverage
can become sufficient.

Every batch adds its changes to the failures of each rule, table and company, and
publishes the counts under ``counts``.  A batch is committed as a whole (see
:mod:`.batches`), so rows are never counted twice, whenever a run stops.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from ..functions import digest_sql, lit
from ..operators.normalise import normalise_table
from ..operators.quality import REQUIRED_FIELDS, WARNING, candidate_failures, dq15_missing_columns
from ..operators.reconcile import parent_ids
from ..operators.union import union_all
from ..plans.quality import FAILURE_SUMMARY_SQL
from ..storage import new_run_folder
from ..tables import COMPANIES, SPECS, STATEMENTS
from .batches import attempt_folder, commit, committed_rows, file_stream, is_committed

SUMMARY_COLUMNS = ("rule_id", "severity", "table_name", "failures", "companies")
CHANGES = "rule_id string, severity string, table_name string, company_id string, change bigint"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
#: Keeps state on disk, so that the keys seen so far need not fit into memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def statement_path(folder: str, name: str) -> str:
    """Files, or folders of part files, that hold the table's rows."""
    return f"{folder.rstrip('/')}/{name}*.parquet"


def rule_events(df: DataFrame, name: str, parents: DataFrame, tolerance_pct: float = 1.0) -> DataFrame:
    """What each normalised row means to the rules: certain failures, and keys that may turn out to repeat.

    ``a`` and ``b`` are the digest of the key by which a rule tells rows apart.
    """
    found = candidate_failures(df, SPECS[name], parents, tolerance_pct).select("key", "content", "failure.*")

    def event(rule: str, severity: str, key: str) -> str:
        return (
            f"named_struct('rule_id', {rule}, 'severity', {severity}, 'table_name', table_name, 'a', {key}.a, 'b', {key}.b, "
            "'company_id', company_id, 'year', year)"
        )

    # Certain failures are spread by company and period.
    own = f"coalesce(key, {digest_sql(['company_id', 'year'], 'certain')})"
    events = [event("rule_id", "severity", own)]
    events.append(f"CASE WHEN content IS NOT NULL THEN {event(lit('DQ-14'), lit(WARNING), 'content')} END")
    if name == "profitandloss":
        company = digest_sql(["company_id"], "DQ-13")
        events.append(
            f"CASE WHEN rule_id = 'DQ-02' AND company_id IS NOT NULL THEN {event(lit('DQ-13'), lit(WARNING), company)} END"
        )
    return found.select(F.expr(f"inline(array_compact(array({', '.join(events)})))"))


def count_changes(events: DataFrame, minimum_years: int = 5) -> DataFrame:
    """By how much the failures of each rule, table and company change, from a stream of ``rule_events``."""

    # Defined here so that it is sent to the workers by value: they need not have this package.
    class Changes(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self.first = handle.getValueState("first", "company_id string, repeats boolean")
            self.periods = handle.getValueState("periods", "periods array<string>")

        def repeated(self, rows: Iterator[Row]) -> Iterator[tuple[str | None, int]]:
            """The first row of a key fails when the second one comes, each later one at once."""
            before = self.first.get() if self.first.exists() else None
            seen = before
            for row in rows:
                if seen is None:
                    seen = (row.company_id, False)
                    continue
                if not seen[1]:
                    yield seen[0], 1
                    seen = (seen[0], True)
                yield row.company_id, 1
            if seen != before:
                self.first.update(tuple(seen))

        def uncovered(self, rows: Iterator[Row]) -> Iterator[tuple[str | None, int]]:
            """A company fails from its first row until it has enough periods; no more of them are remembered."""
            known = self.periods.exists()
            periods = list(self.periods.get()[0]) if known else []
            if len(periods) >= minimum_years:
                return
            before, company = len(periods), None
            for row in rows:
                company = row.company_id
                if row.year is not None and row.year not in periods and len(periods) < minimum_years:
                    periods.append(row.year)
            change = int(len(periods) < minimum_years) - int(known)
            if change:
                yield company, change
            if not known or len(periods) > before:
                self.periods.update((periods,))

        def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
            rule, severity, table = key[:3]
            if rule in ("DQ-01", "DQ-02", "DQ-14"):
                changes = self.repeated(rows)
            elif rule == "DQ-13":
                changes = self.uncovered(rows)
            else:
                changes = ((row.company_id, 1) for row in rows)
            for company, change in changes:
                yield Row(rule_id=rule, severity=severity, table_name=table, company_id=company, change=change)

        def close(self) -> None:
            pass

    keyed = events.groupBy("rule_id", "severity", "table_name", "a", "b")
    return keyed.transformWithState(Changes(), CHANGES, "Append", "None")


def latest_batch(spark: SparkSession, out: str, table: str) -> DataFrame | None:
    """Rows that the last committed batch wrote to ``table`` (None while there is none)."""
    rows = committed_rows(spark, f"{out}/commits", f"{out}/{table}")
    if rows is None:
        return None
    last = spark.read.parquet(f"{out}/commits").agg(F.max("batch_id")).first()[0]
    return rows.where(F.col("batch_id") == last).drop("batch_id")


def failure_count_writer(out: str, missing: DataFrame | None = None):
    """foreachBatch function: add a batch of ``count_changes`` to the failures so far and publish the counts.

    ``missing`` holds failures that stand from the start, those of absent columns.
    """
    groups = ["rule_id", "severity", "table_name", "company_id"]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if is_committed(spark, f"{out}/commits", batch_id):
            return
        attempt, parts = attempt_folder(batch_id), [batch]
        earlier = latest_batch(spark, out, "failures")
        if earlier is not None:
            parts.append(earlier.withColumnRenamed("failures", "change"))
        elif missing is not None:
            parts.append(missing.select(*groups, F.lit(1).cast("bigint").alias("change")))
        failures = union_all(parts).groupBy(*groups).agg(F.sum("change").alias("failures")).where("failures != 0")
        failures.write.parquet(f"{out}/failures/{attempt}")
        written = spark.read.schema(failures.schema).parquet(f"{out}/failures/{attempt}")
        counts = written.groupBy("rule_id", "severity", "table_name").agg(
            F.sum("failures").alias("failures"), F.count("company_id").alias("companies")
        )
        counts.write.parquet(f"{out}/counts/{attempt}")
        commit(spark, f"{out}/commits", attempt)

    return write


def start_failure_counts(spark: SparkSession, folder: str, companies: DataFrame, out: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start (or resume from ``checkpoint``) the counts over the statement tables that arrive in ``folder``."""
    parents, events, missing = parent_ids(normalise_table(companies, COMPANIES)), [], []
    for spec in STATEMENTS:
        stream = file_stream(spark, statement_path(folder, spec.name), max_files_per_trigger)
        rows = normalise_table(stream, spec, keep_raw_measures=True)
        events.append(rule_events(rows, spec.name, parents))
        missing.append(dq15_missing_columns(spark, rows, spec, REQUIRED_FIELDS[spec.name]))
    writer = count_changes(union_all(events)).writeStream.foreachBatch(failure_count_writer(out, union_all(missing)))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # A stream takes the settings that the session has when it starts.
    usual = spark.conf.get(STATE_STORE_CONF)
    spark.conf.set(STATE_STORE_CONF, STATE_STORE)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE_CONF, usual)


def latest_counts(spark: SparkSession, out: str) -> DataFrame:
    """Counts published by the latest batch."""
    counts = latest_batch(spark, out, "counts")
    if counts is None:
        return spark.createDataFrame(
            [], "rule_id string, severity string, table_name string, failures bigint, companies bigint"
        )
    return counts.select(*SUMMARY_COLUMNS)


def streaming_failure_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the statement tables of ``root`` and return the counts published after the last batch."""
    run = new_run_folder(spark, "streaming_failure_counts")
    companies = spark.read.parquet(f"{root.rstrip('/')}/companies.parquet")
    query = start_failure_counts(spark, root, companies, f"{run}/out", f"{run}/checkpoint")
    query.awaitTermination()
    return latest_counts(spark, f"{run}/out")


# DuckDB restatement: once the stream is consumed, the counts equal the failure
# summary restricted to the three statement tables.
STREAMING_FAILURE_COUNTS_SQL = (
    f"SELECT * FROM ({FAILURE_SUMMARY_SQL}) WHERE table_name IN ('profitandloss', 'balancesheet', 'cashflow')"
)
