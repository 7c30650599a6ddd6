"""Streaming jobs: restart from a checkpoint without lost or doubled rows; final state equals the batch job."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledgerlake.plans import quality
from ledgerlake.streaming import failures as failure_stream


def _split_by_drop(spark, root, table, folder, files=4):
    """Write the table as ``files`` Parquet files of consecutive drops, oldest drops first."""
    raw = spark.read.parquet(f"{root}/{table}.parquet")
    drops = [r.source_file for r in raw.select("source_file").distinct().orderBy("source_file").collect()]
    size = -(-len(drops) // files)
    for i in range(files):
        chunk = drops[i * size:(i + 1) * size]
        part = raw.where(F.col("source_file").isin(chunk)).orderBy("source_file", "source_row").toArrow()
        pq.write_table(part, f"{folder}/{table}_{i:04d}.parquet", coerce_timestamps="us")
    return files


def _arrive(src, landing, order):
    """Copy a drop file into the landing folder with a modification time that fixes its arrival order."""
    target = landing / src.name
    target.write_bytes(src.read_bytes())
    os.utime(target, (1_700_000_000 + order, 1_700_000_000 + order))


def test_failure_counts_stream_matches_summary(spark, odd, tmp_path):
    out = tmp_path / "out"
    companies = spark.read.parquet(f"{odd}/companies.parquet")
    q = failure_stream.start_failure_counts(spark, odd, companies, str(out), str(tmp_path / "checkpoint"))
    q.awaitTermination()
    got = failure_stream.latest_counts(spark, str(out))
    expected = quality.failure_summary(spark, odd).where(
        F.col("table_name").isin("profitandloss", "balancesheet", "cashflow")
    )
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_failure_counts_resume_after_a_stop(spark, odd, tmp_path, monkeypatch):
    """Statements arrive in several drops; a run stops between its files and its commit, and the next one goes on."""
    landing, staging, out = tmp_path / "landing", tmp_path / "all", str(tmp_path / "out")
    landing.mkdir()
    staging.mkdir()
    tables = ("profitandloss", "balancesheet", "cashflow")
    for table in tables:
        _split_by_drop(spark, odd, table, staging, files=3)
    companies = spark.read.parquet(f"{odd}/companies.parquet")

    def arrive(part):
        for table in tables:
            for file in staging.glob(f"{table}_{part:04d}.parquet"):
                _arrive(file, landing, part)

    def run():
        failure_stream.start_failure_counts(spark, str(landing), companies, out, str(tmp_path / "checkpoint")).awaitTermination()

    def expected():
        folder = str(tmp_path / f"so-far-{len(list(landing.iterdir()))}")
        for table in tables:
            spark.read.parquet(f"{landing}/{table}*.parquet").write.parquet(f"{folder}/{table}.parquet")
        companies.write.parquet(f"{folder}/companies.parquet")
        return quality.failure_summary(spark, folder).where(F.col("table_name").isin(*tables))

    def stop(*_):
        raise RuntimeError("stopped before the commit")

    arrive(0)
    run()
    assert _same(failure_stream.latest_counts(spark, out), expected())
    arrive(1)
    arrive(2)
    with monkeypatch.context() as stopped:
        stopped.setattr(failure_stream, "commit", stop)
        with pytest.raises(StreamingQueryException):
            run()
    run()
    assert _same(failure_stream.latest_counts(spark, out), expected())


def test_replayed_changes_count_once_and_may_take_failures_back(spark, tmp_path, monkeypatch):
    def changes(*rows):
        return spark.createDataFrame([("R", "WARNING", "t", company, n) for company, n in rows], failure_stream.CHANGES)

    write, out = failure_stream.failure_count_writer(str(tmp_path)), str(tmp_path)
    counts = lambda: [(r.failures, r.companies) for r in failure_stream.latest_counts(spark, out).collect()]
    with monkeypatch.context() as stopped:
        stopped.setattr(failure_stream, "commit", lambda *_: None)
        write(changes(("A", 1)), 0)
    assert counts() == []
    write(changes(("A", 1), ("A", 1), ("B", 1), (None, 1)), 0)
    write(changes(("A", 1), ("A", 1), ("B", 1), (None, 1)), 0)
    assert counts() == [(4, 2)]
    write(changes(("B", -1)), 1)
    write(changes().limit(0), 2)
    assert counts() == [(3, 1)]
