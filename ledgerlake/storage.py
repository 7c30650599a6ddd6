"""Where jobs write: run folders under a shared location named by the session.

The base folder is ``spark.ledgerlake.warehouse`` when set, otherwise the
cluster's shared ``spark.checkpoint.dir``.  Every job run writes into a fresh
run folder, so a rerun never overwrites or deletes what an earlier run wrote,
and readers only ever see complete runs once they are published.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_CONF = "spark.ledgerlake.warehouse"


def base_folder(spark: SparkSession) -> str:
    base = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise ValueError(f"set {WAREHOUSE_CONF} or spark.checkpoint.dir to a folder shared by the cluster")
    return base.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used: ``<base>/ledgerlake/<job>/<utc time>-<random>``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base_folder(spark)}/ledgerlake/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", **options: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written table (cuts the lineage)."""
    df.write.mode(mode).options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_counted(df: DataFrame, path: str, **counts: Column) -> tuple[DataFrame, dict[str, int]]:
    """Write ``df`` as Parquet and return the written table with counts taken while the rows went through.

    Each count is an aggregate; one that finds nothing is 0.
    """
    seen = Observation()
    observed = df.observe(seen, *[F.coalesce(count, F.lit(0)).alias(name) for name, count in counts.items()])
    written = write_parquet(observed, path)
    # Spark takes no counts where it knows beforehand that no row comes.
    return written, dict.fromkeys(counts, 0) if written.isEmpty() else seen.get


def write_csv_report(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with a header line; quotes inside values doubled, padding kept, null as an empty field."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table can be read at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
