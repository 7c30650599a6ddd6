"""Latest row per company.

"Latest" is the greatest fiscal period under binary string order, so
``PARSE_ERROR`` sorts after every dated period and ``TTM`` after that; callers
exclude periods (``TTM`` by default for statements) before picking.  The pick
is a grouped maximum followed by a semi-join back on (company, period), which
keeps ties and combines rows map-side instead of ranking a whole company's
history inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, exclude_periods: Sequence[str] = ()) -> DataFrame:
    """Rows at each company's greatest period (ties kept); null companies and periods are ignored."""
    eligible = df.where(F.col("company_id").isNotNull() & F.col("year").isNotNull())
    if exclude_periods:
        eligible = eligible.where(~F.col("year").isin(*exclude_periods))
    best = eligible.groupBy("company_id").agg(F.max("year").alias("year"))
    return eligible.join(best, ["company_id", "year"], "left_semi")
