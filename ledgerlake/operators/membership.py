"""Which rows may have one of many keys, told before anything is shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits that keys set; together they take 8 MB.
KEY_BITS = 1 << 26


def with_likely(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``rows`` with ``_likely``, which is false only where ``key`` is not in the one column of ``keys``.

    Each key sets one of ``KEY_BITS`` bits, so what is sent to the tasks stays small
    however many keys there are.
    """
    bit = lambda of: F.pmod(of, F.lit(KEY_BITS)) + 1
    bits = keys.select(bit(F.col(keys.columns[0])).alias("_bit")).distinct().withColumn("_bucket", F.bitmap_bucket_number("_bit"))
    # Dealt out first, so that each bucket is built in one task only.
    bits = bits.repartition("_bucket").groupBy("_bucket").agg(F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_bits"))
    place = F.bitmap_bit_position(bit(F.col(key)))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    likely = F.coalesce(F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1, F.lit(False))
    found = rows.join(F.broadcast(bits), F.bitmap_bucket_number(bit(F.col(key))) == F.col("_bucket"), "left")
    return found.withColumn("_likely", likely).drop("_bucket", "_bits")
