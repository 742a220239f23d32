"""Cut a large table down to the keys of a smaller one before a join shuffles its texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_sharing_keys(rows: DataFrame, keys: DataFrame, column: str, slots: int = 1 << 26) -> DataFrame:
    """The rows whose ``column`` hashes to the same slot as a value in ``keys``.

    No row with a shared key is lost; a few others may stay, so the join that
    follows still decides.  ``keys`` becomes one bit per slot, at most
    ``slots / 8`` bytes (8 MB) whatever its size, and that much is broadcast.
    """
    slot = F.pmod(F.xxhash64(column), F.lit(slots))
    bits = keys.where(F.col(column).isNotNull()).groupBy(F.bitmap_bucket_number(slot).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits")
    )
    position = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (position % 8).cast("int")) == 1
    held = rows.where(F.col(column).isNotNull()).withColumn("_bucket", F.bitmap_bucket_number(slot))
    return held.join(F.broadcast(bits), "_bucket").where(is_set).select(*rows.columns)
