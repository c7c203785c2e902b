"""Large tables looked up in long lists of keys, without shuffling the rows that no list names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of the list that ``split_by_list`` broadcasts, 8 MB in all. A longer list marks more rows in vain.
LISTED_BITS = 1 << 26


def split_by_list(rows: DataFrame, key: str, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` may be in ``listed``, and those whose key surely isn't.

    No row is shuffled for it, so a join with a long list needs to move only the first
    part.  ``listed`` is broadcast as one bit for each hash value, however long it is.
    """
    place = F.pmod(F.xxhash64(key), F.lit(LISTED_BITS)) + 1
    # Longer than the name of any column.
    number, bits, bit = ("_" * max(map(len, rows.columns)) + n for n in ("number", "bits", "bit"))
    # Dealt out by number first, or every task would send bits for all numbers.
    places = listed.select(place.alias(bit)).withColumn(number, F.bitmap_bucket_number(bit)).repartition(number)
    found = places.groupBy(number).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias(bits))
    marked = rows.withColumn(bit, F.bitmap_bit_position(place)).withColumn(number, F.bitmap_bucket_number(place))
    marked = marked.join(F.broadcast(found), number, "left")
    byte = F.conv(F.hex(F.substring(bits, F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    maybe = F.coalesce(F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1, F.lit(False))
    return marked.where(maybe).select(rows.columns), marked.where(~maybe).select(rows.columns)


def without_listed(rows: DataFrame, key: str, listed: DataFrame) -> DataFrame:
    """``rows`` whose ``key`` isn't in ``listed``; however long the list is, few others are shuffled."""
    doubtful, others = split_by_list(rows, key, listed)
    return others.union(doubtful.join(listed.select(key), key, "left_anti").select(rows.columns))
