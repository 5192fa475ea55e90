"""Joins of whole texts with few ids, without moving the other texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Bits of the filter that tells ids apart; a task holds an eighth of that in bytes, whatever the number of ids.
FILTER_BITS = 1 << 26
#: Bits in one bitmap of Spark's bitmap functions.
_BITMAP = 32_768


def written(rows: DataFrame, folder: str) -> DataFrame:
    """Rows read back from a new shared folder: Spark then knows their size and can spare the other side a shuffle."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def split_by_ids(rows: DataFrame, few: DataFrame, id: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose id may be in few, and those whose id surely isn't.

    Only the first need a join with few, so the texts of the others stay where they are. few has a column named id
    and should be a written table, as it is read again. Ids are told apart by a bitmap of their hashes, of
    FILTER_BITS bits at any size of few. The more ids few has, the more rows are let through to the join; no row
    that belongs there is missed. Both parts keep the columns of rows, in order.
    """
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)) + 1
    maps = few.select(place(F.col(id)).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    held = rows.select(F.struct("*").alias("row"), place(F.col(id)).alias("place")).join(
        F.broadcast(maps), F.bitmap_bucket_number("place") == F.col("bucket"), "left")
    at = F.bitmap_bit_position("place")
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    maybe = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return held.where(maybe).select("row.*"), held.where(~maybe).select("row.*")
