"""Small helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drydock.session import fresh_folder

BITS_EACH, MOST_BITS = 32, 1 << 27


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it as a table in the shared checkpoint folder.

    Later passes read the files instead of repeating the work, also after an
    executor is lost.  Unlike a checkpoint, a table carries nothing of the
    plan that made it, so loops don't slow down.
    """
    folder = fresh_folder(df.sparkSession, "llm")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def likely_among(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose values in the columns of ``wanted`` are not among its rows.

    A join of two large tables moves every row of both.  This filter moves
    none of ``rows``, so it saves a later join the wide ones that would find no
    partner.  It sends a bitmap of hashes to all tasks: ``BITS_EACH`` bits for each
    wanted row, in all at most ``MOST_BITS``.  Beyond that more rows pass in vain,
    but a row that is wanted always passes.  ``wanted`` is read twice.
    """
    bits = min(max(BITS_EACH * wanted.count(), 1), MOST_BITS)
    place = F.pmod(F.xxhash64(*wanted.columns), F.lit(bits)) + 1
    part, at = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmaps = wanted.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(at).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(at, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(bitmaps), (part == F.col("_part")) & (F.getbit(byte, (at % 8).cast("int")) == 1), "left_semi")


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold kept away from training."""
    return F.crc32(key.cast("string").cast("binary")) % folds == fold


def bucket_of(key: Column, cuts: list[str]) -> Column:
    """How many of the sorted text ``cuts`` are at most ``key``: a binary search.

    Text compares by its UTF-8 bytes here; sort the cuts the same way.
    """
    if not cuts:
        return F.lit(0)
    steps = [1 << b for b in reversed(range(len(cuts).bit_length()))]
    bounds = F.split(F.lit("\n".join(cuts)), "\n")

    def descend(low: Column, step: Column) -> Column:
        return F.when(F.try_element_at(bounds, low + step) <= key, low + step).otherwise(low)

    return F.aggregate(F.lit(steps), F.lit(0), descend)
