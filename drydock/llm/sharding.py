"""Shards of nearly equal bytes, cut by sampled splitters.

Records are ordered by a hash of their text, then by id, so equal texts lie
side by side.  A size-weighted sample of these keys gives quantile
boundaries; records are partitioned into the ranges between them, and a
range that holds too many records is divided again with keys sampled inside
it.  Running totals within ranges, on top of the exact totals of the ranges
before, place every record in its shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drydock.llm.tables import bucket_of, settle

RECORD_OVERHEAD = 16
SAMPLES_PER_RANGE = 24


def _chance(key: Column, salt: int) -> Column:
    """A reproducible uniform draw in [0, 1) for a key."""
    return F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(1 << 40)) / F.lit(float(1 << 40))


def _quantiles(sample: DataFrame, parts: int) -> list[str]:
    """``parts - 1`` boundaries of the sampled keys at even ranks."""
    keys = sorted({row.key for row in sample.select("key").collect()}, key=lambda k: k.encode())
    return [keys[len(keys) * i // parts] for i in range(1, parts)] if len(keys) >= parts else keys


def split_points(records: DataFrame, range_rows: int, least: int = 1, rounds: int = 8) -> list[str]:
    """Sorted keys between which no range holds over twice ``range_rows`` records.

    There are at least ``least`` ranges if there are as many records.

    ``records`` has ``key`` (text) and ``size``.  The driver sees only sampled
    keys: about ``SAMPLES_PER_RANGE`` for each range.  Records that share one
    key can't be divided and stay in one range.
    """
    total = records.agg(F.count("*").alias("n"), F.sum("size").alias("size")).first()
    range_rows = max(1, min(range_rows, total.n // least))
    parts = -(-total.n // range_rows)
    if parts <= 1:
        return []
    rate = SAMPLES_PER_RANGE * parts / total["size"]
    cuts = _quantiles(records.filter(_chance(F.col("key"), 0) < F.col("size") * rate), parts)
    for salt in range(1, rounds + 1):
        ranged = records.withColumn("range", bucket_of(F.col("key"), cuts))
        counts = ranged.groupBy("range").agg(F.count("*").alias("n"), (F.min("key") < F.max("key")).alias("divisible"))
        overfull = {r.range: r.n for r in counts.filter(F.col("divisible") & (F.col("n") > 2 * range_rows)).collect()}
        if not overfull:
            break
        inside = ranged.filter(F.col("range").isin(list(overfull)))
        drawn = inside.filter(_chance(F.col("key"), salt) < SAMPLES_PER_RANGE / range_rows)
        more = set(cuts)
        for index in overfull:
            more.update(_quantiles(drawn.filter(F.col("range") == index), -(-overfull[index] // range_rows)))
        cuts = sorted(more, key=lambda k: k.encode())
    return cuts


def shard_by_size(
    docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", range_rows: int = 100_000
) -> DataFrame:
    """Place every record in one of ``shards`` shards of nearly equal bytes.

    Returns the record's ``key``, ``size`` (UTF-8 bytes plus an overhead of
    16), ``text_crc32``, ``shard`` (from 0) and ``slot`` (its place there,
    from 0 without gaps).  Shard sizes differ from the mean by at most one
    record.  Equal texts are neighbours, so they share a shard unless a
    boundary falls among them.

    A null text has no bytes and a null checksum.  Null and repeated keys
    are records like any other; an empty table gives an empty result.
    Further columns of ``docs`` are ignored.
    """
    records = settle(
        docs.select(
            F.col(key).alias("id"),
            (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_OVERHEAD).cast("long").alias("size"),
            F.crc32(F.col(text).cast("binary")).alias("text_crc32"),
            F.concat_ws(
                ":", F.lpad(F.hex(F.xxhash64(text)), 16, "0"), F.regexp_replace(F.col(key).cast("string"), "\n", " ")
            ).alias("key"),
        )
    )
    cuts = split_points(records, range_rows, least=4 * shards)
    ranged = records.withColumn("range", bucket_of(F.col("key"), cuts))

    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("range").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"))
    starts = starts.select(
        "range",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
    inside = Window.partitionBy("range").orderBy("key", "id")
    placed = (
        ranged.withColumn("row", F.row_number().over(inside))
        .withColumn("upto", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .join(F.broadcast(starts), "range")
        .withColumn("row", F.col("rows_before") + F.col("row") - 1)
        .withColumn("middle", F.col("bytes_before") + F.col("upto") - F.col("size") / 2)
        .withColumn("shard", F.least(F.floor(F.col("middle") * shards / F.col("total")), F.lit(shards - 1)).cast("int"))
    )
    first = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return placed.join(F.broadcast(first), "shard").select(
        F.col("id").alias(key), "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")
    )
