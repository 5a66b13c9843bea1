"""Order-dependent operators expressed without a global sort.

Row-at-a-time loaders get "first writer wins", "last update wins" and
"next key = MAX + 1" for free from their loop order.  Here the order is an
explicit column (a file position or a source id) and each behaviour is a
partial aggregation or a bucketed numbering, so no step funnels all rows
through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DEFAULT_BUCKET_WIDTH = 1 << 20


def keep_first(df: DataFrame, keys: list[str], order: str, count_as: str | None = None) -> DataFrame:
    """One row per key: the row with the smallest ``order`` (unique per key).

    ``min_by`` aggregates partially on each map task, so a key repeated on a
    third of all rows still sends one row per task to the shuffle.
    """
    return _keep_by(df, keys, order, F.min_by, count_as)


def keep_last(df: DataFrame, keys: list[str], order: str, count_as: str | None = None) -> DataFrame:
    """One row per key: the row with the largest ``order``."""
    return _keep_by(df, keys, order, F.max_by, count_as)


def _keep_by(df: DataFrame, keys: list[str], order: str, pick, count_as: str | None) -> DataFrame:
    values = [c for c in df.columns if c not in keys]
    if values == [order]:  # a plain number needs no sorting by key
        plain = {F.min_by: F.min, F.max_by: F.max}[pick](order).alias(order)
        return df.groupBy(*keys).agg(plain, *([F.count(F.lit(1)).alias(count_as)] if count_as else []))
    aggs = [pick(F.struct(*values), F.col(order)).alias("_row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs).select(*keys, "_row.*", *([count_as] if count_as else []))
    return out


def next_key(df: DataFrame, key: str, floor: int | None = None) -> DataFrame:
    """One row, ``_start``: the key after which new members are numbered.

    Without a floor it is the largest existing key (0 when empty), as in
    ``MAX(id) + 1``.  With a floor F new keys come from a separate range:
    max(F - 1, largest existing key >= F).
    """
    if floor is None:
        start = F.coalesce(F.max(F.col(key)), F.lit(0)).cast("bigint")
    else:
        in_range = F.when(F.col(key) >= F.lit(floor), F.col(key))
        start = F.greatest(F.lit(floor - 1), F.coalesce(F.max(in_range), F.lit(floor - 1))).cast("bigint")
    return df.agg(start.alias("_start"))


def carry_over(buckets: DataFrame, bucket: str, value: str, combine: str, as_name: str) -> DataFrame:
    """(bucket, as_name): the 'sum' or 'max' of ``value`` over all smaller buckets, NULL if there are none.

    Buckets are as many as the data makes them: nearly one per row where ids
    are spread over 64 bits.  So they are first totalled in blocks of
    consecutive buckets, and only blocks, at most some million, are ordered
    in one task.  A bucket that is a struct lies in the block of its first field.
    """
    total = {"sum": F.sum, "max": F.max}[combine]
    kind = buckets.schema[bucket].dataType
    block = F.col(bucket)[kind.names[0]] if isinstance(kind, StructType) else F.floor(F.col(bucket) / F.lit(DEFAULT_BUCKET_WIDTH))
    blocks = buckets.select(bucket, value, block.alias("_block"))

    def before(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    per_block = blocks.groupBy("_block").agg(total(value).alias("_total"))
    earlier = per_block.select("_block", total("_total").over(before(Window.orderBy("_block"))).alias("_earlier"))
    inside = blocks.withColumn("_inside", total(value).over(before(Window.partitionBy("_block").orderBy(bucket))))
    both = F.greatest("_earlier", "_inside") if combine == "max" else F.coalesce(
        F.col("_earlier") + F.col("_inside"), F.col("_earlier"), F.col("_inside"))
    return inside.join(earlier, "_block").select(bucket, both.alias(as_name))


def assign_dense_keys(
    df: DataFrame,
    order: str,
    key: str,
    start: DataFrame | int = 0,
    bucket: Column | None = None,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Number rows start+1, start+2, ... in ascending ``order``.

    ``order`` must be unique.  Rows are grouped into buckets of consecutive
    order values (by default floor(order / bucket_width), so a bucket holds at
    most ``bucket_width`` rows of a unique integer order).  A running sum over
    the bucket counts gives each bucket its offset (see ``carry_over``), and
    ``row_number`` numbers rows within the bucket.  The result does not
    depend on partitioning, and no window spans all rows.

    ``start`` is an int or a one-row DataFrame with column ``_start``.
    """
    b = bucket if bucket is not None else F.floor(F.col(order) / F.lit(bucket_width))
    tagged = df.withColumn("_bucket", b)
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = carry_over(counts, "_bucket", "_n", "sum", "_before").select("_bucket", F.coalesce("_before", F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(F.col(order))
    ranked = tagged.withColumn("_rn", F.row_number().over(within)).join(offsets, "_bucket")
    if isinstance(start, DataFrame):
        ranked = ranked.crossJoin(F.broadcast(start.select("_start")))
        base = F.col("_start")
    else:
        base = F.lit(start)
    return ranked.withColumn(key, (base + F.col("_offset") + F.col("_rn")).cast("bigint")).drop(
        "_bucket", "_offset", "_rn", "_start"
    )
