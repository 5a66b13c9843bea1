"""Order statistics and running values without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drydock.operators.ordering import DEFAULT_BUCKET_WIDTH, carry_over


def exact_median(df: DataFrame, group: list[str], value: str, as_name: str = "mediana") -> DataFrame:
    """Exact median of non-NULL ``value`` per group (mean of the two middle values).

    Rows are first counted per (group, value), so a group holding a third of
    all rows costs one row per distinct value, not one per row; a window
    over those counts locates the middle ranks.  Groups without values are
    absent (join back with a left join).
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    ordered = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*group)
    ranked = counts.withColumns({"_cum": F.sum("_c").over(ordered), "_n": F.sum("_c").over(whole)})
    ranked = ranked.withColumns(
        {"_r1": F.floor((F.col("_n") + 1) / 2), "_r2": F.floor(F.col("_n") / 2) + 1}
    )
    lower = F.min(F.when(F.col("_cum") >= F.col("_r1"), F.col(value)))
    upper = F.min(F.when(F.col("_cum") >= F.col("_r2"), F.col(value)))
    return ranked.groupBy(*group).agg(
        ((lower.cast("double") + upper.cast("double")) / F.lit(2.0)).alias(as_name)
    )


def max_before(
    df: DataFrame, order: str, value: str, as_name: str, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Largest ``value`` among rows with a smaller ``order`` (unique), per row.

    Rows are bucketed by ranges of ``order``.  The running maximum over the
    buckets' maxima (see ``carry_over``) gives the best value of all earlier
    buckets; a window within each bucket adds the earlier rows of the same
    bucket.  No window spans the whole table.
    """
    tagged = df.withColumn("_b", F.floor(F.col(order) / F.lit(bucket_width)))
    per_bucket = tagged.groupBy("_b").agg(F.max(value).alias("_bmax"))
    carried = carry_over(per_bucket, "_b", "_bmax", "max", "_carry")
    within = Window.partitionBy("_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    out = tagged.withColumn("_local", F.max(value).over(within)).join(carried, "_b", "left")
    best = F.greatest(F.col("_local"), F.col("_carry"))
    return out.withColumn(as_name, best).drop("_b", "_local", "_carry")
