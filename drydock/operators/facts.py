"""Fact-table operators: child totals, incremental skip and keyed update."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000


def tasks_for(df: DataFrame) -> int:
    """How many tasks to spread ``df`` over where each must hold its rows in memory.

    A fixed number would make every task grow with the table.
    """
    return df.count() // ROWS_PER_TASK + 1


def distinct_count_and_sum(
    df: DataFrame, key: str, distinct_col: str, sum_col: str, rows_as: str = "linhas"
) -> DataFrame:
    """Per ``key``: distinct non-NULL ``distinct_col``, row count and sum.

    Two explicit aggregation levels.  The first groups on (key, distinct
    value), which spreads a key holding a large share of all rows over many
    tasks; the second combines at most one row per distinct value.  NULLs are
    ignored by the sum; a key whose values are all NULL sums to NULL.
    """
    pairs = df.groupBy(key, distinct_col).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(sum_col).alias("_sum")
    )
    return pairs.groupBy(key).agg(
        F.count(distinct_col).alias("_distinct"),
        F.sum("_rows").alias(rows_as),
        F.sum("_sum").alias("_sum"),
    )


def by_key(df: DataFrame) -> DataFrame:
    """``df`` as the side of a join on a key that both sides hold once, or nearly.

    Such a join is spread evenly by its key.  Spark would rather broadcast a
    side whose compressed files look small, though it may hold millions of
    rows, all of which then pass through the driver.
    """
    return df.hint("merge")


def without(rows: DataFrame, existing: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose ``keys`` no row of ``existing`` has; a NULL key is never held.

    An outer join with a mark, because Spark moves an anti join below the
    aggregation that reduced ``rows`` to one per key, and then shuffles and
    sorts every row from before it.
    """
    held = existing.select(*keys, F.lit(True).alias("_held"))
    return rows.join(by_key(held), keys, "left").where(F.col("_held").isNull()).select(*rows.columns)


def only_new(rows: DataFrame, existing: DataFrame, row_key: str, existing_key: str | None = None) -> DataFrame:
    """Rows whose key is not yet in ``existing`` (NOT EXISTS)."""
    existing_key = existing_key or row_key
    return without(rows, existing.select(F.col(existing_key).alias(row_key)), [row_key])


def update_matched(fact: DataFrame, updates: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Overwrite ``columns`` of facts whose key is in ``updates``; never insert.

    A match flag decides, not ``coalesce``: a NULL in the update erases the
    stored value, as an UPDATE statement would.
    """
    renamed = updates.select(
        F.col(key), F.lit(True).alias("_matched"), *[F.col(c).alias(f"_new_{c}") for c in columns]
    )
    joined = fact.join(by_key(renamed), key, "left")
    out = []
    for name in fact.columns:
        if name in columns:
            out.append(F.when(F.col("_matched"), F.col(f"_new_{name}")).otherwise(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return joined.select(*out)
