"""Get-or-create dimension loading as set operations.

Two generic operators cover every dimension:

* by source key: rows carry the member's id from their source system; new
  ids become members with the attributes of their first row;
* by natural key: rows carry attributes only; each row's normalised natural
  key is matched against existing members (the smallest id wins when several
  share it) and unmatched keys become new members, numbered after a start key
  in order of their first row.

Date members are a third, calendar-keyed case.  Every operator returns the
members to append and, for natural keys, a mapping from key to member id that
the fact rows join to.  Existing members never change.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drydock.functions.measures import calendar_attributes
from drydock.functions.text import match_text
from drydock.operators.facts import by_key, only_new
from drydock.operators.ordering import DEFAULT_BUCKET_WIDTH, assign_dense_keys, keep_first
from drydock.schema import DimensionSpec


def key_names(spec: DimensionSpec) -> list[str]:
    return [f"_k{i}" for i in range(len(spec.natural_key))]


def normalised_key(spec: DimensionSpec, values: dict[str, Column]) -> list[Column]:
    """Matching form of the natural key: text lower-cased, trailing blanks off."""
    cols = []
    for name, attr in zip(key_names(spec), spec.natural_key):
        value = values[attr]
        cols.append((match_text(value) if attr in spec.text_key else value).alias(name))
    return cols


def natural_key_lookup(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Normalised key -> smallest member id; keys with a NULL part are dropped."""
    names = key_names(spec)
    keyed = dim.select(F.col(spec.key), *normalised_key(spec, {a: F.col(a) for a in spec.natural_key}))
    present = keyed.where(F.expr(" AND ".join(f"{n} IS NOT NULL" for n in names)))
    return present.groupBy(*names).agg(F.min(spec.key).alias("_matched"))


def members_by_source_key(dim: DataFrame, rows: DataFrame, key: str, order: str) -> DataFrame:
    """New members identified by source id, attributes from their first row.

    ``rows`` holds the key, the member attributes and ``order``.
    """
    first = keep_first(rows, [key], order).drop(order)
    return only_new(first, dim, key)


def resolve_by_natural_key(
    dim: DataFrame,
    rows: DataFrame,
    spec: DimensionSpec,
    attributes: dict[str, Column],
    order: str,
    start: DataFrame,
    derive: Callable[[DataFrame], DataFrame] | None = None,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    stage: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Map each distinct normalised key of ``rows`` to a member id.

    ``attributes`` gives every member attribute as an expression over
    ``rows``; the first row (smallest ``order``) of a key supplies a new
    member's spelling.  ``derive`` adds attributes computed from the key
    (columns ``_k0``...) to minted members.  ``start`` is a one-row frame with
    ``_start``, the key after which new members are numbered.  ``stage`` may
    store the distinct keys, which are needed several times.

    Returns the key columns, ``spec.key``, ``_new`` and the attributes.  Rows
    are reduced to distinct keys before any join, so a key carried by a large
    share of rows costs one row per map task.
    """
    names = key_names(spec)
    keyed = rows.select(
        *normalised_key(spec, attributes),
        F.col(order).alias("_ord"),
        *[attributes[a].alias(a) for a in spec.attributes if a in attributes],
    )
    candidates = keep_first(keyed, names, "_ord")
    joined = stage(candidates.join(by_key(natural_key_lookup(dim, spec)), names, "left"))
    matched = joined.where(F.col("_matched").isNotNull()).withColumn(spec.key, F.col("_matched"))
    fresh = joined.where(F.col("_matched").isNull())
    minted = assign_dense_keys(fresh, "_ord", spec.key, start, bucket_width=bucket_width)
    if derive is not None:
        minted = derive(minted)
    out_cols = [*names, spec.key, "_new", *spec.attributes]
    matched = matched.withColumn("_new", F.lit(False))
    minted = minted.withColumn("_new", F.lit(True))
    for a in spec.attributes:
        if a not in matched.columns:
            matched = matched.withColumn(a, F.lit(None))
    return matched.select(*out_cols).unionByName(minted.select(*out_cols))


def resolve_dates(
    d_tempo: DataFrame,
    rows: DataFrame,
    order: str,
    dates: list[str],
    start: DataFrame,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Map every calendar date used by ``rows`` to a date member.

    New dates are numbered after ``start`` in order of first use: rows by
    ``order``, then the ``dates`` columns in the given order (departure
    before arrival).  Returns ``datacompleta``, ``idtempo``, ``_new`` and the
    calendar attributes.  The result has one row per calendar day used, so
    its size is bounded by the calendar, not by the data.
    """
    used = rows.select(
        F.col(order).alias("_o"),
        F.posexplode(F.array(*[F.to_date(F.col(d)) for d in dates])).alias("_pos", "datacompleta"),
    ).where(F.col("datacompleta").isNotNull())
    first = used.groupBy("datacompleta").agg(F.min(F.struct("_o", "_pos")).alias("_first"))
    existing = d_tempo.select("datacompleta", F.col("idtempo").cast("bigint").alias("idtempo"))
    joined = first.join(existing, "datacompleta", "left")
    known = joined.where(F.col("idtempo").isNotNull()).withColumn("_new", F.lit(False))
    fresh = joined.where(F.col("idtempo").isNull()).drop("idtempo")
    minted = assign_dense_keys(
        fresh,
        "_first",
        "idtempo",
        start,
        bucket=F.floor(F.col("_first._o") / F.lit(bucket_width)),
    ).withColumn("_new", F.lit(True))
    both = known.select("datacompleta", "idtempo", "_new").unionByName(minted.select("datacompleta", "idtempo", "_new"))
    return both.withColumns(calendar_attributes("datacompleta"))
