"""Daily snapshot of the fleet: a second fact table beside the one of voyages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drydock.plans.reconcile import dated_facts
from drydock.sources.warehouse import Warehouse


def daily_fleet_snapshot(wh: Warehouse) -> DataFrame:
    """One row per calendar day from the first to the last on which a voyage is under way.

    A voyage is under way from its departure date to its arrival date, both
    included; one that arrives on an earlier date than it departs is left out
    altogether.  ``viagens`` counts voyages, ``navios`` distinct vessels, ``teu``
    and ``contentores`` sum what they carry, ``partidas`` and ``chegadas`` count
    that day's departures and arrivals.

    No voyage is expanded into its days.  Each adds its values on the first
    day and takes them away after the last; summed by date on the map side,
    these changes are one row per day, and a running sum over that small table
    gives every level.
    """
    trips = dated_facts(wh).select(
        F.col("d_barco_idbarco").alias("navio"), F.col("d_tempo_partida").alias("de"), F.col("d_tempo_chegada").alias("ate"),
        F.coalesce("teu_total", F.lit(0)).alias("teu"), F.coalesce("num_contentores", F.lit(0)).alias("contentores"),
    ).where("ate >= de")
    levels, counts = ("viagens", "teu", "contentores"), ("partidas", "chegadas")
    out = {"viagens": F.lit(-1), "teu": -F.col("teu"), "contentores": -F.col("contentores")}
    changes = trips.select(_changes(
        (F.col("de"), {"viagens": F.lit(1), "teu": F.col("teu"), "contentores": F.col("contentores"), "partidas": F.lit(1)}),
        (F.col("ate"), {"chegadas": F.lit(1)}),
        (F.date_add("ate", 1), out),
        columns=(*levels, *counts),
    )).groupBy("data").agg(*[F.sum(c).alias(c) for c in (*levels, *counts)])
    ships = _vessel_changes(trips).groupBy("data").agg(F.sum("navios").alias("navios"))
    span = trips.agg(F.min("de").alias("a"), F.max("ate").alias("b")).where("a IS NOT NULL")
    days = span.select(F.explode(F.sequence("a", "b")).alias("data"))
    # One row per calendar day from here on, so one task may order them all.
    so_far = Window.orderBy("data").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = days.join(changes, "data", "left").join(ships, "data", "left")
    return daily.select(
        "data",
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(c) for c in ("viagens", "navios", "teu", "contentores")],
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
    )


def _vessel_changes(trips: DataFrame) -> DataFrame:
    """+1 on each day a vessel sets out and -1 after each day it is back, overlapping voyages counted once.

    Of voyages that a vessel begins on one day only the longest matters, so
    even the busiest vessel has no more rows to order than there are days.
    A voyage counts from the day after all earlier ones have ended.
    """
    longest = trips.groupBy("navio", "de").agg(F.max("ate").alias("ate"))
    before = Window.partitionBy("navio").orderBy("de").rowsBetween(Window.unboundedPreceding, -1)
    free = longest.withColumn("de", F.greatest("de", F.date_add(F.max("ate").over(before), 1))).where("de <= ate")
    return free.select(_changes(
        (F.col("de"), {"navios": F.lit(1)}), (F.date_add("ate", 1), {"navios": F.lit(-1)}), columns=("navios",)
    ))


def _changes(*events: tuple[Column, dict[str, Column]], columns: tuple[str, ...]) -> Column:
    """One output row per event: its date and the amounts by which it changes ``columns``."""
    return F.inline(F.array(*[
        F.struct(day.alias("data"), *[amounts.get(c, F.lit(0)).cast("bigint").alias(c) for c in columns])
        for day, amounts in events
    ]))
