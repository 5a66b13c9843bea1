"""Journeys told by the operational source: containers from voyage to voyage, and vessels' calls at the home port."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drydock.functions.measures import duration_hours
from drydock.functions.text import HOME_PORT, match_text
from drydock.plans.extract import completed
from drydock.sources.tables import SourceTables


def container_journeys(src: SourceTables) -> DataFrame:
    """One row per container and completed voyage with both times: a leg of the container's journey.

    Legs are numbered by departure, arrival and voyage id.  ``espera_horas`` is
    the wait since the previous leg's arrival (negative if they overlap), and
    ``quebra`` tells whether the trail breaks: the leg starts at another place
    than the previous one ended.  Places are the same if their ids or their
    normalised city and country are; without an id nothing can be said.  A
    container's legs are ordered in one task, as it sails one voyage at a time.
    """
    place = F.struct(match_text("cidade").alias("cidade"), match_text("pais").alias("pais"))
    named = F.when(F.col("cidade").isNotNull() & F.col("pais").isNotNull(), place)
    places = src.localizacao.select("idlocalizacao", named.alias("_place"))
    voyages = completed(src.viagem).where("datapartida IS NOT NULL AND datachegada IS NOT NULL").select(
        "idviagem", "datapartida", "datachegada", F.col("localizacao_idlocalizacao").alias("id_origem"),
        F.col("localizacao_idlocalizacao1").alias("id_destino"),
    )
    for role in ("origem", "destino"):
        voyages = voyages.join(places.withColumnsRenamed({"idlocalizacao": f"id_{role}", "_place": f"_{role}"}), f"id_{role}", "left")
    carried = src.contentores.select("idcontentor", F.col("viagem_idviagem").alias("idviagem")).distinct()
    order = Window.partitionBy("idcontentor").orderBy("datapartida", "datachegada", "idviagem")
    before = F.lag(F.struct("idviagem", "datachegada", "id_destino", "_destino")).over(order)
    legs = carried.join(voyages, "idviagem").withColumns({"perna": F.row_number().over(order), "_before": before})
    same = (F.col("_before.id_destino") == F.col("id_origem")) | F.coalesce(F.col("_before._destino") == F.col("_origem"), F.lit(False))
    known = F.col("_before.id_destino").isNotNull() & F.col("id_origem").isNotNull()
    return legs.select(
        "idcontentor", "idviagem", "perna", "id_origem", "id_destino", F.col("_before.idviagem").alias("viagem_anterior"),
        duration_hours("_before.datachegada", "datapartida").alias("espera_horas"), F.when(known, ~same).alias("quebra"),
    )


def next_of_vessel(events: DataFrame, value: str, order: list[Column]) -> DataFrame:
    """``events`` plus ``_next``: the first ``value`` that is not NULL on a later event of the same vessel.

    Events carry ``idbarco`` and the time ``em``; ``order`` settles equal times.
    The busiest vessel makes a tenth of all voyages, so its events are ordered
    day by day, and only one row per day is ordered for the vessel as a whole.
    """
    dated = events.withColumn("_day", F.to_date("em"))
    today = Window.partitionBy("idbarco", "_day").orderBy("em", *order)
    later = Window.partitionBy("idbarco").orderBy("_day").rowsBetween(1, Window.unboundedFollowing)
    days = dated.groupBy("idbarco", "_day").agg(F.min_by(value, F.when(F.col(value).isNotNull(), F.struct("em", *order))).alias("_first"))
    days = days.select("idbarco", "_day", F.first("_first", ignorenulls=True).over(later).alias("_later"))
    same_day = F.first(value, ignorenulls=True).over(today.rowsBetween(1, Window.unboundedFollowing))
    return dated.withColumn("_today", same_day).join(days, ["idbarco", "_day"]).withColumn(
        "_next", F.coalesce("_today", "_later")).drop("_day", "_today", "_later")


def home_port_calls(src: SourceTables, port: str = HOME_PORT) -> DataFrame:
    """One row per completed voyage into the home port, with the vessel's next departure from there.

    The departure is the earliest at or after the arrival, on another voyage.
    ``horas_no_porto`` is the stay in whole hours.  It is NULL without a
    departure, or if the vessel arrives once more before it, since then a
    departure is missing from the records.
    """
    home = src.localizacao.where(match_text("cidade") == port).select("idlocalizacao")
    voyages = completed(src.viagem).where("barco_idbarco IS NOT NULL").withColumnRenamed("barco_idbarco", "idbarco")
    calls = voyages.where("datachegada IS NOT NULL").join(
        home.withColumnRenamed("idlocalizacao", "localizacao_idlocalizacao1"), "localizacao_idlocalizacao1", "left_semi"
    ).select("idbarco", "idviagem", F.col("datachegada").alias("em"), F.lit(None).cast("struct<viagem:bigint,saida:timestamp_ntz>").alias("partida"))
    departures = voyages.where("datapartida IS NOT NULL").join(
        home.withColumnRenamed("idlocalizacao", "localizacao_idlocalizacao"), "localizacao_idlocalizacao", "left_semi"
    ).select("idbarco", "idviagem", F.col("datapartida").alias("em"), F.struct(F.col("idviagem").alias("viagem"), F.col("datapartida").alias("saida")).alias("partida"))
    # At equal times arrivals come first, so that a departure at that very time counts.
    events = next_of_vessel(calls.unionByName(departures), "partida", [F.col("partida").isNotNull(), F.col("idviagem")])
    after_own = events.where("partida IS NOT NULL").select("idviagem", F.col("_next").alias("_second"))
    found = events.where("partida IS NULL").join(after_own, "idviagem", "left")
    # A voyage recorded as arriving before it departs is not its own next departure.
    departure = F.when(F.col("_next.viagem") == F.col("idviagem"), F.col("_second")).otherwise(F.col("_next"))
    times = calls.select("idbarco", "em", F.col("em").alias("chegada")).distinct()
    again = next_of_vessel(times, "chegada", []).select("idbarco", "em", F.col("_next").alias("_again"))
    stays = found.select("idviagem", "idbarco", "em", departure.alias("_dep")).join(again, ["idbarco", "em"])
    hours = duration_hours("em", "_dep.saida")
    return stays.select(
        "idviagem", "idbarco", F.col("em").alias("chegada"), F.col("_dep.viagem").alias("viagem_saida"), F.col("_dep.saida").alias("saida"),
        F.when(F.col("_again").isNull() | (F.col("_again") >= F.col("_dep.saida")), hours).alias("horas_no_porto"),
    )
