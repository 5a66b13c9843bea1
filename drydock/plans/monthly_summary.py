"""A stored monthly summary for dashboards, of which a refresh rewrites only the months that gained voyages.

The summary is a Parquet folder that only grows.  Each refresh adds the rows of
the months that it computed anew, under its own version; of every month the
newest version counts.  So rows of other months are neither read nor written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drydock.schema import D_DATE, D_LOCATION, D_VESSEL, FACT
from drydock.sources.warehouse import Warehouse


def _months(wh: Warehouse) -> DataFrame:
    """Date key to year and month; one row per calendar day."""
    return F.broadcast(wh.read(D_DATE).select(F.col("idtempo").alias("d_tempo_partida"), "ano", "mes"))


def summarise(wh: Warehouse, facts: DataFrame) -> DataFrame:
    """Voyages, vessels and totals per departure month, origin country and vessel type."""
    origins = wh.read(D_LOCATION).select(F.col("idlocalizacao").alias("d_localizacao_idlocalizacao"), "pais")
    vessels = wh.read(D_VESSEL).select(F.col("idbarco").alias("d_barco_idbarco"), "tipo")
    rows = facts.join(_months(wh), "d_tempo_partida").join(origins, "d_localizacao_idlocalizacao").join(vessels, "d_barco_idbarco")
    # Vessels first: a distinct count then has one row per vessel, and large groups are spread over tasks.
    per_vessel = rows.groupBy("ano", "mes", "pais", "tipo", "d_barco_idbarco").agg(
        F.count("*").alias("n"), F.sum("num_contentores").alias("c"), F.sum("peso_total_contentores_kg").alias("p"),
        F.sum("receita_taxas_eur").alias("r"),
    )
    return per_vessel.groupBy("ano", "mes", "pais", "tipo").agg(
        F.sum("n").cast("bigint").alias("viagens"), F.count("*").alias("navios"), F.sum("c").cast("bigint").alias("contentores"),
        F.sum("p").cast("decimal(22,3)").alias("peso"), F.sum("r").cast("decimal(22,2)").alias("receita"),
    )


def store_summary(wh: Warehouse, folder: str) -> None:
    """Write the summary of all facts as version 1 to a new folder."""
    summarise(wh, wh.fact).withColumn("versao", F.lit(1)).write.mode("errorifexists").parquet(f"{folder}/versao-1")


def refresh_summary(wh: Warehouse, earlier: Warehouse, folder: str, version: int) -> None:
    """Add the months that gained facts since the snapshot ``earlier`` as ``version``."""
    gained = wh.added_since(earlier, FACT).join(_months(wh), "d_tempo_partida").select("ano", "mes").distinct()
    days = wh.read(D_DATE).join(gained, ["ano", "mes"], "left_semi").select(F.col("idtempo").alias("d_tempo_partida"))
    facts = wh.fact.join(F.broadcast(days), "d_tempo_partida", "left_semi")
    summarise(wh, facts).withColumn("versao", F.lit(version)).write.mode("errorifexists").parquet(f"{folder}/versao-{version}")


def read_summary(wh: Warehouse, folder: str) -> DataFrame:
    """The newest version of every month; ``reescrito`` tells whether a refresh has rewritten it."""
    stored = wh.spark.read.parquet(f"{folder}/versao-*")
    newest = stored.groupBy("ano", "mes").agg(F.max("versao").alias("versao"))
    return stored.join(F.broadcast(newest), ["ano", "mes", "versao"], "left_semi").withColumn("reescrito", F.col("versao") > 1).drop("versao")
