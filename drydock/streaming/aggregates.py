"""Running aggregates over tables read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drydock.functions.text import COMPLETED_STATUS, match_text
from drydock.operators.facts import tasks_for
from drydock.schema import SOURCE_SCHEMAS


def stream_container_totals(
    spark: SparkSession, source_dir: str, output: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Per voyage: rows, distinct containers and weight, kept up to date as rows arrive.

    Each batch is reduced to partial totals per (voyage, container) and
    written under ``output/lote=<batch>`` (a replayed batch overwrites its
    own folder, so it counts once).  The current totals combine the partials
    in two levels, (voyage, container) then voyage, which spreads a voyage
    holding a large share of all rows over many tasks and keeps exact
    distinct counts without holding a set of ids per voyage.
    """

    def per_batch(batch: DataFrame, epoch: int) -> None:
        partial = batch.groupBy("viagem_idviagem", "idcontentor").agg(
            F.count(F.lit(1)).alias("linhas"), F.sum("pesocontentor").alias("peso")
        )
        partial.write.mode("overwrite").parquet(f"{output}/lote={epoch}")

    stream = (
        spark.readStream.schema(SOURCE_SCHEMAS["contentores"]).option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    query = (
        stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return container_totals_from_partials(spark.read.parquet(output))


def container_totals_from_partials(partials: DataFrame) -> DataFrame:
    """Current totals of all partial ones.

    Few partials share a voyage and container, so combining them holds nearly
    every row in memory.  The number of tasks therefore grows with the rows.
    """
    spread = partials.repartition(tasks_for(partials), "viagem_idviagem", "idcontentor")
    pairs = spread.groupBy("viagem_idviagem", "idcontentor").agg(
        F.sum("linhas").alias("_rows"), F.sum("peso").alias("_w")
    )
    return pairs.groupBy("viagem_idviagem").agg(
        F.sum("_rows").cast("bigint").alias("linhas"),
        F.count("idcontentor").alias("num_contentores"),
        F.coalesce(F.sum("_w"), F.lit(0)).cast("decimal(22,3)").alias("peso"),
    )


def stream_daily_departures(
    spark: SparkSession, source_dir: str, output: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Departures and completed departures per calendar day, as voyages arrive.

    A streaming aggregation with no watermark: Spark keeps one state row per
    day in its state store (bounded by the calendar), restores it from the
    checkpoint after a restart, and a late voyage updates its past day.
    Each batch writes the complete current table; the last one is returned.
    """
    stream = (
        spark.readStream.schema(SOURCE_SCHEMAS["viagem"]).option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    daily = stream.where(F.col("datapartida").isNotNull()).groupBy(F.to_date("datapartida").alias("data")).agg(
        F.count(F.lit(1)).alias("partidas"),
        F.count_if(match_text("status") == F.lit(COMPLETED_STATUS)).alias("concluidas"),
    )

    def per_batch(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/lote={epoch}")

    query = (
        daily.writeStream.outputMode("complete").foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    tables = spark.read.parquet(output)
    latest = tables.agg(F.max("lote").alias("lote"))
    return tables.join(latest, "lote", "left_semi").drop("lote")
