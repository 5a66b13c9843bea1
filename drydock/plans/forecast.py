"""Growth forecasts of the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drydock.schema import D_DATE
from drydock.sources.warehouse import Warehouse

HORIZON_YEARS = 5
BYTES_PER_ROW = 100
MIB = 1024 * 1024


def _departure_years(wh: Warehouse) -> DataFrame:
    d = F.broadcast(wh.read(D_DATE).select("idtempo", "ano"))
    f = wh.fact.select("d_tempo_partida")
    return f.join(d, f.d_tempo_partida == d.idtempo, "left").select("ano")


def growth_forecast(wh: Warehouse, years: int = HORIZON_YEARS, bytes_per_row: int = BYTES_PER_ROW) -> DataFrame:
    """One row: facts, year span, yearly rate and the ``years``-ahead size.

    A flat rate: facts / (last - first departure year + 1), counting empty
    and partial years.  The size is reported in MiB.
    """
    stats = _departure_years(wh).agg(
        F.count(F.lit(1)).alias("total_viagens"), F.min("ano").alias("ano_min"), F.max("ano").alias("ano_max")
    )
    span = F.coalesce(F.col("ano_max") - F.col("ano_min") + 1, F.lit(1)).cast("int")
    per_year = F.col("total_viagens").cast("double") / F.col("anos_historico")
    return (
        stats.withColumn("anos_historico", span)
        .withColumn("viagens_por_ano", per_year)
        .withColumn("viagens_5_anos", F.col("viagens_por_ano") * F.lit(float(years)))
        .withColumn("mb_5_anos", F.col("viagens_5_anos") * F.lit(float(bytes_per_row)) / F.lit(float(MIB)))
        .select(
            F.col("total_viagens").cast("bigint"),
            F.col("ano_min").cast("int"),
            F.col("ano_max").cast("int"),
            "anos_historico",
            "viagens_por_ano",
            "viagens_5_anos",
            "mb_5_anos",
        )
    )


def growth_forecast_trend(wh: Warehouse, years: int = HORIZON_YEARS, bytes_per_row: int = BYTES_PER_ROW) -> DataFrame:
    """Straight-line forecast of yearly facts for the ``years`` after the last.

    Yearly counts (0 for empty years between the first and last year) are
    fitted by ordinary least squares; with a single year the line is flat at
    its count.  The year table is bounded by the calendar span.
    """
    per_year = _departure_years(wh).groupBy("ano").agg(F.count(F.lit(1)).alias("c"))
    span = per_year.agg(F.min("ano").alias("lo"), F.max("ano").alias("hi"))
    all_years = span.select(F.explode(F.sequence("lo", "hi")).alias("ano"))
    filled = all_years.join(per_year, "ano", "left").select("ano", F.coalesce("c", F.lit(0)).cast("double").alias("c"))
    fit = filled.agg(
        F.regr_slope("c", F.col("ano").cast("double")).alias("b"),
        F.regr_intercept("c", F.col("ano").cast("double")).alias("a"),
        F.avg("c").alias("mean"),
        F.max("ano").alias("hi"),
    ).select(
        F.coalesce("b", F.lit(0.0)).alias("b"),
        F.when(F.col("b").isNull(), F.col("mean")).otherwise(F.col("a")).alias("a"),
        "hi",
    )
    ahead = fit.where(F.col("hi").isNotNull()).select(
        "a", "b", F.explode(F.sequence(F.col("hi") + 1, F.col("hi") + years)).alias("ano")
    )
    forecast = F.col("a") + F.col("b") * F.col("ano").cast("double")
    return ahead.select(
        F.col("ano").cast("int"),
        forecast.alias("viagens_previstas"),
        (forecast * F.lit(float(bytes_per_row)) / F.lit(float(MIB))).alias("mb_previstos"),
    )
