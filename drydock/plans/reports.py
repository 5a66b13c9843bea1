"""Analytical reports over a loaded warehouse.

Each report is a function of a warehouse snapshot.  Facts are aggregated on
their foreign keys before joining a dimension wherever the report groups by
a dimension attribute, so a join moves one row per member instead of one per
fact, and a vessel or origin holding a large share of the facts is combined
on the map side first.  The date dimension has one row per calendar day used
and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drydock.functions.parsing import strip_blanks
from drydock.operators.statistics import exact_median
from drydock.schema import D_DATE, D_LOCATION, D_SKIPPER, D_VESSEL
from drydock.sources.warehouse import Warehouse


def dates(wh: Warehouse, prefix: str = "") -> DataFrame:
    """Date members (bounded by the calendar), broadcast for joins."""
    d = wh.read(D_DATE)
    return F.broadcast(d.select(*[F.col(c).alias(prefix + c) for c in d.columns]))


def facts_by_departure(wh: Warehouse) -> DataFrame:
    """Facts with the calendar attributes of their departure date."""
    d = dates(wh, "_p_")
    f = wh.fact
    out = f.join(d, f.d_tempo_partida == d._p_idtempo, "left")
    return out.select(
        *f.columns,
        F.col("_p_ano").alias("ano"),
        F.col("_p_semestre").alias("semestre"),
        F.col("_p_trimestre").alias("trimestre"),
        F.col("_p_mes").alias("mes"),
        F.col("_p_datacompleta").alias("data_partida"),
    )


# -- time ---------------------------------------------------------------------

def voyages_per_year(wh: Warehouse) -> DataFrame:
    return facts_by_departure(wh).groupBy("ano").agg(
        F.count(F.lit(1)).alias("viagens"),
        F.sum("receita_taxas_eur").cast("decimal(22,2)").alias("receita"),
        F.sum("peso_total_contentores_kg").cast("decimal(22,3)").alias("peso"),
        F.sum("num_contentores").cast("bigint").alias("contentores"),
    )


def yoy_voyage_growth(wh: Warehouse) -> DataFrame:
    per_year = facts_by_departure(wh).groupBy("ano").agg(F.count(F.lit(1)).alias("viagens"))
    prev = per_year.select((F.col("ano") + 1).alias("ano"), F.col("viagens").alias("viagens_ano_anterior"))
    return per_year.join(prev, "ano", "left").select(
        "ano",
        "viagens",
        "viagens_ano_anterior",
        ((F.col("viagens") - F.col("viagens_ano_anterior")) / F.col("viagens_ano_anterior")).cast("double").alias(
            "variacao"
        ),
    )


def running_voyages_by_month(wh: Warehouse) -> DataFrame:
    """Monthly voyages and running total; the window spans months, not facts."""
    monthly = facts_by_departure(wh).groupBy("ano", "mes").agg(F.count(F.lit(1)).alias("viagens"))
    upto = Window.orderBy("ano", "mes").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("acumulado", F.sum("viagens").over(upto).cast("bigint"))


def enrichment_coverage_by_year(wh: Warehouse) -> DataFrame:
    return facts_by_departure(wh).groupBy("ano").agg(
        F.count(F.lit(1)).alias("viagens"),
        F.count("estado_mar").alias("com_estado"),
        F.count("distancia_km").alias("com_distancia"),
    ).withColumn("cobertura", (F.col("com_distancia") / F.col("viagens")).cast("double"))


def sea_state_pivot_by_month(wh: Warehouse) -> DataFrame:
    """Voyages per month against sea-state codes 1-5 and unknown."""
    counts = [F.count_if(F.col("estado_mar") == F.lit(k)).alias(f"estado_{k}") for k in range(1, 6)]
    return facts_by_departure(wh).groupBy("ano", "mes").agg(
        *counts, F.count_if(F.col("estado_mar").isNull()).alias("sem_estado")
    )


def revenue_rollup_date(wh: Warehouse) -> DataFrame:
    """Revenue and voyages rolled up month -> quarter -> semester -> year -> total."""
    per_day = wh.fact.groupBy("d_tempo_partida").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("receita_taxas_eur").alias("_r")
    )
    d = dates(wh)
    placed = per_day.join(d, per_day.d_tempo_partida == d.idtempo, "left")
    rolled = placed.rollup("ano", "semestre", "trimestre", "mes").agg(
        F.sum("_n").cast("bigint").alias("viagens"),
        F.sum("_r").cast("decimal(22,2)").alias("receita"),
        F.grouping_id().alias("_g"),
    )
    level = (
        F.when(F.col("_g") == 0, "mes")
        .when(F.col("_g") == 1, "trimestre")
        .when(F.col("_g") == 3, "semestre")
        .when(F.col("_g") == 7, "ano")
        .otherwise("total")
    )
    return rolled.select(level.alias("nivel"), "ano", "semestre", "trimestre", "mes", "viagens", "receita")


# -- place ------------------------------------------------------------------

def voyages_rollup_location(wh: Warehouse) -> DataFrame:
    per_origin = wh.fact.groupBy("d_localizacao_idlocalizacao").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("receita_taxas_eur").alias("_r"),
        F.sum("duracao_viagem_horas").alias("_d"),
        F.count("duracao_viagem_horas").alias("_dn"),
    )
    loc = wh.read(D_LOCATION)
    placed = per_origin.join(loc, per_origin.d_localizacao_idlocalizacao == loc.idlocalizacao, "left")
    rolled = placed.rollup("pais", "cidade").agg(
        F.sum("_n").cast("bigint").alias("viagens"),
        F.sum("_r").cast("decimal(22,2)").alias("receita"),
        (F.sum("_d").cast("double") / F.sum("_dn")).alias("duracao_media"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "cidade").when(F.col("_g") == 1, "pais").otherwise("total")
    return rolled.select(level.alias("nivel"), "pais", "cidade", "viagens", "receita", "duracao_media")


def duration_stats_by_origin(wh: Warehouse) -> DataFrame:
    """Exact duration statistics, median included, by origin country."""
    loc = wh.read(D_LOCATION).select("idlocalizacao", "pais")
    f = wh.fact
    placed = f.join(loc, f.d_localizacao_idlocalizacao == loc.idlocalizacao, "left").select(
        "pais", "duracao_viagem_horas"
    )
    stats = placed.groupBy("pais").agg(
        F.count(F.lit(1)).alias("viagens"),
        F.min("duracao_viagem_horas").alias("minimo"),
        F.max("duracao_viagem_horas").alias("maximo"),
        (F.sum("duracao_viagem_horas").cast("double") / F.count("duracao_viagem_horas")).alias("media"),
    )
    med = exact_median(placed, ["pais"], "duracao_viagem_horas")
    return stats.join(med, stats.pais.eqNullSafe(med.pais), "left").select(
        stats.pais, "viagens", "minimo", "maximo", "media", "mediana"
    )


# -- vessels and companies ------------------------------------------------------

def vessel_utilization(wh: Warehouse) -> DataFrame:
    f = wh.fact.where(F.col("teu_total") > 0)
    per = f.groupBy("d_barco_idbarco", "d_tempo_partida").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("num_contentores").alias("_c"), F.sum("teu_total").alias("_t")
    )
    d = dates(wh)
    v = wh.read(D_VESSEL).select("idbarco", "tipo")
    placed = per.join(d, per.d_tempo_partida == d.idtempo, "left").join(v, per.d_barco_idbarco == v.idbarco, "left")
    out = placed.groupBy("tipo", "ano").agg(
        F.sum("_n").cast("bigint").alias("viagens"),
        F.sum("_c").cast("bigint").alias("contentores"),
        F.sum("_t").cast("bigint").alias("teu"),
    )
    return out.withColumn("ocupacao", (F.col("contentores") / F.col("teu")).cast("double"))


def top_vessels_by_revenue_per_year(wh: Warehouse, top: int = 3) -> DataFrame:
    """The ``top`` vessels by fee revenue per departure year.

    The ranking window runs over (year, vessel) totals, one row per vessel
    sailing that year, never over facts.
    """
    per = facts_by_departure(wh).groupBy("ano", "d_barco_idbarco").agg(
        F.count(F.lit(1)).alias("viagens"), F.sum("receita_taxas_eur").cast("decimal(22,2)").alias("receita")
    )
    rank = Window.partitionBy("ano").orderBy(F.col("receita").desc_nulls_last(), F.col("d_barco_idbarco"))
    ranked = per.withColumn("posicao", F.row_number().over(rank)).where(F.col("posicao") <= top)
    v = wh.read(D_VESSEL).select("idbarco", "nome")
    return ranked.join(v, ranked.d_barco_idbarco == v.idbarco, "left").select(
        "ano", F.col("posicao").cast("int"), F.col("d_barco_idbarco").alias("idbarco"), "nome", "viagens", "receita"
    )


def company_revenue_share(wh: Warehouse) -> DataFrame:
    per_vessel = wh.fact.groupBy("d_barco_idbarco").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("receita_taxas_eur").alias("_r")
    )
    v = wh.read(D_VESSEL).select("idbarco", "nomeempresa")
    per_company = per_vessel.join(v, per_vessel.d_barco_idbarco == v.idbarco, "left").groupBy("nomeempresa").agg(
        F.sum("_n").cast("bigint").alias("viagens"), F.sum("_r").cast("decimal(22,2)").alias("receita")
    )
    total = wh.fact.agg(F.sum("receita_taxas_eur").alias("_total"))
    return per_company.crossJoin(F.broadcast(total)).select(
        "nomeempresa", "viagens", "receita", (F.col("receita").cast("double") / F.col("_total").cast("double")).alias(
            "quota"
        )
    )


def fleet_by_company(wh: Warehouse) -> DataFrame:
    return wh.read(D_VESSEL).groupBy("nomeempresa").agg(
        F.count(F.lit(1)).alias("navios"),
        F.sum("capacidadeteu").cast("bigint").alias("capacidade_total"),
        F.count_if(F.col("capacidadeteu").isNull()).alias("sem_capacidade"),
    )


def revenue_cube_year_country_type(wh: Warehouse) -> DataFrame:
    """Voyages and revenue over every subset of (year, origin country, vessel type).

    ``grupo`` is the bit mask of rolled-up columns: year 4, country 2, type 1.
    """
    per = wh.fact.groupBy("d_tempo_partida", "d_localizacao_idlocalizacao", "d_barco_idbarco").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("receita_taxas_eur").alias("_r")
    )
    d = dates(wh).select("idtempo", "ano")
    loc = wh.read(D_LOCATION).select("idlocalizacao", "pais")
    v = wh.read(D_VESSEL).select("idbarco", "tipo")
    placed = (
        per.join(d, per.d_tempo_partida == d.idtempo, "left")
        .join(loc, per.d_localizacao_idlocalizacao == loc.idlocalizacao, "left")
        .join(v, per.d_barco_idbarco == v.idbarco, "left")
    )
    cube = placed.cube("ano", "pais", "tipo").agg(
        F.grouping_id().cast("int").alias("grupo"),
        F.sum("_n").cast("bigint").alias("viagens"),
        F.sum("_r").cast("decimal(22,2)").alias("receita"),
    )
    return cube.select("grupo", "ano", "pais", "tipo", "viagens", "receita")


# -- skippers -----------------------------------------------------------------

def _voyages_per_skipper(wh: Warehouse) -> DataFrame:
    return wh.fact.groupBy("d_condutor_idcondutor").agg(F.count(F.lit(1)).alias("viagens"))


def skipper_rank_by_voyages(wh: Warehouse, top: int = 5) -> DataFrame:
    """Dense rank of skippers by voyages within each licence class."""
    members = wh.read(D_SKIPPER).select(
        "idcondutor", "nome", F.lower(strip_blanks_or_null("certificacao")).alias("certificacao")
    )
    per = _voyages_per_skipper(wh)
    joined = members.join(per, members.idcondutor == per.d_condutor_idcondutor, "left").select(
        "certificacao", "idcondutor", "nome", F.coalesce(F.col("viagens"), F.lit(0)).cast("bigint").alias("viagens")
    )
    rank = Window.partitionBy("certificacao").orderBy(F.col("viagens").desc())
    ranked = joined.withColumn("posicao", F.dense_rank().over(rank).cast("int"))
    return ranked.where(F.col("posicao") <= top).select("certificacao", "posicao", "idcondutor", "nome", "viagens")


def strip_blanks_or_null(c: str):
    return F.when(F.col(c).isNotNull(), strip_blanks(c))


AGE_BANDS = (("<20", None, 20), ("20-29", 20, 30), ("30-39", 30, 40), ("40-49", 40, 50), ("50-59", 50, 60),
             ("60-69", 60, 70), ("70+", 70, None))


def age_band(c: str):
    age = F.col(c)
    expr = F.when(age.isNull(), F.lit("desconhecida"))
    for name, lo, hi in AGE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (age >= lo)
        if hi is not None:
            cond = cond & (age < hi)
        expr = expr.when(cond, F.lit(name))
    return expr


def skipper_age_bands(wh: Warehouse) -> DataFrame:
    members = wh.read(D_SKIPPER).select("idcondutor", age_band("idade").alias("faixa"))
    per = _voyages_per_skipper(wh)
    joined = members.join(per, members.idcondutor == per.d_condutor_idcondutor, "left")
    return joined.groupBy("faixa").agg(
        F.count(F.lit(1)).alias("condutores"), F.coalesce(F.sum("viagens"), F.lit(0)).cast("bigint").alias("viagens")
    )


# -- voyages ----------------------------------------------------------------

def containers_per_voyage_histogram(wh: Warehouse) -> DataFrame:
    n = F.col("num_contentores")
    band = (
        F.when(n.isNull(), "desconhecido").when(n == 0, "0").when(n < 10, "1-9").when(n < 100, "10-99")
        .when(n < 1000, "100-999").otherwise("1000+")
    )
    return wh.fact.groupBy(band.alias("faixa")).agg(
        F.count(F.lit(1)).alias("viagens"), F.sum("num_contentores").cast("bigint").alias("contentores")
    )


def speed_by_sea_state(wh: Warehouse) -> DataFrame:
    f = wh.fact.where(F.col("distancia_km").isNotNull() & (F.col("duracao_viagem_horas") > 0))
    speed = F.col("distancia_km").cast("double") / F.col("duracao_viagem_horas").cast("double")
    return f.groupBy("estado_mar").agg(
        F.count(F.lit(1)).alias("viagens"), F.avg(speed).alias("velocidade_media"), F.max(speed).alias("velocidade_maxima")
    )


def approx_duration_quantiles(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of duration per vessel type.

    ``percentile_approx`` keeps a bounded sketch per group, so a type sailed
    by a large share of voyages costs no more memory than a small one.
    """
    v = wh.read(D_VESSEL).select("idbarco", "tipo")
    facts = wh.fact
    f = facts.join(v, facts.d_barco_idbarco == v.idbarco, "left")
    q = F.percentile_approx(F.col("duracao_viagem_horas").cast("double"), [0.5, 0.9], accuracy)
    return f.groupBy("tipo").agg(F.count(F.lit(1)).alias("viagens"), q.alias("_q")).select(
        "tipo", "viagens", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def fact_star_view(wh: Warehouse) -> DataFrame:
    """Each fact with its date, vessel, skipper and origin attributes."""
    f = wh.fact
    dp = dates(wh, "_p_")
    da = dates(wh, "_a_")
    v = wh.read(D_VESSEL).select("idbarco", F.col("nome").alias("navio"), "tipo", "capacidadeteu", "nomeempresa")
    s = wh.read(D_SKIPPER).select("idcondutor", F.col("nome").alias("condutor"), "certificacao")
    loc = wh.read(D_LOCATION).select("idlocalizacao", F.col("cidade").alias("cidade_origem"),
                                     F.col("pais").alias("pais_origem"))
    j = (
        f.join(dp, f.d_tempo_partida == dp._p_idtempo, "left")
        .join(da, f.d_tempo_chegada == da._a_idtempo, "left")
        .join(v, f.d_barco_idbarco == v.idbarco, "left")
        .join(s, f.d_condutor_idcondutor == s.idcondutor, "left")
        .join(loc, f.d_localizacao_idlocalizacao == loc.idlocalizacao, "left")
    )
    return j.select(
        "idviagem",
        F.col("_p_datacompleta").alias("data_partida"),
        F.col("_a_datacompleta").alias("data_chegada"),
        F.col("_p_ano").alias("ano"),
        F.col("_p_trimestre").alias("trimestre"),
        F.col("_p_mes").alias("mes"),
        "navio", "tipo", "capacidadeteu", "nomeempresa", "condutor", "certificacao", "cidade_origem", "pais_origem",
        "receita_taxas_eur", "num_contentores", "peso_total_contentores_kg", "duracao_viagem_horas", "estado_mar",
        "distancia_km",
    )
