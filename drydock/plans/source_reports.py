"""Reports over the operational source tables, before anything is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drydock.functions.measures import micros_between
from drydock.functions.text import COMPLETED_STATUS, match_text
from drydock.operators.facts import tasks_for, without
from drydock.operators.integrity import union_all
from drydock.operators.statistics import max_before
from drydock.plans.extract import bound_for_port, completed, qualified_voyages, with_child_totals
from drydock.sources.tables import SourceTables

# Relations of the operational database: name, referencing table and column,
# referenced table and key.
RELATIONS: tuple[tuple[str, str, str, str, str], ...] = (
    ("viagem.origem", "viagem", "localizacao_idlocalizacao", "localizacao", "idlocalizacao"),
    ("viagem.destino", "viagem", "localizacao_idlocalizacao1", "localizacao", "idlocalizacao"),
    ("viagem.barco", "viagem", "barco_idbarco", "barco", "idbarco"),
    ("viagem.condutor", "viagem", "condutor_idcondutor", "condutor", "idcondutor"),
    ("barco.empresa", "barco", "empresabarco_idempresabarco", "empresabarco", "idempresabarco"),
    ("contentores.viagem", "contentores", "viagem_idviagem", "viagem", "idviagem"),
    ("taxas.viagem", "taxas", "viagem_idviagem", "viagem", "idviagem"),
)


def source_dangling_references(src: SourceTables) -> DataFrame:
    """Referenced ids that do not exist, with the rows carrying each.

    Referencing rows are counted per value first (partial aggregation), so
    the join with the known ids sees one row per distinct value.  It gets
    more tasks the more ids there are, as each task sorts its share of them.
    """
    counts, keys = [], []
    for table in dict.fromkeys(r[1] for r in RELATIONS):
        own = [(name, column) for name, of, column, _, _ in RELATIONS if of == table]
        refs = F.array(*[F.struct(F.lit(n).alias("relacao"), F.col(c).alias("valor")) for n, c in own])
        # One scan per table, however many references its rows hold.
        counts.append(
            getattr(src, table).select(F.explode(refs).alias("_r")).select("_r.*").where(F.col("valor").isNotNull())
            .groupBy("relacao", "valor").agg(F.count(F.lit(1)).alias("linhas"))
        )
    for name, _, _, target, key in RELATIONS:
        keys.append(getattr(src, target).select(F.lit(name).alias("relacao"), F.col(key).alias("valor")))
    known = union_all(keys)
    tasks, pair = tasks_for(known), ["relacao", "valor"]
    return without(union_all(counts).repartition(tasks, *pair), known.repartition(tasks, *pair), pair)


def duplicate_container_rows(src: SourceTables) -> DataFrame:
    """Container rows repeated exactly (NULL weights equal to each other)."""
    return (
        src.contentores.groupBy("idcontentor", "viagem_idviagem", "pesocontentor")
        .agg(F.count(F.lit(1)).alias("vezes"))
        .where(F.col("vezes") > 1)
    )


def container_voyage_counts(src: SourceTables) -> DataFrame:
    """Per container id: distinct voyages, rows and mean weight.

    Two aggregation levels: (container, voyage) then container, so a
    container id reused on very many voyages is spread over many tasks.
    """
    pairs = src.contentores.groupBy("idcontentor", "viagem_idviagem").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("pesocontentor").alias("_w"), F.count("pesocontentor").alias("_wn")
    )
    return pairs.groupBy("idcontentor").agg(
        F.count("viagem_idviagem").alias("viagens"),
        F.sum("_rows").cast("bigint").alias("linhas"),
        (F.sum("_w").cast("double") / F.sum("_wn")).alias("peso_medio"),
    )


def dropped_voyages_report(src: SourceTables) -> DataFrame:
    """Voyages passing the status and port tests but missing from the extract.

    The reason is the first failing reference: origin, vessel, the vessel's
    company, skipper.
    """
    v = bound_for_port(src)
    loc = src.localizacao.select(F.col("idlocalizacao").alias("_o"))
    vessel = src.barco.select(F.col("idbarco").alias("_b"), F.col("empresabarco_idempresabarco").alias("_e_ref"))
    company = src.empresabarco.select(F.col("idempresabarco").alias("_e"))
    skipper = src.condutor.select(F.col("idcondutor").alias("_c"))
    j = (
        v.join(loc, v.localizacao_idlocalizacao == loc._o, "left")
        .join(vessel, v.barco_idbarco == vessel._b, "left")
        .join(company, F.col("_e_ref") == company._e, "left")
        .join(skipper, v.condutor_idcondutor == skipper._c, "left")
    )
    reason = (
        F.when(F.col("_o").isNull(), F.lit("origem"))
        .when(F.col("_b").isNull(), F.lit("barco"))
        .when(F.col("_e").isNull(), F.lit("empresa"))
        .when(F.col("_c").isNull(), F.lit("condutor"))
    )
    missing = (
        F.when(F.col("_o").isNull(), F.col("localizacao_idlocalizacao"))
        .when(F.col("_b").isNull(), F.col("barco_idbarco"))
        .when(F.col("_e").isNull(), F.col("_e_ref"))
        .when(F.col("_c").isNull(), F.col("condutor_idcondutor"))
    )
    return j.select("idviagem", reason.alias("motivo"), missing.alias("id_em_falta")).where(F.col("motivo").isNotNull())


def status_values_report(src: SourceTables) -> DataFrame:
    norm = match_text("status")
    return src.viagem.groupBy("status").agg(F.count(F.lit(1)).alias("viagens")).select(
        "status",
        "viagens",
        norm.alias("normalizado"),
        F.coalesce(norm == F.lit(COMPLETED_STATUS), F.lit(False)).alias("conta_como_concluida"),
    )


def busiest_routes(src: SourceTables, top: int = 20) -> DataFrame:
    """The ``top`` origin-destination pairs by completed voyages.

    The pair counts are cut to ``top`` by a per-partition top-k and a merge
    (``orderBy`` + ``limit``); only those rows are numbered and named.
    """
    v = completed(src.viagem).where(
        F.col("localizacao_idlocalizacao").isNotNull() & F.col("localizacao_idlocalizacao1").isNotNull()
    )
    pairs = v.groupBy(
        F.col("localizacao_idlocalizacao").alias("id_origem"), F.col("localizacao_idlocalizacao1").alias("id_destino")
    ).agg(F.count(F.lit(1)).alias("viagens"))
    best = pairs.orderBy(F.col("viagens").desc(), "id_origem", "id_destino").limit(top)
    numbered = best.withColumn(
        "posicao", F.row_number().over(Window.orderBy(F.col("viagens").desc(), "id_origem", "id_destino")).cast("int")
    )
    o = src.localizacao.select(F.col("idlocalizacao").alias("_o"), F.col("cidade").alias("cidade_origem"))
    d = src.localizacao.select(F.col("idlocalizacao").alias("_d"), F.col("cidade").alias("cidade_destino"))
    named = numbered.join(o, numbered.id_origem == o._o, "left").join(d, numbered.id_destino == d._d, "left")
    return named.select("posicao", "id_origem", "cidade_origem", "id_destino", "cidade_destino", "viagens")


def port_arrivals_by_month(src: SourceTables) -> DataFrame:
    """Completed arrivals at the port per month, and how many reach the extract."""
    v = bound_for_port(src).where(F.col("datachegada").isNotNull())
    extracted = qualified_voyages(src).select(F.col("idviagem").alias("_x"), F.lit(1).alias("_in"))
    j = v.join(extracted, v.idviagem == extracted._x, "left")
    return j.groupBy(F.year("datachegada").alias("ano"), F.month("datachegada").alias("mes")).agg(
        F.count(F.lit(1)).alias("chegadas"), F.count("_in").alias("extraidas")
    )


def port_traffic_all_destinations(src: SourceTables) -> DataFrame:
    """The extract's totals for every destination at once."""
    v = with_child_totals(qualified_voyages(src, port=None), src, wanted=completed(src.viagem))
    return v.groupBy(match_text("cidade_destino").alias("destino")).agg(
        F.count(F.lit(1)).alias("viagens"),
        F.sum("num_contentores").cast("bigint").alias("contentores"),
        F.sum("peso_total_contentores_kg").cast("decimal(32,3)").alias("peso"),
        F.sum("receita_taxas_eur").cast("decimal(32,2)").alias("receita"),
    )


def late_recorded_voyages(src: SourceTables, days: int = 30) -> DataFrame:
    """Voyages departing more than ``days`` before the latest earlier-recorded departure."""
    v = src.viagem.where(F.col("datapartida").isNotNull()).select("idviagem", "datapartida")
    with_prev = max_before(v, "idviagem", "datapartida", "partida_maxima_anterior")
    gap = micros_between("datapartida", "partida_maxima_anterior")
    late = with_prev.where(gap > F.lit(days * 24 * 3600 * 1_000_000))
    return late.select(
        "idviagem",
        "datapartida",
        "partida_maxima_anterior",
        F.floor(gap / F.lit(24 * 3600 * 1_000_000)).cast("int").alias("atraso_dias"),
    )


def approx_distinct_skippers_per_origin(src: SourceTables, rsd: float = 0.01) -> DataFrame:
    """Voyages and approximate distinct skippers per origin (HyperLogLog++)."""
    v = src.viagem.where(F.col("localizacao_idlocalizacao").isNotNull())
    return v.groupBy("localizacao_idlocalizacao").agg(
        F.count(F.lit(1)).alias("viagens"), F.approx_count_distinct("condutor_idcondutor", rsd).alias("condutores_aprox")
    )


def approx_distinct_containers(src: SourceTables, bits: int = 12) -> DataFrame:
    """Rows and approximate distinct containers per voyage.

    The sketch of a voyage grows with its containers up to 2**bits registers,
    so the many small voyages cost little and the busiest one a fixed size.
    """
    return src.contentores.groupBy("viagem_idviagem").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("idcontentor", bits)).alias("contentores_aprox"), F.count(F.lit(1)).alias("linhas")
    )
