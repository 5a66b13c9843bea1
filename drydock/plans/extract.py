"""The operational extract: completed voyages into the home port.

This is the one substantial query of the voyage warehouse, the source of the
operational load.  A voyage qualifies when its status (lower-cased, trailing
blanks removed) is 'concluida' and its destination city, treated the same
way, is the home port.  Its origin, destination, vessel, the vessel's company
and its skipper must exist (inner joins).  Containers and fees attach by
outer join, totalled per voyage.

Plan shape, and why:

* Status and destination filters come first; the destination side is the
  handful of locations spelling the port, which the planner broadcasts.
* Only children of wanted voyages (completed, into the port, not loaded yet)
  are totalled: a semi join drops the others right after their scan.
* Children are aggregated per voyage *before* joining.  Joining both child
  tables to the voyage and then summing multiplies each total by the other
  child's row count; aggregating first avoids that and keeps one busy voyage
  (a tenth of all container rows) from landing in a single join task.  The
  totals are computed in two levels, on (voyage, container) or (voyage,
  amount) and then on voyage, so the busy voyage is spread over many tasks.
* ``fanout=True`` reproduces the inflated totals of the double join exactly
  (total x the other child's row count, at least 1) without running it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drydock.functions.measures import duration_hours
from drydock.functions.text import COMPLETED_STATUS, HOME_PORT, match_text
from drydock.operators.facts import distinct_count_and_sum
from drydock.sources.tables import SourceTables, read_sources

EXTRACT_COLUMNS: tuple[str, ...] = (
    "idviagem",
    "datapartida",
    "datachegada",
    "id_origem",
    "cidade_origem",
    "pais_origem",
    "id_destino",
    "cidade_destino",
    "pais_destino",
    "idbarco",
    "nomebarco",
    "tamanhobarco",
    "paisbarco",
    "tipobarco",
    "capacidadeteu",
    "nomeempresabarco",
    "idcondutor",
    "nomecondutor",
    "idadecondutor",
    "certificacao",
    "num_contentores",
    "peso_total_contentores_kg",
    "receita_taxas_eur",
    "duracao_viagem_horas",
)


def completed(viagem: DataFrame, status: str = COMPLETED_STATUS) -> DataFrame:
    return viagem.where(match_text("status") == F.lit(status))


def places(localizacao: DataFrame, role: str) -> DataFrame:
    """The location table under one role: id_<role>, cidade_<role>, pais_<role>."""
    return localizacao.select(
        F.col("idlocalizacao").alias(f"id_{role}"),
        F.col("cidade").alias(f"cidade_{role}"),
        F.col("pais").alias(f"pais_{role}"),
    )


def vessels_with_company(barco: DataFrame, empresabarco: DataFrame) -> DataFrame:
    """Flatten vessel -> company; a vessel without an existing company drops."""
    return barco.join(
        empresabarco, barco.empresabarco_idempresabarco == empresabarco.idempresabarco, "inner"
    ).select(
        "idbarco", "nomebarco", "tamanhobarco", "paisbarco", "tipobarco", "capacidadeteu", "nomeempresabarco"
    )


def qualified_voyages(src: SourceTables, status: str = COMPLETED_STATUS, port: str | None = HOME_PORT) -> DataFrame:
    """Completed voyages with all five references resolved.

    ``port=None`` admits every destination (used by the per-destination
    traffic report); otherwise only destinations whose city matches ``port``.
    """
    dest = places(src.localizacao, "destino")
    if port is not None:
        dest = dest.where(match_text("cidade_destino") == F.lit(port))
    v = completed(src.viagem, status)
    v = v.join(dest, v.localizacao_idlocalizacao1 == dest.id_destino, "inner")
    orig = places(src.localizacao, "origem")
    v = v.join(orig, v.localizacao_idlocalizacao == orig.id_origem, "inner")
    vessels = vessels_with_company(src.barco, src.empresabarco)
    v = v.join(vessels, v.barco_idbarco == vessels.idbarco, "inner")
    skippers = src.condutor.select("idcondutor", "nomecondutor", "idadecondutor", "certificacao")
    return v.join(skippers, v.condutor_idcondutor == skippers.idcondutor, "inner")


def bound_for_port(src: SourceTables, status: str = COMPLETED_STATUS, port: str = HOME_PORT) -> DataFrame:
    """Completed voyages whose existing destination's city matches the port."""
    dest = src.localizacao.where(match_text("cidade") == F.lit(port)).select(F.col("idlocalizacao").alias("_dest"))
    v = completed(src.viagem, status)
    return v.join(dest, v.localizacao_idlocalizacao1 == dest._dest, "left_semi")


def children_of(wanted: DataFrame, rows: DataFrame, spread: str) -> DataFrame:
    """The ``rows`` (containers or fees) of the ``wanted`` voyages.

    They are dealt by voyage and ``spread``.  Without that, the totals would
    reuse the join's partitions, and with them the one that holds the busiest
    voyage, which adaptive execution may then no longer split.
    """
    ids = wanted.select(F.col("idviagem").alias("viagem_idviagem"))
    return rows.join(ids, "viagem_idviagem", "left_semi").repartition("viagem_idviagem", spread)


def container_totals(contentores: DataFrame) -> DataFrame:
    """Per voyage: distinct containers, container rows and total weight."""
    t = distinct_count_and_sum(contentores, "viagem_idviagem", "idcontentor", "pesocontentor", "_container_rows")
    return t.select(
        F.col("viagem_idviagem").alias("_c_voyage"),
        F.col("_distinct").alias("_containers"),
        "_container_rows",
        F.col("_sum").alias("_weight"),
    )


def fee_totals(taxas: DataFrame) -> DataFrame:
    """Per voyage: fee rows and total fees."""
    t = distinct_count_and_sum(taxas, "viagem_idviagem", "valor", "valor", "_fee_rows")
    return t.select(F.col("viagem_idviagem").alias("_f_voyage"), "_fee_rows", F.col("_sum").alias("_fees"))


def with_child_totals(voyages: DataFrame, src: SourceTables, fanout: bool = False,
                      wanted: DataFrame | None = None) -> DataFrame:
    """Attach container count, weight and fee totals (0 when none).

    ``wanted`` names the voyages whose children are totalled.  It must hold
    all of ``voyages`` but may hold more, where that is cheaper to compute.
    """
    wanted = voyages if wanted is None else wanted
    c = container_totals(children_of(wanted, src.contentores, "idcontentor"))
    f = fee_totals(children_of(wanted, src.taxas, "valor"))
    j = voyages.join(c, voyages.idviagem == c._c_voyage, "left").join(f, voyages.idviagem == f._f_voyage, "left")
    weight = F.coalesce(F.col("_weight"), F.lit(0))
    fees = F.coalesce(F.col("_fees"), F.lit(0))
    if fanout:
        weight = (weight * F.greatest(F.coalesce(F.col("_fee_rows"), F.lit(0)), F.lit(1))).cast("decimal(38,3)")
        fees = (fees * F.greatest(F.coalesce(F.col("_container_rows"), F.lit(0)), F.lit(1))).cast("decimal(38,2)")
    else:
        weight = weight.cast("decimal(22,3)")
        fees = fees.cast("decimal(22,2)")
    return j.withColumns(
        {
            "num_contentores": F.coalesce(F.col("_containers"), F.lit(0)).cast("bigint"),
            "peso_total_contentores_kg": weight,
            "receita_taxas_eur": fees,
        }
    )


def extract_voyages(
    src: SourceTables,
    fanout: bool = False,
    status: str = COMPLETED_STATUS,
    port: str = HOME_PORT,
) -> DataFrame:
    """The 24-column extract, one row per qualifying voyage."""
    return extract_rows(
        with_child_totals(qualified_voyages(src, status, port), src, fanout, bound_for_port(src, status, port))
    )


def extract_rows(voyages: DataFrame) -> DataFrame:
    """The extract's columns of qualified voyages with their totals."""
    hours = duration_hours("datapartida", "datachegada").cast("bigint")
    return voyages.withColumn("duracao_viagem_horas", hours).select(*EXTRACT_COLUMNS)


def extract_voyages_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The extract over the operational tables stored in ``folder``."""
    return extract_voyages(read_sources(spark, folder))


def extract_voyages_fanout_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The extract with the double-join inflated totals, over ``folder``."""
    return extract_voyages(read_sources(spark, folder), fanout=True)
