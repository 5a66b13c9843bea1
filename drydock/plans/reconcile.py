"""Facts that the operational source has overtaken: find them, and bring them back in line.

The operational load never touches a fact again once it is written.  Fees and
containers that arrive late, and voyages that are entered anew, therefore
leave facts behind their source.  ``facts_behind_source`` lists those facts
with the columns that differ; ``refresh_changed_facts`` is the corrective load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drydock.operators.facts import update_matched
from drydock.operators.integrity import broken_values
from drydock.plans.extract import extract_voyages
from drydock.plans.loads import check_before_write, fact_values, replace_facts, rows_of_extract
from drydock.schema import D_DATE, FACT
from drydock.sources.tables import SourceTables
from drydock.sources.warehouse import Warehouse

# The fact columns that the operational load fills; sea conditions come from elsewhere.
LOADED_COLUMNS = (
    "d_barco_idbarco", "d_condutor_idcondutor", "d_localizacao_idlocalizacao", "d_tempo_partida", "d_tempo_chegada",
    "receita_taxas_eur", "num_contentores", "peso_total_contentores_kg", "teu_total", "duracao_viagem_horas",
)


def facts_behind_source(wh: Warehouse, src: SourceTables) -> DataFrame:
    """One row per fact of ``wh`` that differs from what its source now says.

    ``situacao`` is 'ausente' if the voyage is no longer extracted, else
    'alterada'; ``colunas`` names the fact columns that differ, in table order
    (none for 'ausente').  Dates compare by calendar date, whatever their keys.
    A current date that is missing, or a total too large for its column, is a
    difference like any other.  ``wh`` holds operational facts only: a fact
    that another load wrote has no voyage here and counts as 'ausente'.
    """
    return _compare(wh, extract_voyages(src)).select(
        "idviagem",
        F.when(F.col("atual").isNull(), "ausente").otherwise("alterada").alias("situacao"),
        "colunas",
        F.col("guardado.receita_taxas_eur").alias("receita_guardada"),
        F.col("atual.receita_taxas_eur").alias("receita_atual"),
        F.col("guardado.peso_total_contentores_kg").alias("peso_guardado"),
        F.col("atual.peso_total_contentores_kg").alias("peso_atual"),
    )


def _compare(wh: Warehouse, extracted: DataFrame) -> DataFrame:
    """(idviagem, guardado, atual, colunas) of each fact that differs; ``atual`` is NULL if its voyage is gone."""
    current = extracted.withColumns({"_dep": F.to_date("datapartida"), "_arr": F.to_date("datachegada")}).select(
        *fact_values("_dep", "_arr")
    )
    joined = dated_facts(wh).select("idviagem", F.struct(*LOADED_COLUMNS).alias("guardado")).join(
        current.select("idviagem", F.struct(*LOADED_COLUMNS).alias("atual")), "idviagem", "left"
    )
    differs = [F.when(~F.col(f"guardado.{c}").eqNullSafe(F.col(f"atual.{c}")), F.lit(c)) for c in LOADED_COLUMNS]
    names = F.when(F.col("atual").isNotNull(), F.array_compact(F.array(*differs))).otherwise(
        F.array().cast("array<string>")
    )
    return joined.withColumn("colunas", names).where(F.col("atual").isNull() | (F.size("colunas") > 0))


def dated_facts(wh: Warehouse) -> DataFrame:
    """Facts with calendar dates in place of date keys.

    The date dimension has one row per calendar day, so it is broadcast.
    """
    days = wh.read(D_DATE)
    out = wh.fact
    for column in ("d_tempo_partida", "d_tempo_chegada"):
        day = F.broadcast(days.select(F.col("idtempo").alias(column), F.col("datacompleta").alias("_day")))
        out = out.join(day, column, "left").withColumn(column, F.col("_day")).drop("_day")
    return out.select(*wh.fact.columns)


def refresh_changed_facts(wh: Warehouse, src: SourceTables, label: str = "refresh") -> Warehouse:
    """Give every fact the values that its voyage has in the source now.

    Facts whose voyage is no longer extracted go.  Facts whose current dates
    are missing, or whose current values do not fit their columns, keep all
    they have and are listed in the side table 'quarentena'.  Sea state and
    distance always stay, existing members never change, and no fact is added.
    Members and dates that changed facts lack are committed first.  The side
    table 'revisoes' counts facts changed, removed and kept.
    """
    extracted = wh.stage(extract_voyages(src), "current")
    now = _compare(wh, extracted).select("idviagem", F.col("atual").isNull().alias("ausente"), "atual.*")
    dates = ("d_tempo_partida", "d_tempo_chegada")
    reasons = F.when(~F.col("ausente"), broken_values(now.drop(*dates), FACT, required=dates)).alias("motivos")
    behind = wh.stage(now.select("idviagem", "ausente", reasons), "behind")
    storable, kept = F.size("motivos") == 0, F.size("motivos") > 0
    changed = wh.stage(extracted.join(behind.where(storable).select("idviagem"), "idviagem", "left_semi"), "changed")
    counts = behind.agg(F.count_if(storable).alias("alteradas"), F.count_if("ausente").alias("removidas"),
                        F.count_if(kept).alias("mantidas"))
    n = counts.first()
    if not n.alteradas and not n.removidas:
        return wh
    facts, members = rows_of_extract(wh, changed)
    facts = wh.stage(facts, "facts")
    check_before_write(wh, facts, members, updates=True)
    wh = wh.commit(appends=members, label=label)
    remaining = wh.fact.join(behind.where("ausente").select("idviagem"), "idviagem", "left_anti")
    updated = update_matched(remaining, facts, "idviagem", list(LOADED_COLUMNS))
    quarantine = behind.where(kept).select("idviagem", F.explode("motivos").alias("_m")).select("idviagem", "_m.*")
    return replace_facts(wh, updated, label, {"revisoes": counts, "quarentena": quarantine})
