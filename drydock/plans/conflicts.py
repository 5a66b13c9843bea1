"""Voyages that both the operational source and the voyage file hold, compared field by field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drydock.functions.measures import convert_currency
from drydock.functions.text import match_text
from drydock.operators.ordering import keep_first
from drydock.plans.extract import extract_voyages
from drydock.plans.voyage_files import parse_voyage_lines, voyage_lines, with_voyage_id
from drydock.sources.tables import SourceTables


def voyage_source_conflicts(src: SourceTables, voyage_file: DataFrame) -> DataFrame:
    """One row per extracted voyage that the file also has, with the names of the fields that differ.

    The load that comes first decides what the warehouse keeps, which hides
    what the other source says.  Of several lines with the id the first
    counts.  Text compares lower-cased without trailing blanks.  A field that is
    missing on either side, or unreadable in the file, differs.
    """
    lines = with_voyage_id(voyage_lines(voyage_file)).where("_id IS NOT NULL")
    first = parse_voyage_lines(keep_first(lines, ["_id"], "linha"))
    file = first.withColumns({
        "receita": convert_currency("taxa").try_cast("decimal(22,2)"), "peso": F.col("peso").try_cast("decimal(22,3)"),
    })
    both = extract_voyages(src).select("idviagem", F.struct("*").alias("o")).join(file.select("idviagem", F.struct("*").alias("f")), "idviagem")

    def text(source: str, line: str) -> Column:
        return match_text(F.col(f"o.{source}")) == match_text(F.col(f"f.{line}"))

    def value(source: str, line: str) -> Column:
        return F.col(f"o.{source}") == F.col(f"f.{line}")

    agree = {
        "partida": F.to_date("o.datapartida") == F.col("f.datapartida"),
        "chegada": F.to_date("o.datachegada") == F.col("f.datachegada"),
        "receita": value("receita_taxas_eur", "receita"),
        "contentores": value("num_contentores", "numerocontentores"),
        "peso": value("peso_total_contentores_kg", "peso"),
        "barco": text("nomebarco", "nomebarco") & text("tipobarco", "tipobarco") & value("capacidadeteu", "capacidadeteu"),
        "condutor": text("nomecondutor", "nomecondutor") & value("idadecondutor", "idadecondutor") & text("certificacao", "certificacao"),
        "origem": text("cidade_origem", "cidade_origem") & text("pais_origem", "pais_origem"),
    }
    differ = F.array_compact(F.array(*[F.when(~F.coalesce(same, F.lit(False)), F.lit(name)) for name, same in agree.items()]))
    return both.select(
        "idviagem", "f.linha", differ.alias("diferencas"), F.col("o.receita_taxas_eur").alias("receita_origem"),
        F.col("f.receita").alias("receita_ficheiro"), F.col("o.peso_total_contentores_kg").alias("peso_origem"),
        F.col("f.peso").alias("peso_ficheiro"),
    )
