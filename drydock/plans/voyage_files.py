"""The two flat files of the voyage warehouse: scan, stage and validate.

Both files are read as text bound by header name (a missing field is ''),
with their file position ``linha``.  The voyage file's first line per voyage
id is the one a load keeps; the conditions file's last line per id wins.
Parsing is strict (see ``drydock.functions.parsing``) and every failure is
reported as (line, field, text) so that a load can stop before writing or a
quarantine report can list them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drydock.functions.parsing import parse_date_dmy, parse_decimal, parse_int
from drydock.functions.text import map_sea_state, normalize_code
from drydock.operators.facts import by_key, only_new
from drydock.operators.ordering import keep_first, keep_last
from drydock.schema import CONDITIONS_FILE_FIELDS, VOYAGE_FILE_FIELDS
from drydock.sources.tables import read_table, text_fields

INT_FIELDS = ("idviagem", "numerocontentores", "capacidadeteu", "idadecondutor")
DECIMAL_FIELDS = ("taxa", "peso")
DATE_FIELDS = ("datapartida", "datachegada")
# Fields in the order a quarantine report lists them.
CHECKED_FIELDS = ("idviagem", "datapartida", "datachegada", "taxa", "numerocontentores", "peso", "capacidadeteu",
                  "idadecondutor")

STAGED_VOYAGE_COLUMNS = (
    "linha",
    "idviagem",
    "datapartida",
    "datachegada",
    "taxa",
    "numerocontentores",
    "peso",
    "capacidadeteu",
    "nomebarco",
    "tipobarco",
    "nomecondutor",
    "idadecondutor",
    "certificacao",
    "sexo",
    "cidade_origem",
    "pais_origem",
)


def voyage_lines(raw: DataFrame) -> DataFrame:
    """The voyage file as the loads receive it: linha + 15 text fields."""
    return text_fields(raw, "linha", VOYAGE_FILE_FIELDS)


def condition_lines(raw: DataFrame) -> DataFrame:
    """The conditions file as the enrichment receives it."""
    return text_fields(raw, "linha", CONDITIONS_FILE_FIELDS)


def scan_voyage_file(spark: SparkSession, folder: str) -> DataFrame:
    return voyage_lines(read_table(spark, folder, "viagens_csv"))


def scan_conditions_file(spark: SparkSession, folder: str) -> DataFrame:
    return condition_lines(read_table(spark, folder, "condicoes_csv"))


def parsed_voyage_field(name: str) -> Column:
    if name == "idviagem":
        return parse_int(name, T.LongType())
    if name in INT_FIELDS:
        return parse_int(name, T.IntegerType())
    if name in DECIMAL_FIELDS:
        return parse_decimal(name)
    if name in DATE_FIELDS:
        return parse_date_dmy(name)
    if name == "sexo":
        return normalize_code(name)
    return F.col(name)


def with_voyage_id(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_id", parse_int("idviagem", T.LongType()))


def first_lines(lines: DataFrame, loaded_ids: DataFrame | None = None) -> DataFrame:
    """``_id`` and ``linha`` of the first line of each id not yet loaded, and of the first whose id is no integer.

    ``lines`` must carry ``_id`` (see :func:`with_voyage_id`).  Loaded ids
    are left out here, while a line is no more than two numbers.
    """
    first = keep_first(lines.select("_id", "linha"), ["_id"], "linha")
    return first if loaded_ids is None else only_new(first, loaded_ids, "_id", "idviagem")


def lines_to_load(lines: DataFrame, loaded_ids: DataFrame | None = None) -> DataFrame:
    """Lines a load applies: first line of each integer id, id not yet loaded.

    ``lines`` must carry ``_id`` (see :func:`with_voyage_id`).  Only the id
    is parsed here; nothing else on a skipped line is looked at.
    """
    return lines.join(by_key(first_lines(lines, loaded_ids)), ["_id", "linha"], "left_semi")


def parse_voyage_lines(kept: DataFrame) -> DataFrame:
    """Typed rows of kept lines; a field that fails to parse is NULL."""
    return kept.select(*[parsed_voyage_field(c).alias(c) if c != "linha" else F.col(c) for c in STAGED_VOYAGE_COLUMNS])


def unparsed_lines(typed: DataFrame) -> Column:
    """How many of the ``typed`` lines have a checked field that failed to parse."""
    return F.count_if(reduce(Column.__or__, [F.col(f).isNull() for f in CHECKED_FIELDS]))


def field_failures(lines: DataFrame, fields: tuple[str, ...] = CHECKED_FIELDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """(linha, idviagem_texto, campo, valor, *keep) per field of ``lines`` that fails, found in one scan."""
    failed = [F.when(parsed_voyage_field(f).isNull(), F.struct(F.lit(f).alias("campo"), F.col(f).alias("valor")))
              for f in fields]
    return lines.select(
        "linha", F.col("idviagem").alias("idviagem_texto"), *keep, F.explode(F.array_compact(F.array(*failed))).alias("_f")
    ).select("linha", "idviagem_texto", "_f.campo", "_f.valor", *keep)


def stage_voyages(lines: DataFrame, loaded_ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(typed rows to load, their parse failures) for a voyage-file load."""
    kept = lines_to_load(with_voyage_id(lines), loaded_ids)
    return parse_voyage_lines(kept), field_failures(kept)


def unparsed_ids(lines: DataFrame) -> DataFrame:
    """Lines whose voyage id is not an integer: a load cannot place them."""
    return with_voyage_id(lines).where(F.col("_id").isNull()).select(
        "linha", F.col("idviagem").alias("idviagem_texto"), F.lit("idviagem").alias("campo"),
        F.col("idviagem").alias("valor"),
    )


def voyage_file_quarantine(lines: DataFrame) -> DataFrame:
    """Every malformed field of every line, marking lines a load would skip.

    ``repetida`` is true when the line's id already appeared on an earlier
    line, false otherwise, NULL when the id itself does not parse.
    """
    with_id = with_voyage_id(lines)
    first = keep_first(with_id.select("_id", "linha").where(F.col("_id").isNotNull()), ["_id"], "linha")
    flagged = with_id.join(first.select("_id", F.col("linha").alias("_first")), "_id", "left").withColumn(
        "repetida", F.when(F.col("_id").isNotNull(), F.col("linha") != F.col("_first"))
    )
    return field_failures(flagged, keep=("repetida",))


# -- conditions file ------------------------------------------------------

def parsed_conditions(lines: DataFrame) -> DataFrame:
    return lines.select(
        "linha",
        "id_viagem",
        "estado_mar",
        "distancia_km",
        parse_int("id_viagem", T.LongType()).alias("_id"),
        parse_decimal("distancia_km").alias("_dist"),
        map_sea_state("estado_mar").alias("_estado"),
    )


def condition_failures(lines: DataFrame, include_labels: bool = True) -> DataFrame:
    """(linha, problema, campo_texto): bad ids and distances, unknown labels."""
    p = parsed_conditions(lines)
    checks = [("id", "_id", "id_viagem"), ("distancia", "_dist", "distancia_km")]
    if include_labels:
        checks.append(("estado", "_estado", "estado_mar"))
    failed = [F.when(F.col(parsed).isNull(), F.struct(F.lit(problem).alias("problema"), F.col(text).alias("campo_texto")))
              for problem, parsed, text in checks]
    return p.select("linha", F.explode(F.array_compact(F.array(*failed))).alias("_f")).select("linha", "_f.*")


def winning_conditions(lines: DataFrame) -> DataFrame:
    """One row per voyage id: the last line's sea-state code and distance.

    Columns id_viagem, linha (the winning line), linhas (lines with the id),
    estado_mar, distancia_km rounded half-up to one decimal.
    """
    p = parsed_conditions(lines).where(F.col("_id").isNotNull())
    last = keep_last(p.select("_id", "linha", "_estado", "_dist"), ["_id"], "linha", count_as="linhas")
    return last.select(
        F.col("_id").alias("id_viagem"),
        "linha",
        "linhas",
        F.col("_estado").cast("int").alias("estado_mar"),
        F.col("_dist").alias("_dist_exact"),
    ).withColumn("distancia_km", F.col("_dist_exact").try_cast(T.DecimalType(10, 1)))
