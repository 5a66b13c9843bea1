"""Typed readers for the operational tables and the text-held flat files.

Each table is read with its declared schema, so a column of an unexpected
type fails the read instead of flowing on.  Only the columns a plan uses
reach the scan (Catalyst prunes the rest) and filters on them are pushed
into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drydock.operators.facts import by_key
from drydock.schema import FILE_SCHEMAS, SOURCE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    schema = SOURCE_SCHEMAS.get(LATER_ROWS_OF.get(name, name)) or FILE_SCHEMAS.get(name)
    if schema is None:
        raise KeyError(f"no declared schema for table {name!r}")
    df = spark.read.schema(schema).parquet(table_path(folder, name))
    return df.select(*schema.fieldNames())


@dataclass(frozen=True)
class SourceTables:
    """The seven tables of the operational voyage database."""

    viagem: DataFrame
    localizacao: DataFrame
    barco: DataFrame
    empresabarco: DataFrame
    condutor: DataFrame
    contentores: DataFrame
    taxas: DataFrame


# Tables of rows that the operational database gained later, and the table each adds to.
LATER_ROWS_OF = {
    "viagem_novas": "viagem",
    "barco_novos": "barco",
    "condutor_novos": "condutor",
    "contentores_novos": "contentores",
    "taxas_novas": "taxas",
}

SOURCE_TABLE_NAMES = ("viagem", "localizacao", "barco", "empresabarco", "condutor", "contentores", "taxas")


def read_sources(spark: SparkSession, folder: str) -> SourceTables:
    return SourceTables(**{name: read_table(spark, folder, name) for name in SOURCE_TABLE_NAMES})


def lay_over(old: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """``old`` with the rows of ``later``, each of which replaces the old row of the same ``key``."""
    return old.join(by_key(later.select(key)), key, "left_anti").select(*old.columns).unionByName(later)


def read_grown_sources(spark: SparkSession, folder: str) -> SourceTables:
    """The operational tables after the later rows arrived.

    A voyage, vessel or skipper that was entered again has its newer state;
    container and fee rows have no key of their own and all count.
    """
    later = {table: read_table(spark, folder, name) for name, table in LATER_ROWS_OF.items()}
    old = read_sources(spark, folder)
    return replace(
        old,
        viagem=lay_over(old.viagem, later["viagem"], "idviagem"),
        barco=lay_over(old.barco, later["barco"], "idbarco"),
        condutor=lay_over(old.condutor, later["condutor"], "idcondutor"),
        contentores=old.contentores.unionByName(later["contentores"]),
        taxas=old.taxas.unionByName(later["taxas"]),
    )


def table_version(spark: SparkSession, folder: str, names: tuple[str, ...]) -> tuple:
    """A value that changes when a file of these tables does: from all files' names, sizes and times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [table_path(folder, name) for name in names]
    )
    marks = F.xxhash64("path", "length", "modificationTime")
    return tuple(files.agg(F.count(F.lit(1)), F.bit_xor(marks)).first())


def text_fields(df: DataFrame, position: str, fields: tuple[str, ...]) -> DataFrame:
    """Keep ``position`` and ``fields`` as text, a missing field read as ''.

    A delimited reader yields '' for an empty field and a short line lacks
    its last fields; both arrive here as '' so that parsing and matching see
    exactly what the file held.
    """
    return df.select(
        F.col(position).cast("bigint").alias(position),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in fields],
    )
