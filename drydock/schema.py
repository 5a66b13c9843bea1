"""Declared schemas of the source tables, the flat files and the warehouse.

Nothing is inferred: every reader binds columns by name to these types, and
every writer conforms its rows to them first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
TS = T.TimestampNTZType()
DATE = T.DateType()


def dec(precision: int, scale: int) -> T.DecimalType:
    return T.DecimalType(precision, scale)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Operational source tables, as the voyage extract reads them.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "localizacao": struct(("idlocalizacao", LONG), ("cidade", STR), ("pais", STR)),
    "empresabarco": struct(("idempresabarco", LONG), ("nomeempresabarco", STR)),
    "barco": struct(
        ("idbarco", LONG),
        ("nomebarco", STR),
        ("tipobarco", STR),
        ("tamanhobarco", dec(10, 2)),
        ("paisbarco", STR),
        ("capacidadeteu", INT),
        ("empresabarco_idempresabarco", LONG),
    ),
    "condutor": struct(
        ("idcondutor", LONG),
        ("nomecondutor", STR),
        ("idadecondutor", INT),
        ("certificacao", STR),
    ),
    "viagem": struct(
        ("idviagem", LONG),
        ("datapartida", TS),
        ("datachegada", TS),
        ("status", STR),
        ("localizacao_idlocalizacao", LONG),
        ("localizacao_idlocalizacao1", LONG),
        ("barco_idbarco", LONG),
        ("condutor_idcondutor", LONG),
    ),
    "contentores": struct(
        ("idcontentor", LONG), ("viagem_idviagem", LONG), ("pesocontentor", dec(12, 3))
    ),
    "taxas": struct(("viagem_idviagem", LONG), ("valor", dec(12, 2))),
}

# Text fields of the voyage file, in header order.
VOYAGE_FILE_FIELDS: tuple[str, ...] = (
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

# Text fields of the sea-conditions file.
CONDITIONS_FILE_FIELDS: tuple[str, ...] = ("id_viagem", "estado_mar", "distancia_km")

# Flat files held as text tables: a file position plus every field as text.
FILE_SCHEMAS: dict[str, T.StructType] = {
    "viagens_csv": struct(("linha", LONG), *[(c, STR) for c in VOYAGE_FILE_FIELDS]),
    "condicoes_csv": struct(("linha", LONG), *[(c, STR) for c in CONDITIONS_FILE_FIELDS]),
}

FACT = "f_viagem"
D_VESSEL = "d_barco"
D_SKIPPER = "d_condutor"
D_LOCATION = "d_localizacao"
D_DATE = "d_tempo"

# The five warehouse tables; the first column of each is its primary key.
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    FACT: struct(
        ("idviagem", LONG),
        ("d_barco_idbarco", LONG),
        ("d_condutor_idcondutor", LONG),
        ("d_localizacao_idlocalizacao", LONG),
        ("d_tempo_partida", INT),
        ("d_tempo_chegada", INT),
        ("receita_taxas_eur", dec(12, 2)),
        ("num_contentores", INT),
        ("peso_total_contentores_kg", dec(12, 3)),
        ("teu_total", INT),
        ("duracao_viagem_horas", dec(10, 2)),
        ("estado_mar", INT),
        ("distancia_km", dec(10, 1)),
    ),
    D_VESSEL: struct(
        ("idbarco", LONG),
        ("nome", STR),
        ("tipo", STR),
        ("tamanho", dec(10, 2)),
        ("pais", STR),
        ("capacidadeteu", INT),
        ("nomeempresa", STR),
    ),
    D_SKIPPER: struct(
        ("idcondutor", LONG),
        ("nome", STR),
        ("sexo", STR),
        ("idade", INT),
        ("certificacao", STR),
    ),
    D_LOCATION: struct(("idlocalizacao", LONG), ("cidade", STR), ("pais", STR)),
    D_DATE: struct(
        ("idtempo", INT),
        ("datacompleta", DATE),
        ("dia", INT),
        ("mes", INT),
        ("ano", INT),
        ("trimestre", INT),
        ("semestre", INT),
    ),
}

WAREHOUSE_TABLES: tuple[str, ...] = (FACT, D_VESSEL, D_SKIPPER, D_LOCATION, D_DATE)
DIMENSION_TABLES: tuple[str, ...] = (D_VESSEL, D_SKIPPER, D_LOCATION, D_DATE)


def primary_key(table: str) -> str:
    return WAREHOUSE_SCHEMAS[table].fieldNames()[0]


# Declared maximum text lengths of warehouse columns (characters).
TEXT_LIMITS: dict[str, dict[str, int]] = {
    D_VESSEL: {"nome": 512, "tipo": 512, "pais": 512, "nomeempresa": 512},
    D_SKIPPER: {"nome": 512, "certificacao": 512, "sexo": 255},
    D_LOCATION: {"cidade": 512, "pais": 512},
}

# Foreign keys of the fact table: column -> (dimension, dimension key).
FOREIGN_KEYS: dict[str, tuple[str, str]] = {
    "d_barco_idbarco": (D_VESSEL, "idbarco"),
    "d_condutor_idcondutor": (D_SKIPPER, "idcondutor"),
    "d_localizacao_idlocalizacao": (D_LOCATION, "idlocalizacao"),
    "d_tempo_partida": (D_DATE, "idtempo"),
    "d_tempo_chegada": (D_DATE, "idtempo"),
}


@dataclass(frozen=True)
class DimensionSpec:
    """How a dimension is keyed and matched.

    ``natural_key`` lists the attributes that identify a member when rows
    arrive without a source id; ``text_key`` marks which of them are text and
    so are matched case-insensitively with trailing blanks ignored.
    """

    table: str
    key: str
    natural_key: tuple[str, ...]
    text_key: tuple[str, ...]

    @property
    def attributes(self) -> tuple[str, ...]:
        return tuple(WAREHOUSE_SCHEMAS[self.table].fieldNames()[1:])


VESSEL_SPEC = DimensionSpec(D_VESSEL, "idbarco", ("nome", "tipo", "capacidadeteu"), ("nome", "tipo"))
SKIPPER_SPEC = DimensionSpec(
    D_SKIPPER, "idcondutor", ("nome", "idade", "certificacao"), ("nome", "certificacao")
)
LOCATION_SPEC = DimensionSpec(D_LOCATION, "idlocalizacao", ("cidade", "pais"), ("cidade", "pais"))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, cast to the declared types.

    Decimal casts round half-up to the declared scale; under ANSI mode a value
    that does not fit raises instead of wrapping.  Callers that must fail
    before writing validate with :func:`drydock.functions.measures.fits`.
    """
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table that Spark knows to be empty, so joins with it cost nothing."""
    return spark.range(0).select(*[typed_null(f.dataType).alias(f.name) for f in schema.fields]).where(F.lit(False))


def typed_null(dtype: T.DataType) -> Column:
    return F.lit(None).cast(dtype)
