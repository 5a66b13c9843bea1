"""Quality reports over warehouse snapshots: keys, members and loaded lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drydock.functions.text import match_text
from drydock.operators.dimensions import key_names, normalised_key
from drydock.operators.integrity import domain_report, foreign_key_report, not_null_report, primary_key_report, union_all
from drydock.plans.loads import plan_operational, plan_voyage_file
from drydock.plans.voyage_files import lines_to_load, voyage_lines, with_voyage_id
from drydock.schema import (
    D_DATE,
    D_LOCATION,
    D_SKIPPER,
    D_VESSEL,
    DIMENSION_TABLES,
    FACT,
    LOCATION_SPEC,
    SKIPPER_SPEC,
    VESSEL_SPEC,
    WAREHOUSE_SCHEMAS,
    WAREHOUSE_TABLES,
)
from drydock.sources.tables import SourceTables
from drydock.sources.warehouse import Warehouse

DIMENSION_NAMES = (("barco", VESSEL_SPEC), ("condutor", SKIPPER_SPEC), ("localizacao", LOCATION_SPEC))


def check_primary_keys(wh: Warehouse) -> DataFrame:
    return primary_key_report({t: wh.read(t) for t in WAREHOUSE_TABLES})


def check_not_null(wh: Warehouse) -> DataFrame:
    return not_null_report(wh.fact)


def check_foreign_keys(wh: Warehouse) -> DataFrame:
    return foreign_key_report(wh.fact, {t: wh.read(t) for t in DIMENSION_TABLES})


def check_column_domains(empty: Warehouse, src: SourceTables, voyage_file: DataFrame) -> DataFrame:
    """Type violations in what the operational load and then the file load would write.

    Both loads are only planned.  The second is planned against a scratch copy
    of what the first would leave in ``empty``, where a value that does not
    fit its column is missing; keys always fit.
    """
    first = plan_operational(empty, src)
    left = {FACT: first.facts, **first.members}
    after = empty.commit(appends={t: _fitting(df, t) for t, df in left.items()})
    second = plan_voyage_file(after, voyage_file)
    return union_all([domain_report(left), domain_report({FACT: second.facts, **second.members})])


def _fitting(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in WAREHOUSE_SCHEMAS[table].fields])


def negative_duration_voyages(after_file: Warehouse, after_operational: Warehouse) -> DataFrame:
    """Facts whose arrival precedes departure, with the load that wrote them."""
    f = after_file.fact.where(F.col("duracao_viagem_horas") < 0)
    op = after_operational.fact.select(F.col("idviagem").alias("_op"))
    d = after_file.read(D_DATE)
    dp = F.broadcast(d.select(F.col("idtempo").alias("_pid"), F.col("datacompleta").alias("partida")))
    da = F.broadcast(d.select(F.col("idtempo").alias("_aid"), F.col("datacompleta").alias("chegada")))
    j = (
        f.join(op, f.idviagem == op._op, "left")
        .join(dp, f.d_tempo_partida == dp._pid, "left")
        .join(da, f.d_tempo_chegada == da._aid, "left")
    )
    return j.select(
        "idviagem",
        F.when(F.col("_op").isNotNull(), F.lit("operational")).otherwise(F.lit("csv")).alias("origem"),
        "partida",
        "chegada",
        "duracao_viagem_horas",
    )


def dim_natural_key_collisions(wh: Warehouse) -> DataFrame:
    """Members sharing a normalised natural key; the smallest id is the one matched."""
    frames = []
    for name, spec in DIMENSION_NAMES:
        names = key_names(spec)
        keyed = wh.read(spec.table).select(
            F.col(spec.key).alias("id"), *normalised_key(spec, {a: F.col(a) for a in spec.natural_key})
        ).where(F.expr(" AND ".join(f"{n} IS NOT NULL" for n in names)))
        groups = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("membros"), F.min("id").alias("_min")).where(
            F.col("membros") > 1
        )
        shared = keyed.join(groups, names, "inner")
        frames.append(
            shared.select(
                F.lit(name).alias("dimensao"),
                "id",
                F.concat_ws(" | ", *[F.col(n).cast("string") for n in names]).alias("chave"),
                "membros",
                (F.col("id") == F.col("_min")).alias("escolhido"),
            )
        )
    return union_all(frames)


def minted_members(after_file: Warehouse, after_operational: Warehouse, table: str, key: str) -> DataFrame:
    """Members the file load added (present after it, absent before)."""
    return after_file.read(table).join(after_operational.read(table).select(key), key, "left_anti")


def surrogate_key_overlap(after_file: Warehouse, after_operational: Warehouse, src: SourceTables) -> DataFrame:
    """Keys the file load minted that equal source ids of other rows."""
    cases = (
        ("barco", D_VESSEL, "idbarco", "nome", src.barco, "nomebarco"),
        ("condutor", D_SKIPPER, "idcondutor", "nome", src.condutor, "nomecondutor"),
        ("localizacao", D_LOCATION, "idlocalizacao", "cidade", src.localizacao, "cidade"),
    )
    frames = []
    for name, table, key, label_col, source, source_col in cases:
        minted = minted_members(after_file, after_operational, table, key).select(
            F.col(key).alias("id"), F.col(label_col).alias("nome_armazem")
        )
        origin = source.select(F.col(key).alias("id"), F.col(source_col).alias("nome_origem"))
        frames.append(minted.join(origin, "id", "inner").select(F.lit(name).alias("dimensao"), "id", "nome_armazem",
                                                                "nome_origem"))
    return union_all(frames)


def vessel_country_conflicts(after_file: Warehouse, after_operational: Warehouse, voyage_file: DataFrame) -> DataFrame:
    """File vessels whose loaded lines name several origin countries."""
    loaded = lines_to_load(with_voyage_id(voyage_lines(voyage_file)), after_operational.fact).select(
        F.col("_id").alias("idviagem"), "pais_origem"
    )
    f = after_file.fact.select("idviagem", "d_barco_idbarco")
    per = loaded.join(f, "idviagem", "inner").groupBy("d_barco_idbarco").agg(
        F.count_distinct("pais_origem").alias("paises"), F.count(F.lit(1)).alias("linhas")
    ).where(F.col("paises") > 1)
    v = after_file.read(D_VESSEL).select("idbarco", F.col("pais").alias("pais_guardado"))
    return per.join(v, per.d_barco_idbarco == v.idbarco, "left").select(
        F.col("d_barco_idbarco").alias("idbarco"), "paises", "linhas", "pais_guardado"
    )


def skipper_age_splits(wh: Warehouse) -> DataFrame:
    """Skippers split into several members by age in their natural key."""
    s = wh.read(D_SKIPPER).where(F.col("idade").isNotNull())
    groups = s.groupBy(match_text("nome").alias("nome"), match_text("certificacao").alias("certificacao")).agg(
        F.count(F.lit(1)).alias("membros"), F.sort_array(F.collect_set("idade")).alias("idades")
    )
    return groups.where(F.size("idades") > 1)
