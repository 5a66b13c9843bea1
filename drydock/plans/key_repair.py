"""Move members that the voyage file minted out of the way of source keys.

The file load numbers new members after the largest key there is.  The
operational database later hands out the same numbers, and a second
operational load then takes the file's member for its own.  The repair moves
the file's members to a key range of their own, the one they would have had
from the start with ``key_floor``, and gives the source's entities theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drydock.functions.impute import impute_sex
from drydock.operators.facts import by_key
from drydock.operators.integrity import union_all
from drydock.plans.extract import vessels_with_company
from drydock.plans.loads import replace_facts
from drydock.schema import D_LOCATION, D_SKIPPER, D_VESSEL, FACT, FOREIGN_KEYS, WAREHOUSE_SCHEMAS
from drydock.sources.tables import SourceTables
from drydock.sources.warehouse import Warehouse

# Fact column -> (dimension, its key) where the file load mints keys that a source also gives out.
SHARED_KEYS = {c: ref for c, ref in FOREIGN_KEYS.items() if ref[0] in (D_VESSEL, D_SKIPPER, D_LOCATION)}


def source_members(src: SourceTables) -> dict[str, DataFrame]:
    """Every vessel, skipper and location of the source as the dimension member it would be."""
    vessels = vessels_with_company(src.barco, src.empresabarco).select(
        "idbarco", F.col("nomebarco").alias("nome"), F.col("tipobarco").alias("tipo"),
        F.col("tamanhobarco").alias("tamanho"), F.col("paisbarco").alias("pais"), "capacidadeteu",
        F.col("nomeempresabarco").alias("nomeempresa"),
    )
    skippers = src.condutor.select(
        "idcondutor", F.col("nomecondutor").alias("nome"), impute_sex(F.col("idcondutor")).alias("sexo"),
        F.col("idadecondutor").alias("idade"), "certificacao",
    )
    return {D_VESSEL: vessels, D_SKIPPER: skippers, D_LOCATION: src.localizacao}


def repair_key_collisions(wh: Warehouse, before_file: Warehouse, after_file: Warehouse, src: SourceTables,
                          floor: int, label: str = "repair") -> Warehouse:
    """``wh`` with the members that one voyage-file load minted moved to keys from ``floor`` on.

    ``before_file`` and ``after_file`` are the snapshots around that load.  Its
    facts follow their members.  Facts of other loads that hold a moved key
    meant the source's entity; that gets a member under its own id, with the
    attributes that ``src`` has now.  Minted keys are consecutive, so each
    moves by the same distance and no mapping has to be joined to the facts.

    Dimensions and facts change in one commit.  A repaired warehouse is
    returned as it is.  The side table 'reparacoes' lists each wrong member
    (``tabela``, ``chave``) that a fact (``idviagem``) had, and each moved
    member with ``nova_chave`` and no fact.
    """
    moves = _moves(wh, before_file, after_file, floor)
    if not moves:
        return wh
    by_file = after_file.added_since(before_file, FACT).select("idviagem", F.lit(True).alias("_file"))
    facts = wh.fact.join(by_key(by_file), "idviagem", "left")
    moved, wrong = {}, []
    for column, (table, _) in SHARED_KEYS.items():
        if table not in moves:
            continue
        first, last, distance = moves[table]
        held = F.col(column).between(first, last)
        moved[column] = F.when(held & F.col("_file"), F.col(column) + distance).otherwise(F.col(column))
        wrong.append(F.when(held & F.col("_file").isNull(), F.struct(F.lit(table).alias("tabela"), F.col(column).alias("chave"))))
    misled = wh.stage(
        facts.select("idviagem", F.explode(F.array_compact(F.array(*wrong))).alias("_w")).select("idviagem", "_w.*"), "misled"
    )
    dimensions, log = {}, [misled.withColumn("nova_chave", F.lit(None).cast("bigint"))]
    for table, (first, last, distance) in moves.items():
        key = WAREHOUSE_SCHEMAS[table].fieldNames()[0]
        minted = F.col(key).between(first, last)
        members = wh.read(table)
        freed = misled.where(F.col("tabela") == table).select(F.col("chave").alias(key)).distinct()
        own = source_members(src)[table].join(freed, key, "left_semi")
        dimensions[table] = members.withColumn(key, F.when(minted, F.col(key) + distance).otherwise(F.col(key))).unionByName(own)
        log.append(members.where(minted).select(
            F.lit(None).cast("bigint").alias("idviagem"), F.lit(table).alias("tabela"), F.col(key).alias("chave"),
            (F.col(key) + distance).alias("nova_chave"),
        ))
    return replace_facts(wh, facts.withColumns(moved).drop("_file"), label, {"reparacoes": union_all(log)}, dimensions)


def _moves(wh: Warehouse, before_file: Warehouse, after_file: Warehouse, floor: int) -> dict[str, tuple[int, int, int]]:
    """Per dimension still to repair: the first and last minted key, and how far they move.

    The driver reads one row for each of the three dimensions.
    """
    spans = []
    for table, key in SHARED_KEYS.values():
        minted = after_file.added_since(before_file, table).agg(F.min(key).alias("first"), F.max(key).alias("last"))
        present = wh.read(table).agg(F.count_if(F.col(key) == floor).alias("done"))
        spans.append(minted.crossJoin(present).select(F.lit(table).alias("tabela"), "*"))
    return {r.tabela: (r.first, r.last, floor - r.first) for r in union_all(spans).collect()
            if r["first"] is not None and r["first"] < floor and not r.done}
