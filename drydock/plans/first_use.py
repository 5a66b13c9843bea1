"""Audit of surrogate keys: which voyage first used each dimension member, and which load wrote it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drydock.operators.facts import by_key
from drydock.operators.integrity import union_all
from drydock.schema import FOREIGN_KEYS
from drydock.sources.warehouse import Warehouse


def member_first_use(wh: Warehouse) -> DataFrame:
    """One row per member of the four dimensions, with the first fact written that carries its key.

    Loads count in the order they ran; within one, facts are in the order of
    their file lines, or of their ids where they came from the operational
    database (``linha`` is then NULL).  A member no fact uses has NULLs.

    Every fact names up to five members.  These pairs are reduced to the first
    use on the map side, so a vessel on a tenth of all facts sends one row per
    task.
    """
    origins = wh.extras("origens")
    # A batched load that was stopped and continued noted some facts twice; the first note counts.
    first_note = origins.groupBy("idviagem").agg(F.min(F.struct("ordem_carga", "carga", "linha")).alias("_o"))
    place = F.struct(F.col("_o.ordem_carga"), F.coalesce("_o.linha", "idviagem").alias("posicao"),
                     F.col("_o.carga"), F.col("idviagem"), F.col("_o.linha"))
    pairs = F.array(*[F.struct(F.lit(table.removeprefix("d_")).alias("dimensao"), F.col(c).cast("bigint").alias("id"))
                      for c, (table, _) in FOREIGN_KEYS.items()])
    uses = wh.fact.join(by_key(first_note), "idviagem").select(place.alias("_uso"), F.explode(pairs).alias("_p"))
    first = uses.groupBy("_p.dimensao", "_p.id").agg(F.min("_uso").alias("_uso"))
    members = union_all([
        wh.read(table).select(F.lit(table.removeprefix("d_")).alias("dimensao"), F.col(key).cast("bigint").alias("id"))
        for table, key in dict.fromkeys(FOREIGN_KEYS.values())
    ])
    return members.join(by_key(first), ["dimensao", "id"], "left").select("dimensao", "id", "_uso.carga", "_uso.idviagem", "_uso.linha")
